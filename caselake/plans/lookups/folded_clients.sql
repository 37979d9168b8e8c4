-- strip_accents leaves Hangul syllables whole, so they are spelled out here by arithmetic.
SELECT *, folded[1] AS folded_key, folded[2] AS folded_first, folded[3] AS folded_last
FROM (
    SELECT *, [
        array_to_string([
            if(unicode(letter) NOT BETWEEN 44032 AND 55203, letter,
               chr(4352 + (unicode(letter) - 44032) // 588)
                   || chr(4449 + (unicode(letter) - 44032) % 588 // 28)
                   || replace(chr(4519 + (unicode(letter) - 44032) % 28), chr(4519), ''))
            FOR letter IN regexp_extract_all(lower(strip_accents(value)), '(?s).')
        ], '')
        FOR value IN [external_client_key, first_name, last_name]
    ] AS folded
    FROM client_records
)
