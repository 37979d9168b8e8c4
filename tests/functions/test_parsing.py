"""Tests for the parsing functions. All malformed values are synthetic."""

from caselake.functions import parsing
from tests.support import day


def test_number_parsing_rejects_non_digits_and_out_of_range_values(evaluate):
    invalid = ["", "-1", "+1", "1.0", "1e3", "1\n", " 1", "١", str(2**63), None]
    assert evaluate(parsing.whole_number, invalid) == [None] * len(invalid)
    assert evaluate(parsing.whole_number, ["0", "007", str(2**63 - 1)]) == [
        0,
        7,
        2**63 - 1,
    ]
    texts = ["0", "000", "010", str(2**31)]
    parsed_ints = evaluate(
        lambda text: parsing.parse_positive_number(text, "int"), texts
    )
    assert parsed_ints == [None, None, 10, None]


def test_date_parsing_requires_valid_iso_dates(evaluate):
    invalid = [
        "2026-02-30",
        "2025-02-29",
        "2025-1-01",
        "2025",
        "2025-01-01 ",
        "0000-01-01",
        "",
    ]
    assert evaluate(parsing.iso_date, invalid) == [None] * len(invalid)
    valid = ["2024-02-29", "0001-01-01", "9999-12-31"]
    assert evaluate(parsing.iso_date, valid) == [day(text) for text in valid]


def test_csv_parsing_requires_exact_field_count_and_balanced_quotes(evaluate):
    cases = {
        "a,,c": ["a", "", "c"],
        ",,": ["", "", ""],
        '"a,1","b""2",O"Neil': ['"a,1"', '"b""2"', 'O"Neil'],
        "a,b": None,
        "a,b,c,": None,
        '"a,b,c': None,
        '"a"x,b,c': None,
    }
    assert evaluate(lambda line: parsing.csv_fields(line, 3), cases) == list(
        cases.values()
    )
    assert evaluate(parsing.unquote, ['"b""2"', '""', 'O"Neil']) == [
        'b"2',
        "",
        'O"Neil',
    ]


def test_csv_parsing_handles_very_long_quoted_field(evaluate):
    field = '"' + 'x""' * 100_000 + '"'
    assert evaluate(lambda line: parsing.csv_fields(line, 2), [f"1,{field}"]) == [
        ["1", field]
    ]


def test_json_parsing_requires_single_well_formed_object(evaluate):
    def parse(text):
        return parsing.parse_json_object(text, {"a": "string"})

    invalid = [
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"a":1}]',
        '{"a":',
        '{"a":1} x',
        "{},{}",
        "{'a':1}",
    ]
    invalid += ['{"a":1},null] junk', '{"a":1},{}]', '{"a":1},{"_end":""}]', '{"a":1}]']
    assert evaluate(parse, invalid) == [None] * len(invalid)
    valid = ["{}", ' {"a": 12, "b": [{}]}\n', '{"a": null}', '{"a": "\\u00e9"}']
    assert [row["a"] for row in evaluate(parse, valid)] == [None, "12", None, "é"]
