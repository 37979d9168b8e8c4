import itertools
import unicodedata

from pyspark.sql.functions import col, lit, regexp_like, regexp_replace

from caselake.functions.text import WHITE_SPACE, clean, fold, like_to_regex, trim_space
from tests import brute_force


def test_white_space_matches_unicode_property(spark):
    characters = "".join(map(chr, range(0xD800)))
    whitespace_df = spark.range(1).select(
        regexp_replace(lit(characters), r"\P{IsWhite_Space}", "")
    )
    assert whitespace_df.first()[0] == WHITE_SPACE


def test_trim_preserves_inner_whitespace_and_zero_width_characters(evaluate):
    texts = [f"{WHITE_SPACE}a \t b{WHITE_SPACE}", "\u200ba", WHITE_SPACE, None]
    assert evaluate(trim_space, texts) == ["a \t b", "\u200ba", "", None]
    assert evaluate(clean, texts) == ["a \t b", "\u200ba", None, None]


def test_fold_matches_unicode_normalization(evaluate):
    # Use only Unicode 3.2 characters, which every Java and Python version supports.
    assigned_chars = [
        character
        for character in map(chr, range(1, 0x30000))
        if unicodedata.ucd_3_2_0.category(character) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        " ".join(assigned_chars[start : start + 50])
        for start in range(0, len(assigned_chars), 50)
    ]
    texts += ["José", "JOSE\u0301", "İstanbul", "ΟΔΌΣ", "한글🙂", "\u0301", ""]
    assert evaluate(fold, texts) == [
        brute_force.fold_case_and_accents(text) for text in texts
    ]
    assert evaluate(fold, [None]) == [None]


def test_like_to_regex_matches_sql_like_semantics(spark):
    tokens = ["a", "%", "_", "\\%", "\\_", "\\\\", "\\E", "E", ".", "(", "🙂", "$"]
    patterns = [
        "".join(combination) for combination in itertools.product(tokens, repeat=3)
    ]
    texts = ["", "a", "aaa", "a%_", "\\E.", "a\na", "(🙂$", "\\\\E", "abE"]
    df = spark.createDataFrame(
        itertools.product(texts, patterns), "text string, pattern string"
    )
    actual = df.where(regexp_like("text", like_to_regex(col("pattern")))).collect()
    expected = {
        pair
        for pair in itertools.product(texts, patterns)
        if brute_force.sql_like(*pair)
    }
    assert set(map(tuple, actual)) == expected


def test_like_to_regex_avoids_catastrophic_backtracking(evaluate):
    regex = like_to_regex(lit("%a" * 30 + "%b"))
    assert evaluate(lambda text: regexp_like(text, regex), ["a" * 500]) == [False]
