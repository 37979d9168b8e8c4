import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from caselake.llm import bpe
from caselake.llm.perfect_hash import PerfectHash
from caselake.llm.queries import token_digests
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    records,
    add_colliding_columns,
)
from tests.support import read_table


@pytest.fixture(scope="module")
def vocabulary(rank_folder):
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="module")
def library_ids(rank_folder):
    lines = Path(rank_folder, bpe.DEFAULT_RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_finds_only_known_keys(size):
    keys = pa.array([str(n).encode() for n in range(2 * size)])
    assert PerfectHash(keys[:size]).find(keys).tolist() == [*range(size), *[-1] * size]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="no key twice"):
        PerfectHash(pa.array([b"a", b"a"]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_encode_prefers_whole_token_match_and_merges_leftmost_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"xyz": 300, b"aa": 301}
    encoded = bpe.Vocabulary(ranks).encode(pa.array(["xyz", "xyzx", "aaa"]))
    assert encoded.to_pylist() == [[300], list(b"xyzx"), [301, ord("a")]]


def test_encode_matches_tiktoken_on_edge_cases(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 100)
    rng = random.Random(4)
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "the",
        "ß",
        "12",
        "٣",
        "🙂",
        "!",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += ["a" * 30_001, " " * 5000 + "x", "<|endoftext|>", "\x00"]
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts += [
        f"a{character}1 {character}  {character}." for character in assigned_chars[::7]
    ]
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    docs_df = add_colliding_columns(
        make_documents_df(spark, edge_case_rows()), "token_ids", "decoded"
    )
    actual = records(
        bpe.decode_tokens(bpe.encode_texts(docs_df, vocabulary), vocabulary)
    )
    assert len(actual) == len(edge_case_rows())
    assert_extra_columns_unchanged(actual)
    for row in actual:
        assert row["token_ids"] == library_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.sql(
        "SELECT explode(array(array(), NULL, array(-1), array(0, NULL))) AS token_ids"
    )
    decoded = records(bpe.decode_tokens(ids_df, vocabulary))
    assert [row["decoded"] for row in decoded] == [b"", None, None, None]


def test_empty_input(spark, vocabulary):
    encoded_df = bpe.encode_texts(make_documents_df(spark, []), vocabulary)
    assert records(bpe.decode_tokens(encoded_df, vocabulary)) == []


def test_token_digests_match_tiktoken(spark, data_dir, library_ids):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_dir / "sf0.001", "documents")
    }
    actual = records(token_digests(spark, data_dir / "sf0.001"))
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row["doc_id"]]
        joined_ids = ",".join(map(str, library_ids(text)))
        assert row["n_tokens"] == len(library_ids(text))
        assert row["ids_sha256"] == hashlib.sha256(joined_ids.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
