"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm.automata import LANE_BYTES, compile_anchored, compile_reverse_search
from caselake.llm.queries import secret_report
from caselake.llm.secret_scan import RULES, scan_secrets
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    records,
    add_colliding_columns,
)
from tests.support import read_table

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = rf"""(?ai)(?:{KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
EXTRA_RULES = [
    (rule.kind, f"(?a){rule.context}({rule.secret})", rule.min_length)
    for rule in RULES[3:]
]

REGEX_COMBINATORS = st.sampled_from(
    ["{}{}", "(?:{}|{})", "(?:{})*{}", "{}(?:{}){{1,2}}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:C)"]),
    lambda inner: st.builds(str.format, REGEX_COMBINATORS, inner, inner),
    max_leaves=5,
)


def reference_secret_scan(text, rules):
    matches = [
        (match.start(), rule_index, kind, match.start(1), match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "secret_start": secret_start, "end": end}
        for start, _, kind, secret_start, end in sorted(matches)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc", min_size=1, max_size=8)
)
def test_automata_agree_with_python_regex(patterns, text):
    anchored_dfa = compile_anchored(patterns)
    reverse_dfa = compile_reverse_search(patterns)
    ends = anchored_dfa.accepts[anchored_dfa.run(text.encode())].tolist()
    starts = reverse_dfa.accepts[reverse_dfa.run(text.encode()[::-1])].tolist()[::-1]
    for bit, pattern in enumerate(patterns):
        for i in range(len(text)):
            assert ends[i] >> bit & 1 == bool(re.fullmatch(pattern, text[: i + 1]))
            assert starts[i] >> bit & 1 == bool(re.match(pattern, text[i:]))


def test_equivalent_patterns_compile_to_same_minimal_dfa_size():
    sizes = [
        len(compile_anchored([pattern]).table)
        for pattern in ("(?:a|b)*abb", "(?:a*b*)*ab(?:b|b)")
    ]
    assert sizes == [5, 5]


def test_dfa_state_propagates_across_lanes():
    dfa = compile_anchored(["(?:aaa)*"])
    length = 5 * LANE_BYTES + 7
    accepted = dfa.accepts[dfa.run(b"a" * length)].tolist()
    assert accepted == [int(count % 3 == 0) for count in range(1, length + 1)]


@pytest.mark.parametrize("pattern", [r"(a)\1", "^a", "a(?=b)", "a*?"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="cannot be compiled"):
        compile_reverse_search([pattern])


def test_single_pass_scan_matches_per_rule_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é",
        "🙂",
    ]
    fragments += [
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "xyz",
        "\n",
        "ghp_",
        "xoxb-",
        "AIza",
        "sk_live_",
    ]
    fragments += [
        "eyJhbGciOiJ.eyJzdWIiOi.",
        "Bearer ",
        "db://me:",
        "@",
        "-----BEGIN PRIVATE KEY-----",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "token" + " " * 3000 + "= " + "f" * 3000,
        "ghp_" + "Z" * 36,
        "toKen = abcdefgh",
    ]
    docs = make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    actual = records(scan_secrets(add_colliding_columns(docs, "secrets")))
    assert len(actual) == len(texts) + len(edge_case_rows())
    assert_extra_columns_unchanged(actual)
    for row in actual:
        assert row["secrets"] == reference_secret_scan(
            row["text"], BASE_RULES + EXTRA_RULES
        )
    assert {span["kind"] for row in actual for span in row["secrets"]} == {
        r.kind for r in RULES
    }


def test_match_below_min_length_still_consumes_input(spark):
    docs = make_documents_df(
        spark, [(1, "token=token: abcdefgh"), (2, "é token = 'abcdef'")]
    )
    actual = {row["doc_id"]: row["secrets"] for row in records(scan_secrets(docs))}
    assert actual == {
        1: [],
        2: [{"kind": "assign", "start": 2, "secret_start": 11, "end": 17}],
    }


def test_empty_input(spark):
    assert records(scan_secrets(make_documents_df(spark, []))) == []


def test_report_counts_and_hashes_base_rule_spans(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_dir / "sf0.01", "documents")
    }
    report = records(secret_report(spark, data_dir / "sf0.01"))
    assert len(report) == len(texts) and any(row["n_assign"] for row in report)
    for row in report:
        spans = reference_secret_scan(texts[row["doc_id"]], BASE_RULES)
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind, _, _ in BASE_RULES
        )
