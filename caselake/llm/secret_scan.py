"""Detect credentials in text, with all rules compiled into one deterministic automaton (DFA).

A single pass over the bytes finds the match start positions for every rule. Only the matches are
then rescanned to find their end positions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.llm.automata import SEPARATOR, compile_anchored, compile_reverse_search
from caselake.llm.batches import to_list_array, map_texts, lengths_to_offsets
from caselake.llm.frames import text_or_empty


class SecretRule(NamedTuple):
    """A detection rule that matches the ``context`` pattern followed by the ``secret`` pattern.

    The secret starts where the longest context match ends. A match whose secret has fewer than
    ``min_length`` characters is dropped, but still consumes its input.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        min_length=6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google_api_key", "AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule("bearer", "[A-Za-z0-9+/_.=-]+", min_length=20, context="Bearer +"),
    SecretRule("url_password", r"[^\s:/@]+@", min_length=4, context=r"://[^\s:/@]+:"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match in ``text``.

    A span covers the whole match, such as ``token = abcdef``; the part to redact begins at its
    ``secret_start``. Each rule yields non-overlapping leftmost-longest matches, but spans from
    different rules may overlap. Offsets are zero-based code point positions, the end is exclusive,
    and spans are sorted by start and then by rule.

    Texts are never truncated, and null or empty texts have no spans. Rows are processed
    independently, so duplicate rows and null ids need no special handling. Other columns are
    preserved, but an existing ``secrets`` column is replaced. Empty input gives an empty result.
    """
    span_type = (
        "array<struct<kind: string, start: bigint, secret_start: bigint, end: bigint>>"
    )
    return docs.withColumn(
        "secrets", map_texts(_SecretScanner(rules).spans, text_or_empty(), span_type)
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.rules = rules
        self.searcher = compile_reverse_search(patterns)
        anchored_dfa = compile_anchored([*patterns, *(rule.context for rule in rules)])
        self.classes = anchored_dfa.classes
        self.start = anchored_dfa.start
        self.table = anchored_dfa.table.tolist()
        self.accepts = anchored_dfa.accepts.tolist()
        self.dead = self.table[self.start][self.classes[SEPARATOR[0]]]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        encoded = texts.cast(pa.binary()).to_pylist()
        data = SEPARATOR.join([*encoded, b""])
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_indices, secret_starts, ends = matches.T
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        offsets = np.searchsorted(starts, text_starts)
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(data, np.uint8) & 0xC0) == 0x80
        )

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base_offsets = to_code_point_offsets(
            np.repeat(text_starts[:-1], np.diff(offsets))
        )
        fields = {
            "kind": pa.array([rule.kind for rule in self.rules], pa.string()).take(
                rule_indices
            ),
            "start": to_code_point_offsets(starts) - base_offsets,
            "secret_start": to_code_point_offsets(secret_starts) - base_offsets,
            "end": to_code_point_offsets(ends) - base_offsets,
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), offsets
        )

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, secret_start, end)`` for each match, using byte offsets."""
        states = self.searcher.run(data[::-1])[::-1]
        positions = np.flatnonzero((self.searcher.accepts != 0)[states])
        rule_masks = self.searcher.accepts[states[positions]]
        for rule_index, rule in enumerate(self.rules):
            end = 0
            for pos in positions[
                (rule_masks >> np.uint64(rule_index)) & 1 == 1
            ].tolist():
                if pos >= end:
                    start, end = self._read(data, pos, rule_index)
                    if len(data[start:end].decode(errors="replace")) >= rule.min_length:
                        yield pos, rule_index, start, end

    def _read(self, data: bytes, pos: int, rule_index: int) -> tuple[int, int]:
        """Return the span of the secret in the rule's longest match starting at ``pos``."""
        match_bit = 1 << rule_index
        context_bit = 1 << (len(self.rules) + rule_index)
        start = end = context_end = pos
        state = self.start
        while state != self.dead:
            if self.accepts[state] & match_bit:
                start, end = context_end, pos
            if self.accepts[state] & context_bit:
                context_end = pos
            state = self.table[state][self.classes[data[pos]]]
            pos += 1
        return start, end
