"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from caselake.llm.chat import (
    ROUTING_CHARS,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from caselake.llm.chat_digests import digest_conversations
from tests.llm.corpus import (
    frame,
    random_text,
    records,
    uses_python_udf,
    add_colliding_columns,
)
from tests.support import nulls_first, rows

CUSTOM_TEMPLATE = ChatTemplate("<|a|>", "<|b|>", "<|c|>", "<|d|>", "<|e|>", "<|f|>")


def make_turns_df(spark, turns):
    return frame(spark, "conv_id bigint, turn bigint, role string, text string", turns)


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        conv_turns.sort(key=nulls_first)
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), transcript_hash, len(loss_text), loss_hash


def test_format_merges_escapes_and_masks_without_python_udf(spark):
    turns = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "🙂\\"),
        (1, 1, "assistant", "a"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, turns))
    assert not uses_python_udf(formatted_df)
    (record,) = records(formatted_df)
    expected = (
        r"<s>[ROLE]user[INST]🙂\\[/INST][ROLE]assistant[INST]a[SEP]b<\/s>[/INST]</s>"
    )
    assert record["formatted"] == expected
    assert [expected[span["start"] : span["end"]] for span in record["loss_spans"]] == [
        "a",
        r"b<\/s>",
    ]


@pytest.mark.parametrize(
    "template, per_record", [(ChatTemplate(), 1024), (CUSTOM_TEMPLATE, 3)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, per_record):
    rng = random.Random(9)
    fragments = [
        *vars(template).values(),
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "é🙂",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "", template.open + "\\"]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8))) or rng.choice(
            [None, ""]
        )

    conv_ids = [None, *range(150)]
    turn_numbers = [None, *range(-4, 12)]
    turns = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), make_text())
        for _ in range(1200)
    ]
    turns += [*turns[:50], (500, 0, "assistant", random_text(1, 100_000))]
    turns_df = add_colliding_columns(make_turns_df(spark, turns), "formatted")
    formatted_df = format_conversations(turns_df, template, turns_per_record=per_record)
    digests_df = digest_conversations(formatted_df, template).drop("formatted_chars")
    assert rows(digests_df) == sorted(reference_digests(turns), key=nulls_first)


def test_splits_long_conversation_into_bounded_records(spark):
    turns = [(1, n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(2500)]
    actual = records(format_conversations(make_turns_df(spark, turns)))
    turn_counts = {row["part"]: row["formatted"].count("[ROLE]") for row in actual}
    assert turn_counts == {0: 1024, 1: 1024, 2: 452}


def test_records_stay_bounded_with_null_tied_or_duplicate_turn_numbers(spark):
    shared_prefix = "x" * ROUTING_CHARS
    turns = [(None, None, "user", f"turn {n}") for n in range(230)]
    turns += [(1, 0, "assistant", f"{shared_prefix}{n}") for n in range(130)]
    turns += [(2, -5, "user", "first"), *[(2, -1, "assistant", "again")] * 250]
    formatted_df = format_conversations(
        make_turns_df(spark, turns), turns_per_record=100
    )
    assert not uses_python_udf(formatted_df)
    texts_col = parse_turns(col("formatted"))["text"]
    actual = {
        row[:2]: row[2] for row in rows(formatted_df, "conv_id", "part", texts_col)
    }
    expected = {}
    for conv_id in (None, 1, 2):
        texts = [row[3] for row in sorted(turns, key=nulls_first) if row[0] == conv_id]
        expected |= {
            (conv_id, i // 100): texts[i : i + 100] for i in range(0, len(texts), 100)
        }
    assert actual == expected


def test_gaps_in_turn_numbers_do_not_split_short_conversation(spark):
    turns = [(1, 0, "user", "a"), (1, 5_000, "user", "b"), (1, 2**62, "assistant", "c")]
    expected = "<s>[ROLE]user[INST]a[SEP]b[/INST][ROLE]assistant[INST]c[/INST]</s>"
    assert rows(
        format_conversations(make_turns_df(spark, turns)), "part", "formatted"
    ) == [(0, expected)]


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert (
        rows(digest_conversations(format_conversations(make_turns_df(spark, [])))) == []
    )
    for options in ({"end": "<s>"}, {"separator": "\n"}):
        with pytest.raises(ValueError):
            ChatTemplate(**options)
