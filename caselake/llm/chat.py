"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one block and delimited by a separator, so
the original turns can be recovered exactly::

    <s>[ROLE]user[INST]Hello[SEP]Anyone there?[/INST][ROLE]assistant[INST]Yes.[/INST]</s>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of any control token. This prevents a text from closing its block or injecting another.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from caselake.llm.frames import indices, bind_once, text_or_empty
from caselake.operators.joins import count_by, lookup_join
from caselake.operators.sequences import group_and_sort
from caselake.sources.staging import materialize

TURNS_PER_RECORD = 1024
TURN_ORDER = ("turn", "role", "text")
# Length of the text prefix used to partition turns for numbering. Sorting uses the full text.
ROUTING_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens of a chat format. Each must be a unique name in angle or square brackets."""

    begin: str = "<s>"
    role: str = "[ROLE]"
    open: str = "[INST]"
    separator: str = "[SEP]"
    close: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        all_bracketed = all(
            re.fullmatch(r"[<\[][\w/|]+[>\]]", token) for token in tokens
        )
        if not all_bracketed or len(set(tokens)) < len(tokens):
            raise ValueError("control strings must be distinct names in brackets")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in ``text``. Reversed by :meth:`unescape`."""
        text = F.replace(text, lit("\\"), lit("\\\\"))
        for token in astuple(self):
            text = F.replace(text, lit(token), lit(f"{token[0]}\\{token[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape` and return the original text."""
        return regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Format turns into records with ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation becomes
    one record (part 0). Conversations with more than ``turns_per_record`` rows are split into parts
    of that size, regardless of turn numbering, so no task collects an unbounded conversation. Each
    loss span holds the ``start`` and exclusive ``end`` of one escaped ``trained_role`` text, as
    zero-based code point offsets.

    Null roles and texts are treated as empty, and texts are never truncated. Rows are sorted by
    turn (nulls first), then role and text. Duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an
    empty result.
    """
    if turns_per_record < 1:
        raise ValueError("a record needs room for at least one turn")
    role = coalesce("role", lit("")).alias("role")
    filled_df = turns_df.select("conv_id", "turn", role, text_or_empty().alias("text"))
    grouped_df = _collect_turns(filled_df, turns_per_record)
    segments = _pieces(
        _group_consecutive_turns(col("turns"), template), template, trained_role
    )
    return grouped_df.select("conv_id", "part", segments.alias("pieces")).select(
        "conv_id",
        "part",
        concat_ws("", "pieces.text").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted record into the original ``role`` and ``text`` of each turn."""

    def parse_block(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0]).alias("role")
        texts = _split_on_literal(
            substring_index(role_and_body[1], template.close, 1), template.separator
        )
        return transform(
            texts, lambda raw: struct(role, template.unescape(raw).alias("text"))
        )

    blocks = F.filter(
        _split_on_literal(formatted, template.role), lambda _, index: index > 0
    )
    return flatten(
        transform(
            blocks,
            lambda block: bind_once(
                _split_on_literal(block, template.open), parse_block
            ),
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span(record: Column, span: Column) -> Column:
        return ChatTemplate.unescape(
            record.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return bind_once(
        formatted,
        lambda record: transform(loss_spans, lambda span: extract_span(record, span)),
    )


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return split(text, rf"\Q{delimiter}\E")


def _collect_turns(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per conversation ``part``, with up to ``max_turns`` sorted ``turns``."""
    keyed_df = turns_df.withColumn("conversation", struct("conv_id"))
    long_counts_df = count_by(turns_df, "conv_id", "n_turns").where(
        col("n_turns") > max_turns
    )
    long_keys_df = materialize(
        long_counts_df.select(struct("conv_id").alias("conversation"))
    )
    if long_keys_df.isEmpty():
        return _collect_turns_unsplit(turns_df)
    short_df, long_df = (
        lookup_join(keyed_df, long_keys_df, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    return _collect_turns_unsplit(short_df).unionByName(
        _collect_turns_in_parts(long_df, max_turns)
    )


def _collect_turns_unsplit(turns_df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*TURN_ORDER))).alias("turns")
    return turns_df.groupBy("conv_id").agg(
        lit(0).cast("long").alias("part"), sorted_turns
    )


def _collect_turns_in_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts of ``max_turns`` turns using a distributed running count.

    Duplicate rows are collapsed into one row with a count, which may span several parts.
    """
    distinct_df = materialize(count_by(turns_df, ["conv_id", *TURN_ORDER], "copies"))
    prefixed_df = distinct_df.withColumn("opening", substring("text", 1, ROUTING_CHARS))
    sorted_groups = replace(
        group_and_sort(prefixed_df, ["conv_id"], ["turn", "role", "opening"]),
        order=TURN_ORDER,
    )
    cumulative_df = sorted_groups.running_total("end", col("copies")).rows()
    parts = sequence(
        expr(f"start div {max_turns:d}"), expr(f"(`end` - 1) div {max_turns:d}")
    )
    part_start = col("part") * max_turns
    count_in_part = least("end", part_start + max_turns) - greatest("start", part_start)
    run = struct(
        struct(*TURN_ORDER).alias("turn"), count_in_part.cast("int").alias("copies")
    )
    runs = sort_array(collect_list(run))
    expanded_runs = transform(runs, lambda x: array_repeat(x["turn"], x["copies"]))
    return (
        cumulative_df.withColumn("start", col("end") - col("copies"))
        .withColumn("part", explode(parts))
        .groupBy("conv_id", "part")
        .agg(flatten(expanded_runs).alias("turns"))
    )


def _group_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Group consecutive same-role turns into blocks with an escaped ``role`` and ``texts``.

    Spark copies the accumulator at every step of ``aggregate``, so it holds only start indices.
    """

    def add_block_start(starts: Column, index: Column) -> Column:
        is_same_role = get(turns, index - 1)["role"] == turns[index]["role"]
        return when(is_same_role, starts).otherwise(concat(starts, array(index)))

    def build_block(start: Column, next_start: Column) -> Column:
        block_turns = F.slice(
            turns, start + 1, coalesce(next_start, size(turns)) - start
        )
        texts = transform(block_turns, lambda turn: template.escape(turn["text"]))
        return struct(
            template.escape(turns[start]["role"]).alias("role"), texts.alias("texts")
        )

    def build_blocks(starts: Column) -> Column:
        return zip_with(starts, F.slice(starts, 2, size(starts)), build_block)

    return aggregate(
        indices(size(turns)), array().cast("array<int>"), add_block_start, build_blocks
    )


def _pieces(blocks: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Flatten blocks into an array of text and control segments, each with a ``trained`` flag."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_block(block: Column) -> Column:
        header = concat(lit(template.role), block["role"], lit(template.open))
        is_trained = block["role"] == template.escape(lit(trained_role))

        def add_prefix(text: Column, index: Column) -> Column:
            prefix = when(index == 0, header).otherwise(template.separator)
            return array(make_segment(prefix), make_segment(text, is_trained))

        body = flatten(transform(block["texts"], add_prefix))
        return concat(body, array(make_segment(lit(template.close))))

    begin, end = (
        array(make_segment(lit(token))) for token in (template.begin, template.end)
    )
    return concat(begin, flatten(transform(blocks, render_block)), end)


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["end"] + length(segment["text"])
        span = array(struct(acc["end"].alias("start"), end.alias("end")))
        spans = when(segment["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate(segments, initial, add_segment)["spans"]
