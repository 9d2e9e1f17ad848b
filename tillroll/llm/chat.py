"""Build chat transcripts for training from one row per turn, using only Spark expressions.

With the default template, two user messages and an assistant reply render as::

    <s><|role|>user<|text|>Hello<|more|>Anyone there?</s><|role|>assistant<|text|>Yes.</s>

A control string inside a text or role is escaped with a backslash after its first character, so it
cannot be parsed as a marker. If it already has backslashes there, one more is added. All other
content is left unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    left,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tillroll.functions.once import expand_struct_once
from tillroll.llm.documents import let, split_literal, text_or_empty
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import with_global_rank
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

TURNS_PER_PART = 512
# Turns with a null turn number sort last.
NULL_TURN_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Transcript markers, plus ``reserved`` control strings from other templates that are also escaped."""

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "A control string needs no backslash and a first character that only begins them."
            )
        if sum(a.startswith(b) for a in self.controls for b in self.controls) > len(
            self.controls
        ):
            raise ValueError("No control string may begin another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.role, self.text, self.more, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    def _openings(self, backslashes: str) -> str:
        """A group that matches the first character of any control string with ``backslashes`` after it."""
        return (
            "("
            + "|".join(
                f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
                for c in self.controls
            )
            + ")"
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts with a loss mask.

    Adjacent turns with the same role are merged under one header, separated by a marker so that
    they can be parsed back. The result has ``conv_id``, ``part``, ``is_split``, ``text`` and
    ``loss_spans``: the ``start`` and ``end`` code point offsets of each text from ``trained_roles``.

    Each row holds at most ``turns_per_part`` turns. Longer conversations are split into several
    complete transcripts, numbered from 0 in ``part`` and built by different tasks. Turn numbers
    are used only for ordering, so they may have gaps or be timestamps.

    Null texts and roles are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as repeated turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns
    no rows.
    """
    turn_number = coalesce(col("turn").cast("bigint"), lit(NULL_TURN_SENTINEL))
    turn_struct = struct(
        turn_number.alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    parts = (
        _with_turn_positions(
            turns.select("conv_id", turn_struct.alias("turn")), turns_per_part
        )
        .selectExpr(
            "*",
            f"zeroifnull(place) div {turns_per_part} AS part",
            "place IS NOT NULL AS is_split",
        )
        .groupBy("conv_id", "part", "is_split")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    segments = _segments(_merge_adjacent_turns(col("turns")), template, trained_roles)
    return parts.select(
        "conv_id", "part", "is_split", expand_struct_once(let(segments, _render))
    )


def parse_turns(transcript: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a transcript back into the ``role`` and ``text`` of each original turn."""

    def parse_block(block: Column) -> Column:
        def split_turns(role: Column, body: Column) -> Column:
            texts = transform(split_literal(body, template.more), template.unescape)
            return transform(
                texts, lambda text: struct(role.alias("role"), text.alias("text"))
            )

        role_and_body = split_literal(
            left(block, length(block) - len(template.end)), template.text, 2
        )
        return let(
            role_and_body,
            lambda pair: let(
                template.unescape(pair[0]), lambda role: split_turns(role, pair[1])
            ),
        )

    blocks = F.filter(
        split_literal(transcript, template.role), lambda _, index: index > 0
    )
    return flatten(transform(blocks, parse_block))


def extract_loss_text(
    transcript: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(transcript, span.start + 1, span.end - span.start),
    )
    return array_join(transform(span_texts, template.unescape), "")


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse transcripts into per-conversation counts and digests for reconciliation with the source.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. ``loss_sha256`` hashes the
    text in the loss spans. SHA-256 cannot be combined from partial digests, so the text of split
    conversations, and only those, is shuffled and concatenated into a single value.
    """
    lines = transform(
        parse_turns(col("text"), template),
        lambda t: concat_ws("\n", t.role, t.text, lit("")),
    )
    loss_text = extract_loss_text(col("text"), col("loss_spans"), template)
    parsed = transcripts.select(
        "*", expand_struct_once(struct(lines.alias("lines"), loss_text.alias("loss")))
    )

    def aggregate_sha256(text_sql: str) -> Column:
        part_sql = (
            f"struct(part, IF(is_split, {text_sql}, sha2({text_sql}, 256)) AS piece)"
        )
        concat_sql = f"array_join(sort_array(collect_list({part_sql})).piece, '')"
        return expr(f"IF(is_split, sha2({concat_sql}, 256), {concat_sql})")

    audit = parsed.groupBy("conv_id", "is_split").agg(
        F.sum(size("lines")).alias("n_turns"),
        aggregate_sha256("array_join(lines, '')").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_sha256("loss").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return audit.drop("is_split")


def _with_turn_positions(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``place``: the zero-based turn position in conversations longer than ``max_turns``, otherwise null.

    Consecutive turn numbers give the position directly. Conversations with gaps or ties are ranked.
    """
    oversized = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > max_turns)
    )
    no_gaps = "try_subtract(max(number), min(number)) <=> count(*) - 1"
    turn_numbers = null_safe_join(
        turns.select("conv_id", "turn.number"), oversized, ["conv_id"], "left_semi"
    )
    conv_stats, metrics = materialize_with_metrics(
        turn_numbers.groupBy("conv_id").agg(
            count("*").alias("n_turns"),
            F.min("number").alias("lowest"),
            expr(f"{no_gaps} AND count(DISTINCT number) = count(*) AS consecutive"),
        ),
        n_irregular=count_if(~col("consecutive")),
    )
    release_materialized(oversized)
    regular_turns = null_safe_join(turns, conv_stats, ["conv_id"], "left").filter(
        "consecutive IS NOT FALSE"
    )
    indexed = regular_turns.selectExpr(
        "conv_id", "turn", "turn.number - lowest AS place"
    )
    return (
        indexed.union(_rank_turns(turns, conv_stats.filter("NOT consecutive")))
        if metrics["n_irregular"]
        else indexed
    )


def _rank_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Compute ``place`` for the turns of ``conversations`` with one range-partitioned sort across many tasks."""
    offsets = with_global_rank(conversations, ["conv_id"], ["n_turns"])
    offsets = offsets.selectExpr(
        "conv_id", "running_n_turns - n_turns + 1 AS first_rank"
    )
    # Break ties by source partition id so that duplicate rows can also span several range partitions.
    turns_to_rank = null_safe_join(
        turns.withColumn("origin", spark_partition_id()), offsets, ["conv_id"]
    )
    return with_global_rank(turns_to_rank, ["conv_id", "turn", "origin"]).selectExpr(
        "conv_id", "turn", "rank - first_rank AS place"
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into runs, each holding a ``role`` and its consecutive ``texts``."""

    def append_turn(runs: Column, turn: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        merged = array_append(
            F.slice(runs, 1, size(runs) - 1),
            make_run(turn, array_append(last_run.texts, turn.text)),
        )
        return when(last_run.role == turn.role, merged).otherwise(
            array_append(runs, make_run(turn, array(turn.text)))
        )

    def make_run(turn: Column, texts: Column) -> Column:
        return struct(turn.role.alias("role"), texts.alias("texts"))

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _segments(
    runs: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Build the transcript's ``text`` segments, each with a ``loss`` flag for whether it counts towards the loss."""

    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("loss"))

    def build_run_segments(run: Column) -> Column:
        header = concat(
            lit(template.role), template.escape(run.role), lit(template.text)
        )
        turn_segments = transform(
            run.texts,
            lambda text, index: array(
                make_segment(when(index == 0, header).otherwise(template.more)),
                make_segment(template.escape(text), run.role.isin(list(trained_roles))),
            ),
        )
        return array_append(flatten(turn_segments), make_segment(lit(template.end)))

    return concat(
        array(make_segment(lit(template.begin))),
        flatten(transform(runs, build_run_segments)),
    )


def _render(segments: Column) -> Column:
    """Render segments as a struct of the concatenated ``text`` and its ``loss_spans``."""

    def accumulate_spans(state: Column, segment: Column) -> Column:
        def advance_to(end: Column) -> Column:
            span = struct(state.offset.alias("start"), end.alias("end"))
            spans = when(segment.loss, array_append(state.spans, span)).otherwise(
                state.spans
            )
            return struct(end.alias("offset"), spans.alias("spans"))

        return let(state.offset + length(segment.text), advance_to)

    initial_state = struct(lit(0), array()).cast(
        "struct<offset: int, spans: array<struct<start: int, end: int>>>"
    )
    spans = aggregate(
        segments, initial_state, accumulate_spans, lambda state: state.spans
    )
    return struct(
        array_join(segments["text"], "").alias("text"), spans.alias("loss_spans")
    )
