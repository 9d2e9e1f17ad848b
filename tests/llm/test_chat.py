"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, size

from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import get_physical_plan, uses_python_udf, make_df
from tillroll.llm import chat


def make_turns_df(spark, records):
    return make_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_audit_row(conv_id, turns):
    """Compute a conversation's expected audit row from its ordered (role, text) turns."""
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        ("user", "Hi 😀"),
        ("user", "There?"),
        ("assistant", "Yes</s>"),
        ("assistant", "[INST]"),
        ("user", "a<b\\"),
    ]
    result = chat.format_conversations(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1])
    )
    (transcript,) = result.collect()
    assert transcript.text == (
        r"<s><|role|>user<|text|>Hi 😀<|more|>There?</s>"
        r"<|role|>assistant<|text|>Yes<\/s><|more|>[\INST]</s>"
        r"<|role|>user<|text|>a<b\</s>"
    )
    assert [transcript.text[start:end] for start, end in transcript.loss_spans] == [
        r"Yes<\/s>",
        r"[\INST]",
    ]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    result = chat.format_conversations(make_turns_df(spark, [(1, 0, "user", "Hi")]))
    assert get_physical_plan(result).count("Exchange hashpartitioning") == 1
    assert not uses_python_udf(chat.audit_transcripts(result))


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "|more|>",
        "INST]",
        "\n",
        "$1",
        "é",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", random_text()]),
                random_text(),
            )
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(300)
    }
    records = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    transcripts = chat.format_conversations(
        make_turns_df(spark, rng.sample(records, len(records)))
    )
    assert (
        dict(rows(transcripts.select("conv_id", chat.parse_turns(col("text")))))
        == conversations
    )
    audit = chat.audit_transcripts(transcripts).drop("formatted_chars")
    assert_same_rows(
        rows(audit),
        [expected_audit_row(*conversation) for conversation in conversations.items()],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word</s> " * 200_000
    records = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "assistant", None),
    ]
    records += [
        (1, -4, None, "first"),
        *[(1, 3, "assistant", "x")] * 2,
        (None, 0, "assistant", long_text),
    ]
    turns = [
        ("", "first"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "x")] * 2,
        ("user", "last"),
    ]
    audit = chat.audit_transcripts(
        chat.format_conversations(make_turns_df(spark, records))
    ).drop("formatted_chars")
    assert_same_rows(
        rows(audit),
        [
            expected_audit_row(1, turns),
            expected_audit_row(None, [("assistant", long_text)]),
        ],
    )


def test_splits_long_conversations_into_bounded_parts_regardless_of_turn_numbering(
    spark,
):
    turns = [("assistant" if i < 40 else "user", f"{i:03}") for i in range(100)]
    turn_numbers = {
        1: range(-7, 93),
        2: range(0, 100_000, 1_000),
        3: [None] * 100,
        4: [0, 0, *range(2, 100)],
        None: [-(1 << 63), *[5] * 98, None],
    }
    records = [
        (conv_id, n, *turn)
        for conv_id, numbers in turn_numbers.items()
        for n, turn in zip(numbers, turns)
    ]
    transcripts = chat.format_conversations(
        make_turns_df(spark, records[::-1]), turns_per_part=16
    )
    actual = rows(transcripts.select("conv_id", "part", chat.parse_turns(col("text"))))
    assert {
        (conv_id, part): parsed_turns for conv_id, part, parsed_turns in actual
    } == {
        (conv_id, part): turns[16 * part : 16 * part + 16]
        for conv_id in turn_numbers
        for part in range(7)
    }
    audit = chat.audit_transcripts(transcripts).drop("formatted_chars")
    assert_same_rows(
        rows(audit), [expected_audit_row(conv_id, turns) for conv_id in turn_numbers]
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(spark):
    records = [
        (1, 511, "user", "a"),
        (1, 512, "user", "b"),
        (1, 1_700_000_000, "user", "c"),
        (1, None, "user", "d"),
    ]
    (transcript,) = chat.format_conversations(make_turns_df(spark, records)).collect()
    assert (transcript.part, transcript.is_split) == (0, False)
    assert transcript.text == "<s><|role|>user<|text|>a<|more|>b<|more|>c<|more|>d</s>"


def test_duplicate_turns_are_ranked_across_multiple_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turn_exprs = ["1 AS conv_id", "0 AS turn", "'user' AS role", "'x' AS text"]
    duplicate_turns = spark.range(4_000, numPartitions=8).selectExpr(*turn_exprs)
    transcripts = chat.format_conversations(duplicate_turns, turns_per_part=100)
    part_sizes = transcripts.select("part", size(chat.parse_turns(col("text"))))
    assert sorted(rows(part_sizes)) == [(part, 100) for part in range(40)]
    assert (
        max(spark.read.parquet(file).count() for file in transcripts.inputFiles())
        <= 1_000
    )


@pytest.mark.parametrize(
    "markers", [{"end": "<<end>"}, {"more": "<s>x"}, {"begin": ""}, {"end": "<\\end>"}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(**markers)


def test_empty_table(spark):
    assert (
        rows(
            chat.audit_transcripts(chat.format_conversations(make_turns_df(spark, [])))
        )
        == []
    )
