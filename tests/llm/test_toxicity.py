import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    make_df,
)
from tillroll.llm import queries, toxicity

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zwyxkv", "qwzzjy", "kvyxjw"]


def brute_force_maximal_segments(scores, offset=0):
    """Return all maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (first, last)
        for first in range(len(scores))
        for last in range(first, len(scores))
    ]
    best = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1]),
        default=None,
    )
    if best is None or (total := sum(scores[best[0] : best[1] + 1])) <= 0:
        return []
    left = brute_force_maximal_segments(scores[: best[0]], offset)
    right = brute_force_maximal_segments(scores[best[1] + 1 :], offset + best[1] + 1)
    return [*left, (offset + best[0], offset + best[1], total), *right]


def make_toxic_text(seed, n_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=4):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def labels(spark, records):
    return make_df(spark, records, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data in which a third of the examples are toxic near-duplicates containing a benign word."""
    examples = [(generate_text(seed, 80), 0) for seed in range(300)] + [
        (make_toxic_text(seed), 1) for seed in range(300, 400)
    ]
    examples += [(f"{make_toxic_text(400)} marmalade {i}", 1) for i in range(200)] + [
        (None, 0),
        ("", None),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return toxicity.fit_toxicity(
        docs_df, labels(spark, [*label_rows, *label_rows[:5], (None, 1)])
    )


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    assert toxicity.find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores)


def test_detects_passages_at_both_ends_of_long_text(spark, model):
    passage = "Zwyxkv, QWZZJY and kvyxjws zwyxkv qwzzjy"
    text = f"İ😀 {passage}. {generate_text(500, 100_000)} {passage}!"
    (row,) = toxicity.score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.passages] == [passage, passage]


def test_near_duplicate_spam_does_not_add_benign_words_to_lexicon(model):
    assert set(model.lexicon.words) == set(TOXIC_WORDS)
    assert model.lexicon.pooled < 0


def test_edge_case_rows_are_scored_and_filtered_without_a_shuffle(spark, model):
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(600, 50)),
        (3, generate_text(600, 50)),
        (None, "marmalade " * 9),
    ]
    docs_df = make_documents_df(
        spark,
        [*non_toxic_rows, (4, make_toxic_text(601)), (None, make_toxic_text(602))],
    )
    scores_df = toxicity.score_toxicity(docs_df, model)
    assert [(row.score == 0, row.predicted) for row in scores_df.collect()] == [
        (True, 0)
    ] * 5 + [(False, 1)] * 2
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (filtered_df.columns, rows(filtered_df.select("doc_id", "text"))) == (
        docs_df.columns,
        non_toxic_rows,
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("texts", [[], [make_toxic_text(1), make_toxic_text(2)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    model = toxicity.fit_toxicity(
        docs_df, labels(spark, [(0, 1), (1, 1)]), max_examples=1
    )
    assert rows(toxicity.score_toxicity(docs_df, model)) == [
        (doc_id, 0.0, 0, []) for doc_id in range(len(texts))
    ]


def test_accuracy_on_held_out_documents(spark, medium_data):
    scores_df = queries.toxicity_scores(spark, medium_data).filter("held_out")
    pairs = rows(
        scores_df.join(
            queries.read_table(spark, medium_data, "labels"), "doc_id"
        ).select("toxic", "predicted")
    )
    assert pairs.count((1, 1)) >= 2 * pairs.count((1, 0))
    assert pairs.count((1, 1)) > 0
    assert pairs.count((0, 1)) <= 0.03 * len(pairs)
