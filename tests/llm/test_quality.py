import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpus import make_documents_df, generate_text, make_df
from tillroll.llm import quality, queries


def make_low_quality_text(seed):
    words = generate_text(seed, 60 + seed % 90).split()
    return [
        " ### ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ][seed % 3]


def labels(spark, records):
    return make_df(spark, records, "doc_id bigint, quality int")


def test_fourier_features_approximate_gaussian_kernel():
    std_devs = np.array([1.0, 10.0, 0.1])
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = quality.FourierFeatures.draw(std_devs, 20_000, seed=1)(
        points * std_devs
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points[None]) ** 2).sum(axis=2) / (2 * 3))
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_partitioned_fit_matches_closed_form_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 40)
    points = np.random.default_rng(0).standard_normal((200, len(quality.STATISTICS)))
    targets = (points[:, 0] > 0).astype(float)
    statistics_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id bigint, statistics array<double>"
    )
    labels_df = spark.createDataFrame(
        list(enumerate(targets.tolist())), "id bigint, label double"
    )
    model = quality.fit_quality_model(statistics_df, labels_df, n_features=30)
    design = model.features(points)
    expected = np.linalg.solve(
        design.T @ design + quality.RIDGE * np.eye(31), design.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)
    assert np.all(np.diff(model.probabilities) >= 0)


def test_isotonic_regression_pools_adjacent_violators():
    counts, score_sums, label_sums = np.array(
        [[1, 1, 0, 3, 2], [0.0, 0.2, 0, 1.2, 1.8], [0, 1, 0, 1, 2]]
    )
    mean_scores, mean_labels = quality.fit_isotonic_curve(
        counts, score_sums, label_sums
    )
    assert (mean_scores.tolist(), mean_labels.tolist()) == ([0, 0.35, 0.9], [0, 0.5, 1])


def test_scores_unlabelled_and_edge_case_rows(spark):
    training_rows = [
        (
            seed,
            (
                generate_text(seed, 40 + 5 * seed)
                if seed % 2
                else make_low_quality_text(seed)
            ),
        )
        for seed in range(120)
    ]
    label_rows = [(seed, seed % 2) for seed in range(120)]
    noisy_text = generate_text(201, 400) + " ### ".join(
        generate_text(202, 3_000).split()
    )
    edge_cases = [(200, generate_text(200, 99))] * 2 + [
        (201, noisy_text),
        (None, make_low_quality_text(203)),
        (204, None),
        (205, ""),
        (206, "a" * 10**6),
    ]
    scores_df = quality.score_quality(
        make_documents_df(spark, training_rows + edge_cases),
        labels(spark, [*label_rows, *label_rows[:3], (200, None)]),
    )
    actual = rows(scores_df)
    assert len(actual) == len(training_rows + edge_cases)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    score_by_id = {doc_id: score for doc_id, score, _ in actual}
    assert score_by_id[200] > 0.5 > max(score_by_id[201], score_by_id[None])
    assert score_by_id[204] == pytest.approx(score_by_id[205])


@pytest.mark.parametrize("texts", [[], ["Some text."]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    scores_df = quality.score_quality(
        make_documents_df(spark, list(enumerate(texts))), labels(spark, [])
    )
    assert rows(scores_df) == [(doc_id, 0.5, 1) for doc_id in range(len(texts))]


def test_accuracy_on_held_out_documents(spark, medium_data):
    scores_df = queries.quality_scores(spark, medium_data).filter("held_out")
    pairs = rows(
        scores_df.join(
            queries.read_table(spark, medium_data, "labels"), "doc_id"
        ).select("quality", "predicted")
    )
    for label in (0, 1):
        assert pairs.count((label, label)) > 9 * pairs.count((label, 1 - label))
