from collections import Counter

import numpy as np
import pytest

from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    make_df,
)
from tillroll.llm import mixing

# Alphabets for three synthetic languages, one per domain.
DOMAIN_ALPHABETS = {"north": "abcdefghi", "south": "ghijklmnop", "west": "rstuvwxyzé"}
DOMAINS = ["north"] * 6 + ["south"] * 3 + ["west"]


def make_domain_text(doc_id):
    return generate_text(
        doc_id, 20 + doc_id % 50, DOMAIN_ALPHABETS[DOMAINS[doc_id % 10]]
    )


def labels(spark, records):
    return make_df(spark, records, "doc_id bigint, domain string")


@pytest.fixture(scope="module")
def docs(spark):
    mixed_text = (
        generate_text(0, 3, DOMAIN_ALPHABETS["north"])
        + " "
        + generate_text(0, 3, DOMAIN_ALPHABETS["south"])
    )
    edge_cases = [
        (1000, None),
        (1001, ""),
        (None, make_domain_text(1)),
        (1002, make_domain_text(2)),
        (1002, make_domain_text(2)),
        (1003, mixed_text),
    ]
    return make_documents_df(
        spark,
        [
            *((doc_id, make_domain_text(doc_id)) for doc_id in range(1000)),
            *edge_cases,
            (1004, "ab" * 500_000),
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    train_labels = [(doc_id, DOMAINS[doc_id % 10]) for doc_id in range(200)]
    return mixing.fit_domain_classifier(
        docs,
        labels(spark, [*train_labels, (1000, None), (None, "west")]),
        [*DOMAIN_ALPHABETS, "east"],
    )


def test_sampling_rates_meet_targets_with_minimal_adjustment(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"north": 2, "south": 1, "west": 1, "east": 7}
    )
    rate_rows = mixture.rates.collect()
    assert classifier.domains == tuple(DOMAIN_ALPHABETS)
    assert all(
        row.posteriors[DOMAINS[row.doc_id % 10]] == max(row.posteriors)
        for row in rate_rows[200:400]
    )

    posteriors = np.array(
        [[row.posteriors[domain] for domain in DOMAIN_ALPHABETS] for row in rate_rows]
    )
    n_tokens, rates = np.array([(row.n_tokens, row.rate) for row in rate_rows]).T
    targets = n_tokens.sum() * np.array([0.5, 0.25, 0.25])
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert rates * n_tokens @ posteriors == pytest.approx(targets, rel=1e-3)
    assert list(mixture.expected.values()) == pytest.approx(targets, rel=1e-3)
    adjustments = np.linalg.solve(
        posteriors.T * n_tokens @ posteriors, targets - n_tokens @ posteriors
    )
    assert rates == pytest.approx(1 + posteriors @ adjustments, rel=1e-3)

    sample = mixture.sample(docs)
    expected_counts = Counter()
    for row in rate_rows:
        expected_counts[row.doc_id] += row.n_copies
        assert abs(row.n_copies - row.rate) < 1
    assert (
        Counter(doc_id for (doc_id,) in rows(sample.select("doc_id")))
        == +expected_counts
    )
    assert np.array(
        [row.n_copies for row in rate_rows]
    ) * n_tokens @ posteriors == pytest.approx(targets, rel=0.08)
    assert sample.columns == docs.columns
    assert "Exchange" not in get_physical_plan(sample)


def test_clipped_sampling_rates_still_meet_targets(docs, classifier):
    low_confidence_model = mixing.DomainClassifier(
        classifier.domains, classifier.log_priors, classifier.log_likelihoods, 0.04
    )
    mixture = mixing.fit_mixture(
        docs,
        low_confidence_model,
        {"north": 0.4, "south": 0.3, "west": 0.3},
        max_rate=2.9,
    )
    rates = [rate for (rate,) in rows(mixture.rates.select("rate"))]
    assert min(rates) >= 0
    assert max(rates) == 2.9
    assert mixture.expected == pytest.approx(mixture.targets, rel=1e-3)


def test_warns_on_infeasible_targets(docs, classifier):
    with pytest.warns(UserWarning, match="misses its target"):
        mixture = mixing.fit_mixture(docs, classifier, {"west": 1}, max_rate=2)
    assert rows(mixture.rates.selectExpr("min(rate)", "max(rate)")) == [(0, 2)]


def test_corpus_is_unchanged_without_labels(spark, docs):
    classifier = mixing.fit_domain_classifier(
        docs, labels(spark, []), list(DOMAIN_ALPHABETS)
    )
    assert rows(
        mixing.fit_mixture(docs, classifier, {"north": 1})
        .rates.select("n_copies")
        .distinct()
    ) == [(1,)]


def test_empty_table(spark, classifier):
    empty_docs = make_documents_df(spark, [])
    mixture = mixing.fit_mixture(empty_docs, classifier, {"north": 1})
    assert rows(mixture.rates) == rows(mixture.sample(empty_docs)) == []
