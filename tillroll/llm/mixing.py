"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A
document with ``t`` tokens and posterior ``p`` that is sampled at rate ``r`` contributes an expected
``r * t * p`` tokens to them. Starting with all rates at 1, projected gradient descent minimises the
squared distance between the expected totals and their targets while keeping rates non-negative.

Rates are never stored between passes. Each pass updates a rate by the dot product of the document's
posterior and one small gradient vector, so tasks replay the gradient history and a failed task only
recomputes its own rows.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.documents import MAX_EXAMPLES, sample_labelled_examples, text_or_empty
from tillroll.llm.tasks import to_matrix, make_arrow_udf, sum_over_rows
from tillroll.workspace import materialize, release_materialized

N_BYTE_PAIRS = 1 << 16
SMOOTHING = 0.1
# Candidate log-likelihood scale factors to search when calibrating the classifier.
INVERSE_TEMPERATURES = 2.0 ** np.arange(-6, 3.5, 0.5)
TOLERANCE = 1e-4
MAX_PASSES = 60
# Keeps gradient steps bounded when the posteriors barely distinguish two domains.
DAMPING = 1e-6
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over byte bigrams, with temperature scaling to avoid overconfident posteriors."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float

    def membership(self, text: Column | str) -> Column:
        """Return a struct of the text's whitespace-delimited token count, ``n_tokens``, and its ``posteriors``."""

        def classify(text: bytes) -> dict:
            posteriors = np.exp(
                self.log_posteriors(text, np.array([self.sharpness]))[0]
            )
            return {"n_tokens": len(text.split()), "posteriors": posteriors}

        return_type = "struct<n_tokens: bigint, posteriors: array<double>>"
        return make_arrow_udf(classify, return_type)(text_or_empty(text).cast("binary"))

    def log_posteriors(
        self, text: bytes, inverse_temperatures: np.ndarray
    ) -> np.ndarray:
        """Return one row of log posteriors per inverse temperature.

        Bytes are not independent, so the log-likelihood is scaled to grow with the square root of the length.
        """
        pairs = _byte_pairs(text)
        scores = self.log_likelihoods.take(pairs, axis=1).sum(axis=1) / math.sqrt(
            max(len(pairs), 1)
        )
        logits = self.log_priors + inverse_temperatures[:, None] * scores
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class RateRule:
    """Gradient descent history from which any document's sampling rate can be recomputed."""

    start: float
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rates and the Nesterov lookahead point at which to evaluate the next gradient."""
        rates = lookahead = np.full(len(posteriors), min(self.start, self.max_rate))
        for step, gradient in enumerate(self.gradients):
            previous_rates = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
            lookahead = rates + step / (step + 3) * (rates - previous_rates)
        return rates, lookahead

    def rate(self, membership: Column | str) -> Column:
        @arrow_udf("double")
        def compute_rates(memberships: pa.Array) -> pa.Array:
            return pa.array(self.replay(to_matrix(memberships.field("posteriors")))[0])

        return compute_rates(membership)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with per-domain token ``targets`` and the resulting ``expected`` token counts.

    ``rates`` has one row per document: the id, ``n_tokens``, ``posteriors`` by domain, the ``rate``,
    and ``n_copies``, which is the rate stochastically rounded using a hash of the id.
    """

    classifier: DomainClassifier
    rule: RateRule
    targets: dict[str, float]
    expected: dict[str, float]
    rates: DataFrame
    seed: int

    def sample(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``n_copies`` unchanged copies of each row. Texts are reclassified to avoid shuffling them."""
        rate = self.rule.rate(self.classifier.membership(text_col))
        with_counts = docs.select(
            struct("*").alias("row"),
            _sample_copy_count(rate, col(id_col), self.seed).alias("n_copies"),
        )
        return with_counts.select(
            "row", explode(array_repeat(lit(0), "n_copies"))
        ).select("row.*")


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    label_col: str = "domain",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Train a classifier for ``domains`` on the full text of at most ``max_examples`` labelled documents.

    Null labels are ignored, and labels outside ``domains`` map to ``other``. Domains with no
    examples are dropped. If there are no examples at all, every document is classified as ``other``.
    """
    domain_names = list(dict.fromkeys([*domains, OTHER_DOMAIN]))
    label = col(label_col).cast("string")
    label_index = (
        array_position(
            lit(domain_names),
            when(label.isin(domain_names), label).when(label.isNotNull(), OTHER_DOMAIN),
        )
        - 1
    )
    materialized_examples = sample_labelled_examples(
        docs, labels, label_index, id_col, text_col, max_examples
    )
    examples = materialized_examples.select(col("text").cast("binary"), "label")

    def count_byte_pairs(batch: pa.RecordBatch) -> np.ndarray:
        """Count byte pairs per domain, with the domain's example count in the last column."""
        counts = np.zeros((len(domain_names), N_BYTE_PAIRS + 1))
        for text, domain in zip(batch["text"], batch["label"].to_pylist()):
            np.add.at(counts[domain], _byte_pairs(text.as_py()), 1.0)
            counts[domain, -1] += 1
        return counts

    counts = sum_over_rows(
        examples, count_byte_pairs, (len(domain_names), N_BYTE_PAIRS + 1)
    )
    observed_domains = np.flatnonzero(counts[:, -1]).tolist() or [
        domain_names.index(OTHER_DOMAIN)
    ]
    pair_counts = counts[observed_domains, :-1] + SMOOTHING
    example_counts = counts[observed_domains, -1] + SMOOTHING
    classifier = DomainClassifier(
        tuple(domain_names[domain] for domain in observed_domains),
        np.log(example_counts / example_counts.sum()),
        np.log(pair_counts / pair_counts.sum(axis=1, keepdims=True)),
        sharpness=1.0,
    )

    def score_temperatures(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            classifier.log_posteriors(text.as_py(), INVERSE_TEMPERATURES)[
                :, observed_domains.index(domain)
            ]
            for text, domain in zip(batch["text"], batch["label"].to_pylist())
        )

    best_inverse_temperature = INVERSE_TEMPERATURES[
        np.argmax(
            sum_over_rows(examples, score_temperatures, INVERSE_TEMPERATURES.shape)
        )
    ]
    release_materialized(materialized_examples)
    return replace(classifier, sharpness=float(best_inverse_temperature))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    size: float = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` for each document to match the domain ``weights``.

    The mixture's expected token count is ``size`` times that of ``docs``. Weights are normalised to
    sum to 1 over the classifier's domains, and missing weights default to 0. If no domain has a
    weight, the corpus keeps its proportions. If the targets cannot be met, the closest rates found
    are returned with a warning.

    Null and empty texts have no tokens and get the rate implied by the prior. Texts are not truncated.
    Identical texts get identical rates, and rows with the same id, including null, share a rounding
    threshold. Other columns are ignored, and empty input produces no rows.
    """
    if size < 0 or max_rate < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights, size and rates cannot be negative.")
    memberships = materialize(
        docs.select(
            col(id_col).alias("id"), classifier.membership(text_col).alias("membership")
        )
    )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], np.float64
    )
    rule, targets, expected = _fit_rate_rule(
        memberships.select("membership.*"), domain_weights, RateRule(size, max_rate)
    )

    posteriors = [
        col("membership.posteriors")[index].alias(name)
        for index, name in enumerate(classifier.domains)
    ]
    rates = memberships.withColumn("rate", rule.rate("membership")).select(
        col("id").alias(id_col),
        "membership.n_tokens",
        struct(*posteriors).alias("posteriors"),
        "rate",
        _sample_copy_count(col("rate"), col("id"), seed).alias("n_copies"),
    )
    targets, expected = (
        dict(zip(classifier.domains, totals.tolist())) for totals in (targets, expected)
    )
    return Mixture(classifier, rule, targets, expected, rates, seed)


def _fit_rate_rule(
    memberships: DataFrame, weights: np.ndarray, rule: RateRule
) -> tuple[RateRule, np.ndarray, np.ndarray]:
    """Return the fitted rule and the target and expected token counts per domain.

    Residuals are preconditioned with the inverse of the posteriors' Gram matrix. This makes a step
    size of 1 stable, and it reaches the targets in one step unless a rate is clipped.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        posteriors = to_matrix(batch["posteriors"])
        return posteriors.T * batch["n_tokens"].to_numpy() @ posteriors

    def sum_expected_tokens(batch: pa.RecordBatch) -> np.ndarray:
        posteriors = to_matrix(batch["posteriors"])
        return (
            np.array(rule.replay(posteriors))
            * batch["n_tokens"].to_numpy()
            @ posteriors
        )

    gram = sum_over_rows(memberships, compute_gram_matrix, (len(weights), len(weights)))
    corpus_totals = gram.sum(axis=0)
    n_tokens = gram.sum()
    targets = rule.start * (
        weights / weights.sum() * n_tokens if weights.any() else corpus_totals
    )
    preconditioner = np.linalg.pinv(gram + DAMPING * n_tokens * np.eye(len(weights)))
    abs_tolerance = TOLERANCE * targets.sum()

    expected = lookahead = min(rule.start, rule.max_rate) * corpus_totals
    for _ in range(MAX_PASSES):
        if np.abs(expected - targets).max() <= abs_tolerance:
            break
        rule = replace(
            rule, gradients=(*rule.gradients, preconditioner @ (lookahead - targets))
        )
        previous_totals = np.array([expected, lookahead])
        expected, lookahead = sum_over_rows(
            memberships, sum_expected_tokens, previous_totals.shape
        )
        if np.abs(previous_totals - expected).max() <= abs_tolerance / 100:
            break
    if (max_error := np.abs(expected - targets).max()) > abs_tolerance:
        warnings.warn(
            f"A domain misses its target by {max_error / targets.sum():.2%} of the mixture.",
            stacklevel=3,
        )
    return rule, targets, expected


def _byte_pairs(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.intp)
    return codes[:-1] << 8 | codes[1:]


def _sample_copy_count(rate: Column, doc_id: Column, seed: int) -> Column:
    uniform_draw = pmod(xxhash64(doc_id, lit(seed)), lit(1 << 32)) / (1 << 32)
    return floor(rate + uniform_draw).cast("int")
