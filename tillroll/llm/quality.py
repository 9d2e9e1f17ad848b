"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so training needs
only fixed-size normal equations, which are aggregated per partition. All labelled documents are
used for training. Their leave-one-out scores, which ridge regression gives in closed form, are
then calibrated by isotonic regression.
"""

import math
import operator
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop, zeroifnull

from tillroll.llm.documents import text_or_empty
from tillroll.llm.tasks import ROWS_PER_SLICE, to_matrix, make_arrow_udf, sum_over_rows
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

N_FEATURES = 384
RIDGE = 0.1
# Bin count and range of the ridge score histogram used for calibration.
N_BINS = 2_000
SCORE_RANGE = (-0.5, 1.5)
# Target examples per task, so that a task's input is larger than the normal equations it returns.
EXAMPLES_PER_TASK = 20_000

# Byte classes whose fractions of a text are used as features.
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_IS_OF_KIND = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_KINDS.values()],
    np.float64,
)
STATISTICS = (
    "n_words",
    "word_length",
    "line_length",
    *BYTE_KINDS,
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
    "finished_lines",
    "compressed_size",
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random features, using a document's typical distance from the mean as the kernel bandwidth."""
        rng = np.random.default_rng(seed)
        bandwidths = np.where(stddevs > 1e-9, stddevs, 1.0) * math.sqrt(len(stddevs))
        frequencies = (
            rng.standard_normal((len(stddevs), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with a trailing column of ones for the intercept."""
        features = np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and a monotonic calibration curve from ``ridge_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from the output of :func:`document_statistics`."""

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            starts = range(0, len(batch), ROWS_PER_SLICE)
            raw_scores = [
                self.features(to_matrix(batch.slice(start, ROWS_PER_SLICE)))
                @ self.weights
                for start in starts
            ]
            return pa.array(
                np.interp(
                    np.concatenate([[], *raw_scores]),
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        return predict(statistics)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_features: int = N_FEATURES,
    ridge_penalty: float = RIDGE,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents labelled 1 or 0 in ``labels``, then score every document. Texts are read once.

    Returns one row per input row: the id, a ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5).
    Scores depend only on the text. Null text is treated as empty and scored normally, and texts
    are never truncated. Null labels are ignored and multiple labels for one id are averaged; with
    no labels, every score is 0.5. Rows with null or duplicate ids are scored normally. Other
    columns are ignored, and empty input returns no rows.
    """
    stats_df = materialize(
        docs.select(
            col(id_col).alias("id"), document_statistics(text_col).alias("statistics")
        )
    )
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    ).dropna()
    model = fit_quality_model(
        stats_df,
        valid_labels.groupBy("id").agg(avg("label").alias("label")),
        n_features,
        ridge_penalty,
        seed,
    )
    scored_df = stats_df.select(
        col("id").alias(id_col), model.score("statistics").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_statistics(text: Column | str) -> Column:
    """Compute a text's vocabulary-free :data:`STATISTICS`: log-scaled sizes and square roots of ratios."""
    return make_arrow_udf(_compute_text_statistics, "array<double>")(
        text_or_empty(text).cast("binary")
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = N_FEATURES,
    ridge_penalty: float = RIDGE,
    seed: int = 0,
) -> QualityModel:
    """Fit a model given the ``id`` and ``statistics`` of all documents and the ``id`` and ``label`` of a subset."""
    stddev_exprs = [
        zeroifnull(stddev_pop(col("statistics")[index]))
        for index in range(len(STATISTICS))
    ]
    features = FourierFeatures.draw(
        np.array(stats_df.agg(*stddev_exprs).first()), n_features, seed
    )
    labelled_df, metrics = materialize_with_metrics(
        null_safe_join(stats_df, labels, ["id"]).drop("id"), n=F.count("*")
    )
    examples = labelled_df.coalesce(max(1, math.ceil(metrics["n"] / EXAMPLES_PER_TASK)))

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features(to_matrix(batch["statistics"]))
        return design.T @ np.column_stack([design, batch["label"].to_numpy()])

    normal_equations = sum_over_rows(
        examples, compute_normal_equations, (n_features + 1, n_features + 2)
    )
    inverse = np.linalg.inv(
        normal_equations[:, :-1] + ridge_penalty * np.eye(n_features + 1)
    )
    weights = inverse @ normal_equations[:, -1]

    def compute_loo_histogram(batch: pa.RecordBatch) -> np.ndarray:
        design = features(to_matrix(batch["statistics"]))
        label = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        loo_scores = np.clip(
            (design @ weights - leverage * label) / (1 - leverage), *SCORE_RANGE
        )
        return np.array(
            [
                np.histogram(loo_scores, N_BINS, SCORE_RANGE, weights=w)[0]
                for w in (None, loo_scores, label)
            ]
        )

    calibration_curve = fit_isotonic_curve(
        *sum_over_rows(examples, compute_loo_histogram, (3, N_BINS))
    )
    release_materialized(labelled_df)
    return QualityModel(features, weights, *calibration_curve)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) over the bins, and return each pool's mean score and mean label."""
    pools = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools or [[1, 0, 0.5]]).T
    return scores / sizes, np.clip(labels / sizes, 0, 1)


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    ratios = [
        *(
            _IS_OF_KIND
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
        min(len(zlib.compress(text, 1)) / n_bytes, 1),
    ]
    return [
        *map(math.log1p, (len(words), len(text) / n_words, len(text) / n_lines)),
        *map(math.sqrt, ratios),
    ]
