"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document, under a
Dirichlet prior (Monroe, Colaresi and Quinn 2008). One linear scan finds all maximal scoring
segments of a text (Ruzzo and Tompa 1999). In clean text, segment scores minus the log of the text
length follow a Gumbel distribution (Karlin and Altschul 1990), and a Gumbel CDF fitted to
held-out examples converts them to probabilities. This detects short passages in texts of any
length without flagging a long text because of one isolated word.
"""

import math
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.llm.documents import MAX_EXAMPLES, sample_labelled_examples, sanitise_utf8
from tillroll.llm.tasks import make_arrow_udf
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

WORD = re.compile(r"\w+")
# An out-of-vocabulary word falls back to the score of its stem, a prefix of this length.
STEM_LETTERS = 5
# Prior pseudocount per term, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# Minimum log-odds and log-likelihood ratio for a term to get its own score.
# All other terms share one pooled score, which is slightly negative.
MIN_LOG_ODDS = 2.0
MIN_EVIDENCE = 7.0
# A term also needs this frequency in the toxic class, capping a lexicon at a million words and a million stems.
MIN_TOXIC_FREQUENCY = 1e-6
MAX_POOLED_SCORE = -1e-3
N_FOLDS = 5
# Examples are treated as near duplicates if they share three of their eight MinHash values.
N_SKETCHES = 8
MIN_SHARED_SKETCHES = 3
SKETCH_WORDS = 5
# Candidate Gumbel scales for calibration; the theoretical value for independent words is 1.
SCALES = (1.0, 1.5, 2.0, 3.0, 5.0)
# Calibration rounds log-likelihood ratios to one decimal place and caps them at this value.
SATURATION_LIMIT = 100.0

RESULT_SCHEMA = "struct<score: double, passages: array<struct<start: int, end: int, log_odds: double, probability: double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of significant words and stems, with a pooled score for all other words."""

    words: dict[str, float]
    stems: dict[str, float]
    pooled: float

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Return the first word index, last word index and score of every maximal scoring segment."""
        fallback_scores = map(
            self.stems.get,
            map(itemgetter(slice(STEM_LETTERS)), words),
            repeat(self.pooled),
        )
        return find_maximal_segments(
            np.fromiter(
                map(self.words.get, words, fallback_scores), np.float64, len(words)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, with the location and scale of the Gumbel CDF that converts its scores to probabilities."""

    lexicon: Lexicon
    location: float
    scale: float

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``score`` and its significant ``passages``."""
        return make_arrow_udf(self._judge, RESULT_SCHEMA)(sanitise_utf8(text))

    def _judge(self, text: str) -> dict:
        words = _tokenise(text)
        segments = self.lexicon.segments(words)
        if not segments:
            return {"score": 0.0, "passages": []}
        scores = [score for *_, score in segments]
        probabilities = _gumbel_cdf(
            np.array(scores) - math.log(len(words)), self.location, self.scale
        )
        spans = (
            [word.span() for word in WORD.finditer(_lower(text))]
            if probabilities.max() >= 0.5
            else []
        )
        passages = [
            {
                "start": spans[first][0],
                "end": spans[last][1],
                "log_odds": score,
                "probability": probability,
            }
            for (first, last, score), probability in zip(segments, probabilities)
            if probability >= 0.5
        ]
        return {
            "score": _gumbel_cdf(
                _log_mean_likelihood_ratio(scores, len(words)),
                self.location,
                self.scale,
            ),
            "passages": passages,
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents labelled 1 or 0 in ``labels``.

    Duplicates and near duplicates are down-weighted to count as one example, so ordinary words in
    mass-posted text are not learned as toxic. Calibration uses out-of-fold scores. Null labels
    are ignored. Unless both classes have examples, the model predicts nothing as toxic.
    """
    examples = sample_labelled_examples(
        docs, labels, col(label_col).cast("boolean"), id_col, text_col, max_examples
    )
    weights_and_folds = _assign_weights_and_folds(examples)
    weighted_examples = examples.join(broadcast(weights_and_folds), "id")
    *fold_lexicons, lexicon = _fit_lexicons(weighted_examples)
    model = ToxicityModel(lexicon, *_calibrate(weighted_examples, fold_lexicons))
    release_materialized(examples, weights_and_folds)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, a ``score`` from 0 to 1, ``predicted`` (1 if score >= 0.5) and ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, its ``log_odds`` and its own
    ``probability`` of at least 0.5. Texts are never truncated. Texts that are null, empty or have no
    significant words score 0. Ids are passed through, so they may be null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    scored_df = docs.select(
        col(id_col).alias("id"), model.verdict(text_col).alias("verdict")
    )
    predicted = (col("verdict.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        col("id").alias(id_col), "verdict.score", predicted, "verdict.passages"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts as toxic, without a shuffle. Other rows are unchanged."""
    return docs.filter(model.verdict(text_col)["score"] < 0.5)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring segment, in linear time (Ruzzo-Tompa)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry holds a segment's first and last index, the prefix sums before and after it, and the
    # index of the nearest earlier entry with a lower starting prefix sum.
    segments = []
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, prev_index = last, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= start_sum:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            first, _, start_sum, _, prev_index = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, last, start_sum, end_sum, prev_index))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in segments
    ]


def _lower(text: str) -> str:
    # The dotted capital I is the only letter that gets longer when lower-cased, which would shift offsets.
    return text.replace("İ", "i").lower()


def _tokenise(text: str) -> list[str]:
    return WORD.findall(_lower(text))


def _log_mean_likelihood_ratio(scores: Iterable[float], n_words: int) -> float:
    """Return the log of the segments' summed likelihood ratios, normalised by the number of start positions."""
    return np.logaddexp.reduce(scores, initial=-np.inf) - math.log(max(n_words, 1))


def _gumbel_cdf(x, location, scale):
    return np.exp(-np.exp(np.minimum((location - x) / scale, SATURATION_LIMIT)))


def _assign_weights_and_folds(examples: DataFrame) -> DataFrame:
    """Materialize one row per id with its ``weight`` and ``fold``. Near duplicates tend to share a fold."""
    hash_multipliers = (
        np.random.default_rng(0).integers(1 << 63, size=N_SKETCHES + 1) | 1
    )

    def compute_minhash(text: bytes) -> list[int]:
        word_hashes = np.fromiter(
            map(zlib.crc32, text.lower().split() or [b""]), np.int64
        )
        shingle_hashes = word_hashes
        for offset in range(1, min(SKETCH_WORDS, len(word_hashes))):
            shingle_hashes = (
                shingle_hashes[:-1] * hash_multipliers[0] + word_hashes[offset:]
            )
        return [
            (shingle_hashes * multiplier).min() for multiplier in hash_multipliers[1:]
        ]

    signature = make_arrow_udf(compute_minhash, "array<bigint>")(
        col("text").cast("binary")
    )
    hashes = materialize(
        examples.select("id", posexplode(signature).alias("slot", "hash"))
    )
    hash_counts = hashes.groupBy("slot", "hash").agg(F.count("*").alias("n_holders"))
    slot_counts = [
        F.max(when(col("slot") == slot, col("n_holders"))) for slot in range(N_SKETCHES)
    ]
    n_copies = sort_array(array(*slot_counts), asc=False)[MIN_SHARED_SKETCHES - 1]
    weights_and_folds = materialize(
        null_safe_join(hashes, hash_counts, ["slot", "hash"])
        .groupBy("id")
        .agg(
            (1 / n_copies).alias("weight"),
            expr(f"int(pmod(xxhash64(min(hash)), {N_FOLDS})) AS fold"),
        )
    )
    release_materialized(hashes)
    return weights_and_folds


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, then one on all folds. Each word is counted once per example."""
    count_cols = {
        f"n_{label}_{fold}": (label, fold)
        for label in (True, False)
        for fold in range(N_FOLDS)
    }
    sum_exprs = {name: zeroifnull(F.sum(name)).alias(name) for name in count_cols}
    distinct_words_udf = make_arrow_udf(
        lambda text: list(set(_tokenise(text))), "array<string>"
    )
    word_counts, totals = materialize_with_metrics(
        examples.select(
            "label", "fold", "weight", explode(distinct_words_udf("text")).alias("term")
        )
        .groupBy("term")
        .agg(
            *(
                expr(f"sum(IF(label = {label} AND fold = {fold}, weight, 0)) AS {name}")
                for name, (label, fold) in count_cols.items()
            )
        ),
        **sum_exprs,
    )
    stem_counts = (
        word_counts.filter(length("term") >= STEM_LETTERS)
        .groupBy(substring("term", 1, STEM_LETTERS).alias("term"))
        .agg(*sum_exprs.values())
    )
    terms = word_counts.withColumn("is_stem", lit(False)).unionByName(
        stem_counts.withColumn("is_stem", lit(True))
    )

    def get_class_counts(source, holdout_fold: int) -> list:
        """Return the toxic and clean counts, excluding ``holdout_fold``."""
        train_folds = [fold for fold in range(N_FOLDS) if fold != holdout_fold]
        return [
            sum(source[f"n_{label}_{fold}"] for fold in train_folds)
            for label in (True, False)
        ]

    holdout_folds = range(N_FOLDS + 1)
    scores = array(
        *(
            _log_odds_if_significant(
                *get_class_counts(terms, fold), *get_class_counts(totals, fold)
            )
            for fold in holdout_folds
        )
    )
    significant_terms = (
        terms.withColumn("scores", scores).filter(exists("scores", isnotnull)).collect()
    )
    release_materialized(word_counts)

    lexicons = []
    for fold in holdout_folds:
        rows = [row for row in significant_terms if row.scores[fold] is not None]
        word_scores, stem_scores = (
            {row.term: row.scores[fold] for row in rows if row.is_stem == is_stem}
            for is_stem in (0, 1)
        )
        disjoint_counts = [
            get_class_counts(row, fold)
            for row in rows
            if row.is_stem or row.term[:STEM_LETTERS] not in stem_scores
        ]
        pooled_toxic_freq, pooled_clean_freq = 1 - np.sum(disjoint_counts, axis=0) / (
            np.array(get_class_counts(totals, fold)) + PRIOR_COUNT
        )
        lexicons.append(
            Lexicon(
                word_scores,
                stem_scores,
                min(math.log(pooled_toxic_freq / pooled_clean_freq), MAX_POOLED_SCORE),
            )
        )
    return lexicons


def _log_odds_if_significant(
    toxic_count: Column, clean_count: Column, n_toxic: float, n_clean: float
) -> Column:
    if not (n_toxic and n_clean):
        return lit(None).cast("double")
    classes = [
        (toxic_count, n_toxic / (n_toxic + n_clean)),
        (clean_count, n_clean / (n_toxic + n_clean)),
    ]
    log_toxic, log_clean = (
        log(count / class_prior + PRIOR_COUNT) for count, class_prior in classes
    )
    total_count = toxic_count + clean_count
    log_likelihood_ratio = sum(
        zeroifnull(count * log(try_divide(count, class_prior * total_count)))
        for count, class_prior in classes
    )
    log_odds = log_toxic - log_clean
    return when(
        (log_odds >= MIN_LOG_ODDS)
        & (log_likelihood_ratio >= MIN_EVIDENCE)
        & (toxic_count >= MIN_TOXIC_FREQUENCY * n_toxic),
        log_odds,
    )


def _calibrate(
    examples: DataFrame, fold_lexicons: list[Lexicon]
) -> tuple[float, float]:
    """Grid-search for the Gumbel location and scale that minimise squared error on held-out examples."""

    def score_out_of_fold(text: str, fold: int) -> float:
        words = _tokenise(text)
        scores = [score for *_, score in fold_lexicons[fold].segments(words)]
        return (
            round(
                min(_log_mean_likelihood_ratio(scores, len(words)), SATURATION_LIMIT), 1
            )
            if scores
            else None
        )

    histogram = (
        examples.groupBy(
            make_arrow_udf(score_out_of_fold, "double")("text", "fold").alias(
                "evidence"
            ),
            "label",
        )
        .agg(F.sum("weight"))
        .collect()
    )
    # Add one clean pseudo-example with a score of zero to stabilise the fit when the classes are well separated.
    observations = [
        (0.0, False, 1.0),
        *(row for row in histogram if row.evidence is not None),
    ]
    values, labels, weights = np.array(sorted(map(tuple, observations)), np.float64).T
    locations = np.arange(0, SATURATION_LIMIT, 0.1)
    errors = [
        (_gumbel_cdf(values, locations[:, None], scale) - labels) ** 2 @ weights
        for scale in SCALES
    ]
    scale_index, location_index = np.unravel_index(
        np.argmin(errors), (len(SCALES), len(locations))
    )
    return float(locations[location_index]), SCALES[scale_index]
