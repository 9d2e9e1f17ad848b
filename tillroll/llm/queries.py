"""Named queries: functions of ``(spark, data_dir)`` that run one operator over a whole table.

The data directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from tillroll.llm import (
    embedding_dedup,
    exact_dedup,
    mixing,
    pieces,
    pii,
    quality,
    simhash,
    toxicity,
)
from tillroll.llm.piece_model import PieceTransducer
from tillroll.llm.tasks import use_small_batches

# Target fraction of tokens per domain: prose in each language, plus low-quality text.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, "low_quality": 0.05}
# Maximum number of times a document can appear in a mixture.
MAX_EPOCHS = 4.0
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# This key is public and provides no security. Pass a secret key for real data.
EXAMPLE_KEY = "example key"

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count for the target weights."""
    return fit_domain_mixture(
        spark, data_dir, _read_documents_for_udf(spark, data_dir)
    ).rates


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY
) -> DataFrame:
    """Replace the PII in each text with pseudonyms."""
    return pii.pseudonymise(read_table(spark, data_dir, "documents"), key)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and report whether it round-trips."""
    return pieces.encode(
        _read_documents_for_udf(spark, data_dir), load_piece_model(model_path)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, and its duplicate group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third of the labels from training."""
    is_holdout = _assign_fold(3) == 1
    train_labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    scores = quality.score_quality(
        _read_documents_for_udf(spark, data_dir), train_labels
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles, and its duplicate group at Hamming distance <= 3."""
    return simhash.find_near_duplicates(_read_documents_for_udf(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("identity")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, excluding the ``held_out`` fifth from training."""
    scores = toxicity.score_toxicity(
        _read_documents_for_udf(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "passages",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def fit_domain_mixture(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> mixing.Mixture:
    """Fit sampling rates for ``docs`` that target :data:`DOMAIN_WEIGHTS`.

    The domain classifier is trained on the labelled documents in ``data_dir``: low-quality
    documents form one domain, and the rest use their language as the domain.
    """
    train_docs = read_table(spark, data_dir, "documents")
    quality_labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain = when(col("quality") == 0, "low_quality").when(
        col("quality") == 1, col("lang")
    )
    domain_labels = quality_labels.join(
        train_docs.select("doc_id", "lang"), "doc_id"
    ).withColumn("domain", domain)
    classifier = mixing.fit_domain_classifier(
        train_docs, domain_labels, list(DOMAIN_WEIGHTS)
    )
    return mixing.fit_mixture(docs, classifier, DOMAIN_WEIGHTS, max_rate=MAX_EPOCHS)


def load_piece_model(model_path: str | None = None) -> PieceTransducer:
    """Load and compile a SentencePiece model, by default :data:`PIECE_MODEL_FILE` in ``$TOKENIZER_DIR``."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return pieces.compile_model(path.read_bytes())


def _read_documents_for_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0
