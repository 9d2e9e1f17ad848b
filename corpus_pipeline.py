"""Preprocess raw documents into training token ids: filter, deduplicate, mix domains and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``
and ``labels`` tables used to fit the models. Stages read only ``doc_id`` and ``text``, and all but
the last preserve the columns of ``docs``, regardless of their names.

Null text is treated as empty: it is not toxic and has no tokens. All empty and blank texts are
duplicates of each other. Texts are never truncated, and null ids sort first. Deduplication keeps
one of each set of identical rows; mixing may then intentionally upsample a row, repeating its id.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, pieces, queries, simhash, toxicity
from tillroll.llm.tasks import use_small_batches
from tillroll.workspace import materialize, release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model classifies as toxic."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each cluster."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain reaches its target token share."""
    use_small_batches(spark)
    return queries.fit_domain_mixture(spark, sf_dir, docs).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that it round-trips."""
    use_small_batches(spark)
    return pieces.encode(docs, queries.load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
