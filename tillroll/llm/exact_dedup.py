"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer
surrogate id (its ``name``). Adjacent ids are paired and each distinct pair gets a new id, until
every text is reduced to a single id. Two texts get the same final id if and only if they are equal:
hashes only select the bucket in which a value is sorted. Everything runs as Spark expressions, and
the texts are shuffled once.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.once import pushdown_barrier
from tillroll.llm.documents import (
    ascii_lower,
    document_key,
    deduplicate_by_verdict,
    text_or_empty,
)
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    get_shuffle_partitions,
)

BLOCK_BYTES = 1024
N_BUCKETS = 1 << 24
# Exceeds the pairing depth of any text, so a surrogate id and its level can be packed into one integer.
N_LEVELS = 32


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = ascii_lower,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose texts are equal after ``normalise``, marking the largest id in each group as kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256``
    of the normalised text for comparison across runs, and ``identity``, the text's surrogate id
    within this run.

    Null text is treated as empty, and texts may have any length. A null id sorts lowest. Rows with
    the same id and text are all counted and get the same result. If duplicates share the largest id
    but differ before normalisation, one of them is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    verdicts = _mark_duplicates(docs, id_col, text_col, normalise, block_bytes)
    return verdicts.select(
        col("key.id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = ascii_lower,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unmodified row per group found by :func:`find_exact_duplicates`."""
    return deduplicate_by_verdict(
        docs,
        document_key(id_col, text_col),
        _mark_duplicates(docs, id_col, text_col, normalise, block_bytes),
    )


def _mark_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    normalise: Callable[[Column], Column],
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        pushdown_barrier(normalise(text_or_empty(text_col)).cast("binary")).alias(
            "bytes"
        ),
    ).withColumn(
        "width", greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    )
    blocks = expr(
        f"transform(sequence(0, width - 1), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))"
    )

    doc_metadata, metrics = materialize_with_metrics(
        texts.select(
            "key",
            "width",
            sha2("bytes", 256).alias("text_sha256"),
            _hash_buckets(blocks),
        ),
        n_blocks=expr("zeroifnull(sum(width))"),
        widest=expr("coalesce(max(width), 1)"),
    )
    hot_buckets = _find_hot_buckets(doc_metadata, metrics["n_blocks"])
    levels = [
        _assign_block_ids(
            texts.select("key", "width", posexplode(blocks).alias("place", "value")),
            hot_buckets,
        )
    ]
    for _ in range((metrics["widest"] - 1).bit_length()):
        levels.append(_assign_pair_ids(levels[-1]))

    identities_by_level = [
        level_ids.filter("width = 1").select(
            "key", (col("name") * N_LEVELS + level).alias("identity")
        )
        for level, level_ids in enumerate(levels)
    ]
    identities = reduce(DataFrame.union, identities_by_level).distinct()
    with_identity = materialize(
        null_safe_join(doc_metadata.select("key", "text_sha256"), identities, ["key"])
    )
    release_materialized(doc_metadata, *levels)

    groups = with_identity.groupBy("identity").agg(
        F.max("key").alias("keeper"), count("*").alias("group_size")
    )
    return null_safe_join(with_identity, groups, ["identity"]).selectExpr(
        "*", "keeper.id AS keep_id", "key = keeper AS kept"
    )


def _hash_bucket(value: Column | str) -> Column:
    return pmod(xxhash64(value), lit(N_BUCKETS)).cast("int")


def _hash_buckets(blocks: Column) -> Column:
    return transform(blocks, _hash_bucket).alias("buckets")


def _surrogate_id(*partition_cols: str) -> Column:
    """Build a positive surrogate id for ``value`` from its bucket and its dense rank in the window partition."""
    rank = dense_rank().over(
        Window.partitionBy("bucket", *partition_cols).orderBy("value")
    )
    return rank.cast("bigint") * N_BUCKETS + col("bucket")


def _find_hot_buckets(doc_metadata: DataFrame, n_blocks: int) -> list[int]:
    """Collect the buckets larger than half an average partition. Their count is below twice the partition count."""
    skew_threshold = n_blocks / (2 * get_shuffle_partitions(doc_metadata.sparkSession))
    bucket_counts = (
        doc_metadata.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    return [
        row.bucket
        for row in bucket_counts.filter(col("count") > max(skew_threshold, 1)).collect()
    ]


def _assign_block_ids(blocks: DataFrame, hot_buckets: list[int]) -> DataFrame:
    """Materialize the block id (``name``) at each position (``place``) of each text.

    Hot buckets are salted by ``lane`` and each salted group is sorted separately to assign
    provisional ids. One copy of each block per salt is then sorted again, giving the same ids
    as a single unsalted sort.
    """
    passthrough_cols = ["key", "width", "place"]
    blocks = blocks.withColumn("bucket", _hash_bucket("value"))
    if not hot_buckets:
        return materialize(
            blocks.select(*passthrough_cols, _surrogate_id().alias("name"))
        )

    is_hot = col("bucket").isin(hot_buckets)
    salt = pmod(
        xxhash64("key", "place"), lit(get_shuffle_partitions(blocks.sparkSession))
    )
    is_first = (
        ~lag("value")
        .over(Window.partitionBy("bucket", "lane").orderBy("value"))
        .eqNullSafe(col("value"))
    )
    representative = when(is_hot & is_first, col("value")).alias("value")
    salted = blocks.withColumn("lane", when(is_hot, salt))
    provisional_ids = materialize(
        salted.select(
            *passthrough_cols,
            "bucket",
            "lane",
            _surrogate_id("lane").alias("name"),
            representative,
        )
    )
    id_mapping = provisional_ids.filter("value IS NOT NULL").select(
        "lane", "name", _surrogate_id().alias("final_name")
    )
    remapped = provisional_ids.join(id_mapping, ["lane", "name"]).select(
        *passthrough_cols, "final_name"
    )
    block_ids = materialize(
        provisional_ids.filter("lane IS NULL")
        .select(*passthrough_cols, "name")
        .union(remapped)
    )
    release_materialized(provisional_ids)
    return block_ids


def _assign_pair_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent ids in texts that still have several. Pad an unpaired last id with 0."""
    pair_sql = "struct(max(IF(place % 2 = 0, name, 0)) AS left, max(IF(place % 2 = 1, name, 0)) AS right)"
    pairs = (
        level_ids.filter("width > 1")
        .groupBy(
            "key",
            expr("int((width + 1) div 2) AS width"),
            expr("int(place div 2) AS pair"),
        )
        .agg(expr(pair_sql).alias("value"))
    )
    distinct_pairs = (
        pairs.select("value").distinct().withColumn("bucket", _hash_bucket("value"))
    )
    pair_ids = null_safe_join(
        pairs, distinct_pairs.select("value", _surrogate_id().alias("name")), ["value"]
    )
    return materialize(pair_ids.selectExpr("key", "width", "pair AS place", "name"))
