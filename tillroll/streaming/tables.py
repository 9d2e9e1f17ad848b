"""Plain Parquet tables with exactly-once micro-batch updates.

Spark retries a failed batch with the same ID and rows. Writes to these tables are idempotent:
applying a batch twice gives the same result as applying it once.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tillroll.operators.joins import null_safe_join, find_new_rows
from tillroll.sources import filesystem
from tillroll.sources.tables import read_if_present
from tillroll.workspace import cached_with_parts, materialize, release_materialized

# Merges existing rows with a batch of updates to produce the new contents of the affected partitions.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Number of segments at one level that a Journal compacts into one segment at the next level.
FAN_IN = 4


def replace_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""
    return lambda target, updates: null_safe_join(
        target, updates.select(*keys), keys, "left_anti"
    ).unionByName(updates)


def aggregate_by_key(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and applies one aggregate function per column."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


def accumulate_by_key(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that combines existing rows and updates using :func:`aggregate_by_key`."""
    return lambda target, updates: target.unionByName(updates).transform(
        aggregate_by_key(keys, **aggregates)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by ``part``. Updates rewrite the affected partitions.

    Intended for reports whose partitions stay small, bounded by the calendar or by low-cardinality keys.
    """

    path: str
    staging_path: str
    schema: str
    part: Column
    combine: MergeFunction

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_parts(spark).drop("part")

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table.

        New partitions are fully staged before the table is modified. A retried batch republishes
        the staged data, so it never merges against a partially updated table.

        The batch is materialized to a scratch table. Caching would keep its stateful operators in the
        lineage, and every task reading it would report to the driver on all their partitions.
        """
        spark = updates.sparkSession
        batch_path = f"{self.staging_path}/batch={batch_id}"
        # Evaluate the batch even on a retry, because doing so commits Spark's state.
        updates = materialize(updates)
        try:
            partitions = updates.agg(collect_set(self.part)).first()[0]
            if not partitions:
                return
            if not (
                filesystem.exists(spark, batch_path)
                and filesystem.exists(spark, f"{self.staging_path}/_SUCCESS")
            ):
                existing_df = (
                    self._read_parts(spark)
                    .filter(col("part").isin(partitions))
                    .drop("part")
                )
                self._stage(
                    self.combine(existing_df, updates), existing_df.dtypes, batch_id
                )
        finally:
            release_materialized(updates)
        staged_df = (
            spark.read.schema(self.schema)
            .parquet(batch_path)
            .withColumn("part", self.part)
        )
        _overwrite(
            staged_df.hint("rebalance", col("part")), self.path, "dynamic", "part"
        )

    def _read_parts(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, f"{self.schema}, part bigint")

    def _stage(
        self, rows: DataFrame, dtypes: list[tuple[str, str]], batch_id: int
    ) -> None:
        df = rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes),
            f"{batch_id} AS batch",
        )
        _overwrite(df, self.staging_path, "static", "batch")


@dataclass(frozen=True)
class Journal:
    """An unbounded, append-only table stored as segments with tiered compaction.

    Each base-``FAN_IN`` digit of the batch count gives the number of segments at one level. Most
    batches write one small segment; when a digit carries, ``fold`` compacts the lower levels into one
    segment at the next level. Both write and read amplification are therefore logarithmic. A batch
    writes only to an inactive folder, so the table stays consistent during a write or after a failure.

    If ``part`` is set, each segment is partitioned by it and partitions can be read individually.
    """

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    part: Column | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches and merge their rows with ``fold``."""
        commit_markers = filesystem.list_matching_names(
            spark, f"{self.path}/segment-*/_batches-*"
        )
        n_batches = max(
            (int(marker.removeprefix("_batches-")) for marker in commit_markers),
            default=0,
        )
        return self._folded(self.rows_before(spark, n_batches))

    def rows_before(
        self, spark: SparkSession, batch_id: int, parts: Sequence[int] | None = None
    ) -> DataFrame:
        """Read rows written before ``batch_id``. If ``parts`` is given, prune other partitions before file listing."""
        return self._read_segments(spark, self._segments(batch_id), parts)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        before = self._segments(batch_id)
        after = self._segments(batch_id + 1)
        (target_path,) = after - before
        df = self._folded(
            self._read_segments(spark, before - after).unionByName(
                updates, allowMissingColumns=True
            )
        )
        if self.part is None:
            _overwrite(df, target_path, "static")
        else:
            _overwrite(
                df.withColumn("part", self.part).hint("rebalance", col("part")),
                target_path,
                "static",
                "part",
            )
        filesystem.touch(spark, f"{target_path}/_batches-{batch_id + 1}")

    def _segments(self, n_batches: int) -> set[str]:
        digits = (
            (level, n_batches // FAN_IN**level % FAN_IN)
            for level in range(n_batches.bit_length())
        )
        return {
            f"{self.path}/segment-{level}-{slot}"
            for level, digit in digits
            for slot in range(digit)
        }

    def _read_segments(
        self,
        spark: SparkSession,
        segments: set[str],
        parts: Sequence[int] | None = None,
    ) -> DataFrame:
        paths = sorted(segments)
        if parts is not None:
            patterns = (
                f"{segment}/part={{{','.join(map(str, parts))}}}" for segment in paths
            )
            paths = [
                pattern
                for pattern in patterns
                if filesystem.matches_any(spark, pattern)
            ]
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _folded(self, rows: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return self.fold(rows).select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )


@contextmanager
def first_seen(
    seen_log: Journal, rows: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Deduplicate ``rows`` within and across batches, then append the new rows to ``seen_log`` and yield them.

    This removes arbitrarily late duplicates without an unbounded state store. Only the log partitions
    that match ``rows`` are read. The yielded DataFrame is valid only inside the ``with`` block.
    """
    deduped = rows.distinct()
    with cached_with_parts(deduped, seen_log.part) as parts:
        new_df = materialize(
            find_new_rows(
                deduped,
                seen_log.rows_before(rows.sparkSession, batch_id, parts),
                rows.columns,
            )
        )
    try:
        seen_log.apply(new_df, batch_id)
        yield new_df
    finally:
        release_materialized(new_df)


def overwrite_table(rows: DataFrame, path: str) -> None:
    """Overwrite a small table, keeping the old data readable until the new rows are written."""
    _overwrite(rows.withColumn("part", lit(0)), path, "dynamic", "part")


def _overwrite(rows: DataFrame, path: str, scope: str, *partition_cols: str) -> None:
    options = {
        "partitionOverwriteMode": scope,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=list(partition_cols)
    )
