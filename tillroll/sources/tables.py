"""Read Parquet tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schema import FEED_TYPES, MESSAGE_TYPES, RAW_TYPES, to_ddl
from tillroll.session import clone_session
from tillroll.sources import filesystem

_FILE_TYPES = {"file_name": "string", "modified_at": "timestamp_ntz"}

TABLE_TYPES = {
    "invoice_lines": RAW_TYPES,
    "invoice_feed": FEED_TYPES,
    "invoice_messages": MESSAGE_TYPES,
    "csv_exports": {**_FILE_TYPES, "content": "string"},
    "workbooks": {**_FILE_TYPES, "content": "binary"},
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# A row takes about 25 times as much space in an aggregation hash table as it does in Parquet.
SMALL_SPLIT_BYTES = 16 * 1024 * 1024


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread_by: tuple[str, ...] = (),
    small_splits: bool = False,
) -> DataFrame:
    """Read a table with its declared schema.

    A table that fits in one row group would be processed by a single core, so it is repartitioned
    across all cores by the ``spread_by`` columns. A later aggregation whose keys include those
    columns then needs no further shuffle. Larger tables are not repartitioned.

    Set ``small_splits`` before grouping by entire rows, where tasks keep nearly all their input in memory.
    """
    schema = to_ddl(TABLE_TYPES[name])
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schema).parquet(path)
    n_bytes = filesystem.bytes_to_scan(df)
    if small_splits and min(n_bytes, _max_partition_bytes(spark)) > SMALL_SPLIT_BYTES:
        reader = clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": SMALL_SPLIT_BYTES}
        ).read
        # Union with an empty DataFrame to bind the plan to the caller's session.
        df = df.limit(0).union(reader.schema(schema).parquet(path))
    if spread_by and n_bytes <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, *spread_by)
    return df


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, returning an empty DataFrame if the path does not exist."""
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
