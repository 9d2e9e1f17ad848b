"""Streaming sources for invoice lines, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, expr, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamReader

from tillroll.operators.cleaning import conform_to_schema
from tillroll.schema import FEED_TYPES, MESSAGE_TYPES, to_ddl
from tillroll.sources import csv_files, csv_records

# By default, Spark silently skips files that are over a week older than the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_sales_stream(
    spark: SparkSession, path: str, max_file_bytes: int | None = None, **options
) -> DataFrame:
    """Stream typed invoice lines from a folder of CSV exports.

    Pass ``max_file_bytes`` if known; it is required to distribute a backlog across tasks by size.
    """
    records = csv_records.stream_records(
        spark, path, _MAX_FILE_AGE_OPTIONS | options, max_file_bytes
    )
    return conform_to_schema(csv_files.parse_text_records(records))


def read_feed_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream typed invoice lines, including ``received_at``, from a folder of Parquet files."""
    return conform_to_schema(
        _create_stream_reader(spark, options).schema(to_ddl(FEED_TYPES)).parquet(path)
    )


def read_message_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream raw messages from a broker log stored as a folder of Parquet files."""
    return (
        _create_stream_reader(spark, options)
        .schema(to_ddl(MESSAGE_TYPES))
        .parquet(path)
    )


def from_kafka(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Map records from Spark's Kafka source to the broker log schema.

    ``time_zone`` is the time zone in which invoice timestamps are recorded.
    """
    since_epoch = make_dt_interval(secs=col("timestamp").cast("decimal(18,6)"))
    utc_timestamp = expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).alias(
            "received_at"
        ),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _create_stream_reader(spark: SparkSession, options: dict) -> DataStreamReader:
    return spark.readStream.options(**_MAX_FILE_AGE_OPTIONS | options)
