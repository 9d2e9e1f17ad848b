"""Convert between a directory of files and a DataFrame with ``file_name`` and ``content`` columns."""

from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from tillroll.sources.filesystem import qualify_uri, resolve_executor_path


def file_name(uri_column: str) -> Column:
    """Extract the decoded file name from a column of URIs."""
    return _unescape(substring_index(uri_column, "/", -1)).alias("file_name")


def list_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a freshly loaded DataFrame.

    Spark lists empty files but reads no rows from them, and delivery checks need to report them.
    This builds a DataFrame from Spark's existing file listing without passing it through Python.
    """
    spark = scan.sparkSession
    scala = spark._jvm.scala
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    # Match Spark's readers, which use a single slash in URIs that have no host.
    return uris.select(regexp_replace("value", r"\A([^:/]+):///", "$1:/").alias("uri"))


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read one row per file under ``path`` whose name matches the glob ``pattern``, including empty files."""
    scan = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    non_empty_files = scan.select(col("_metadata.file_path").alias("uri"), "content")
    empty_files = (
        list_files(scan)
        .join(non_empty_files, "uri", "left_anti")
        .withColumn("content", lit(b""))
    )
    return non_empty_files.union(empty_files).select(file_name("uri"), "content")


def unpack_files(files: DataFrame, folder: str, suffix: str) -> None:
    """Write each row of ``files`` to its own file in ``folder``, from the executors.

    Names are escaped so that they cannot point outside the directory or be treated as hidden by
    Spark, and ``suffix`` is always appended; :func:`restore_original_file_names` reverses both.
    Each file is moved into place once complete, so neither a retried task nor a stream watching
    the directory sees a partial file.
    """
    uri = qualify_uri(files.sparkSession, folder)

    def write_files(batches):
        fs, root = resolve_executor_path(uri)
        fs.create_dir(root)
        temp_path = f"{root}/.draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, content in zip(*batch.columns):
                escaped_name = quote(name.as_py(), safe="")
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/file-{escaped_name}{suffix}")
            yield batch.select(["file_name"])

    written = files.select("file_name", col("content").cast("binary")).mapInArrow(
        write_files, "file_name string"
    )
    written.write.format("noop").mode("append").save()


def restore_original_file_names(df: DataFrame) -> DataFrame:
    """Restore each ``file_name`` to the value it had before :func:`unpack_files`."""
    return df.withColumn(
        "file_name", _unescape(regexp_extract("file_name", r"\Afile-(.*)\.\w+\z", 1))
    )


def _unescape(name: Column) -> Column:
    # url_decode uses form encoding, so escape plus signs to stop them being decoded as spaces.
    return url_decode(replace(name, lit("+"), lit("%2B")))
