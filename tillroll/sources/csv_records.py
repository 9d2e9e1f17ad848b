"""Read records from CSV files whose quoted fields may contain line breaks.

Spark's text reader reads each file from any supported file system as lines, split into fixed-size
blocks. Within a block, a task concatenates the lines that belong to the same record. Any block
after the first in a file may start inside a quoted field, so multi-block files need an extra pass
to determine the quote state at each block boundary.
"""

import hashlib
import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    raise_error,
    when,
)

from tillroll.session import clone_session
from tillroll.sources import filesystem
from tillroll.workspace import get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 * 1024 * 1024
# Streaming reads cannot make an extra pass, so they use a block size larger than any file.
WHOLE_FILE = 1 << 42
# Target bytes per streaming task and estimated file open cost, used when the maximum file size is known.
STREAM_TASK_BYTES = 16 * 1024 * 1024
OPEN_COST_BYTES = 16 * 1024

# The first line of a record ends inside quotes if its complete fields are followed by an unclosed one.
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTED = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}")?(?:[^",][^,]*)?,)*{_QUOTED}\z'
_PIECES = "uri string, block bigint, record binary, is_header boolean, opens boolean, closes boolean"


class BlockBoundary(NamedTuple):
    """The quote state and header flag of a block, which depend on the preceding blocks."""

    starts_in_quotes: bool
    ends_in_quotes: bool
    has_header: bool


def read_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read each non-blank ``record`` as text, with its file's ``uri`` and an ``is_header`` flag."""
    scan = _scan_text_files(spark, path)
    boundaries = (
        _find_irregular_boundaries(scan)
        if multiline and filesystem.bytes_to_scan(scan) > BLOCK_BYTES
        else {}
    )
    extract_fragments = partial(_extract_record_fragments, boundaries, multiline)
    records = (
        _select_lines(scan)
        .mapInArrow(extract_fragments, _PIECES)
        .filter("opens AND closes")
    )
    records = records.select("uri", "record", "is_header")
    if boundaries:
        uris, blocks = map(list, map(set, zip(*boundaries)))
        boundary_lines = _select_lines(
            scan.filter(col("_metadata.file_path").isin(uris))
        ).filter(col("block").isin(blocks))
        records = records.unionByName(
            _merge_split_records(boundary_lines.mapInArrow(extract_fragments, _PIECES))
        )
    # Union with an empty DataFrame to bind the plan to the caller's session.
    return (
        spark.createDataFrame([], records.schema)
        .limit(0)
        .union(records)
        .transform(_strip_trailing_cr)
    )


def stream_records(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Stream records from files arriving in a directory; see :func:`read_records`.

    Tasks are balanced by file count. If ``max_file_bytes`` is set, they are balanced by size
    instead, and the stream fails on a file that exceeds the limit by enough to be split.
    """
    if max_file_bytes is None:
        session = _create_reader_session(
            spark, WHOLE_FILE, get_shuffle_partitions(spark)
        )
    else:
        task_bytes = max(max_file_bytes, STREAM_TASK_BYTES)
        settings = {
            "maxPartitionBytes": task_bytes,
            "openCostInBytes": OPEN_COST_BYTES,
            "minPartitionNum": 1,
        }
        session = clone_session(
            spark, {f"spark.sql.files.{key}": value for key, value in settings.items()}
        )
    scan = session.readStream.options(**options).text(path, lineSep="\n")
    size_error = raise_error(concat("uri", lit(" is larger than max_file_bytes.")))
    lines = _select_lines(scan).withColumn(
        "block", when(col("block") > 0, size_error).otherwise(col("block"))
    )
    return _strip_trailing_cr(
        lines.mapInArrow(partial(_extract_record_fragments, {}, True), _PIECES)
    )


def compute_content_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``uri`` and content ``digest`` of each non-empty file, hashed block by block."""
    lines = _select_lines(
        _scan_text_files(spark, path), col("_metadata.file_size").alias("size")
    )
    block_digests = lines.mapInArrow(
        _hash_blocks, "uri string, block bigint, digest string"
    )
    ordered_digests_sql = (
        "array_join(sort_array(collect_list(struct(block, digest))).digest, '')"
    )
    return block_digests.groupBy("uri").agg(
        expr(f"sha2({ordered_digests_sql}, 256) AS digest")
    )


def _create_reader_session(
    spark: SparkSession, block_bytes: int, n_tasks: int
) -> SparkSession:
    """Create a session that splits files every ``block_bytes``, regardless of total input or cluster size."""
    settings = {
        "maxPartitionBytes": block_bytes,
        "openCostInBytes": block_bytes,
        "maxPartitionNum": n_tasks,
    }
    return clone_session(
        spark, {f"spark.sql.files.{key}": value for key, value in settings.items()}
    )


def _scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    session = _create_reader_session(spark, BLOCK_BYTES, 1)
    scan = session.read.text(path, lineSep="\n")
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(filesystem.bytes_to_scan(scan) / BLOCK_BYTES),
    )
    session.conf.set("spark.sql.files.maxPartitionNum", n_tasks)
    return scan


def _select_lines(scan: DataFrame, *more) -> DataFrame:
    block_keys = [
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
    ]
    return scan.select(*block_keys, col("value").cast("binary").alias("line"), *more)


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    """Strip the CR of each record's CRLF ending. A quoted CR is kept, as its closing quote still follows it."""
    text = expr(
        "string(IF(endswith(record, X'0D'), substring(record, 1, length(record) - 1), record))"
    )
    return records.select("uri", text.alias("record"), "is_header")


def _find_irregular_boundaries(scan: DataFrame) -> dict[tuple[str, int], BlockBoundary]:
    """Collect blocks that split a record or hold a header past block 0. They are few, at most the task count."""
    summaries = _select_lines(
        scan.filter(col("_metadata.file_size") > BLOCK_BYTES)
    ).mapInArrow(
        _summarise_blocks,
        "uri string, block bigint, if_outside boolean, if_inside boolean, has_text boolean",
    )
    running_window = Window.partitionBy("uri").orderBy("block")
    toggle_parity = (
        count_if(expr("if_outside AND NOT if_inside")).over(running_window) % 2 == 1
    )
    base_state = last(
        expr("IF(if_outside = if_inside, if_outside != flipped, NULL)"),
        ignorenulls=True,
    ).over(running_window)
    boundaries = (
        summaries.withColumn("flipped", toggle_parity)
        .withColumn(
            "ends_in_quotes", coalesce(base_state, lit(False)) != col("flipped")
        )
        .withColumn(
            "starts_in_quotes",
            lag("ends_in_quotes", default=False).over(running_window),
        )
        .withColumn(
            "has_header",
            col("has_text") & (count_if("has_text").over(running_window) == 1),
        )
        .filter("starts_in_quotes OR ends_in_quotes OR (has_header AND block > 0)")
    )
    return {
        (uri, block): BlockBoundary(*flags)
        for uri, block, *flags in boundaries[
            "uri", "block", *BlockBoundary._fields
        ].collect()
    }


def _merge_split_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span multiple blocks."""
    record_number = count_if("opens").over(
        Window.partitionBy("uri").orderBy("block", "opens")
    )
    record_sql = "binary(array_join(sort_array(collect_list(struct(block, string(record) AS text))).text, chr(10)))"
    return (
        fragments.filter("NOT (opens AND closes)")
        .withColumn("number", record_number)
        .groupBy("uri", "number")
        .agg(expr(record_sql).alias("record"), bool_or("is_header").alias("is_header"))
        .drop("number")
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a task's lines by ``uri`` and ``block``, yielding each key with its batches."""

    def split_batches_by_block() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                    for key in ("uri", "block")
                )
            )
            offsets = [
                0,
                *(pc.indices_nonzero(key_changed).to_numpy() + 1).tolist(),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in pairwise(offsets))

    return groupby(
        split_batches_by_block(),
        lambda batch: (batch["uri"][0].as_py(), batch["block"][0].as_py()),
    )


def _compute_quote_states(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or resets that state to a fixed value."""
    if_outside = np.zeros(len(lines) + 1, bool)
    if_inside = np.ones(len(lines) + 1, bool)
    if_outside[0] = if_inside[0] = starts_in_quotes
    quoted_indices = pc.indices_nonzero(pc.match_substring(lines, '"'))
    for end_states, prefix in ((if_outside, b""), (if_inside, b'"')):
        prefixed_lines = pc.binary_replace_slice(
            lines.take(quoted_indices), 0, 0, prefix
        )
        end_states[quoted_indices.to_numpy() + 1] = pc.match_substring_regex(
            prefixed_lines, _ENDS_IN_QUOTES
        )
    toggle_parity = np.cumsum(if_outside & ~if_inside) % 2 == 1
    last_reset_index = np.maximum.accumulate(
        np.arange(len(lines) + 1) * (if_outside == if_inside)
    )
    return ((if_outside ^ toggle_parity)[last_reset_index] ^ toggle_parity)[1:]


def _is_non_blank(lines: pa.Array) -> pa.Array:
    return pc.and_(pc.not_equal(lines, b""), pc.not_equal(lines, b"\r"))


def _summarise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's final quote state for both possible initial states, and whether it has any text."""
    for (uri, block), block_batches in _iter_blocks(batches):
        states, has_text = (False, True), False
        for batch in block_batches:
            transitions = {
                state: bool(_compute_quote_states(batch["line"], state)[-1])
                for state in set(states)
            }
            states, has_text = [
                transitions[state] for state in states
            ], has_text or pc.any(_is_non_blank(batch["line"])).as_py()
        summary = {
            "uri": uri,
            "block": block,
            "if_outside": states[0],
            "if_inside": states[1],
            "has_text": has_text,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _extract_record_fragments(
    boundaries: Mapping[tuple[str, int], BlockBoundary],
    multiline: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's records and fragments. Only complete records have both ``opens`` and ``closes`` set."""

    def build_batch(records: pa.Array, closes: bool) -> pa.RecordBatch:
        is_first = (np.arange(len(records)) == 0) & at_block_start
        columns = {
            "uri": pa.repeat(uri, len(records)),
            "block": np.full(len(records), block),
            "record": records,
        }
        flags = {
            "is_header": is_first & boundary.has_header,
            "opens": ~(is_first & boundary.starts_in_quotes),
        }
        return pa.record_batch(
            columns | flags | {"closes": np.full(len(records), closes)}
        )

    for (uri, block), block_batches in _iter_blocks(batches):
        boundary = boundaries.get(
            (uri, block), BlockBoundary(False, False, has_header=block == 0)
        )
        in_quotes, at_block_start, pending_lines = boundary.starts_in_quotes, True, []
        for batch in block_batches:
            ends_in_quotes = (
                _compute_quote_states(batch["line"], in_quotes)
                if multiline
                else np.zeros(len(batch), bool)
            )
            end_offsets = (
                np.flatnonzero(~ends_in_quotes) + 1 + sum(map(len, pending_lines))
            )
            in_quotes = ends_in_quotes[-1]
            pending_lines.append(batch["line"])
            if len(end_offsets):
                lines = pa.concat_arrays(pending_lines)
                records = pc.binary_join(
                    pa.ListArray.from_arrays(np.r_[0, end_offsets], lines), b"\n"
                )
                records, pending_lines = records.filter(_is_non_blank(records)), [
                    lines[end_offsets[-1] :]
                ]
                yield build_batch(records, closes=True)
                at_block_start &= not len(records)
        if in_quotes:
            remainder = b"\n".join(pa.concat_arrays(pending_lines).to_pylist())
            yield build_batch(pa.array([remainder]), closes=not boundary.ends_in_quotes)


def _hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each block. The file size is included to account for a trailing newline or BOM, which the lines omit."""
    for (uri, block), block_batches in _iter_blocks(batches):
        digest = hashlib.sha256()
        for batch in block_batches:
            digest.update(b"\n".join([*batch["line"].to_pylist(), b""]))
        digest.update(b"%d" % batch["size"][0].as_py())
        yield pa.RecordBatch.from_pylist(
            [{"uri": uri, "block": block, "digest": digest.hexdigest()}]
        )
