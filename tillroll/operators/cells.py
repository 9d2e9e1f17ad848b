"""Pair generation within groups, without loading a large group into a single task.

Spark splits the groups into cells of bounded size and distributes them across partitions. Each
task then generates the pairs for its cells in batches, so individual pairs are never shuffled.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tillroll.operators.joins import null_safe_join
from tillroll.workspace import repartition_for_parallelism

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_BATCH = 100_000


def partition_into_cells(
    members: DataFrame, oversized: DataFrame, tile_size: int
) -> DataFrame:
    """Partition rows of ``group``, ``member`` and member ``size`` into cells for :func:`iter_cell_chunks`.

    A regular group has one tile and one cell. The ``oversized`` groups are hashed into tiles, with
    one cell per pair of tiles, so a skewed group is spread across the cluster.
    """
    cell_members = (
        null_safe_join(members, oversized, ["group"], "left")
        .withColumn("n_tiles", expr(f"ceil(coalesce(group_size, 1) / {tile_size})"))
        .selectExpr(
            "*",
            "pmod(xxhash64(member), n_tiles) AS tile",
            "explode(sequence(0, n_tiles - 1)) AS other",
        )
        .withColumn(
            "cell", expr("least(tile, other) * n_tiles + greatest(tile, other)")
        )
        .select(*members.columns, "cell", expr("tinyint(sign(tile - other)) AS side"))
    )
    return partition_into_runs(cell_members, "group", "cell")


def partition_into_runs(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort rows with equal ``keys`` into one contiguous ``run`` for :func:`iter_run_chunks`."""
    return (
        repartition_for_parallelism(df, *keys)
        .withColumn("run", xxhash64(*keys))
        .sortWithinPartitions("run")
    )


def iter_run_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows in chunks, never splitting a run across chunks."""
    buffer, current_run = [], None
    for batch in filter(len, batches):
        runs = batch["run"].to_numpy()
        last_run_start = int(np.searchsorted(runs, runs[-1]))
        if runs[-1] != current_run and (buffer or last_run_start):
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]])
            buffer = []
        buffer.append(batch[last_run_start:])
        current_run = runs[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_cell_chunks(
    batches: Iterable[pa.RecordBatch], min_ratio: float = 0
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield chunks of complete cells, each sorted by ascending ``size``, with a candidate count per row.

    A row's candidates are the subsequent rows in its cell. A conservative size filter excludes
    those for which the ratio of the smaller size to the larger is clearly below ``min_ratio``.
    """
    for chunk in iter_run_chunks(batches):
        groups = chunk["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        cells, sizes, members = (
            chunk[name].to_numpy() for name in ("cell", "size", "member")
        )
        order = np.lexsort((members, sizes, cells, groups))
        groups, cells, sizes, max_size = (
            groups[order],
            cells[order],
            sizes[order],
            sizes.max(),
        )
        offsets = np.cumsum(
            np.r_[False, (np.diff(groups) != 0) | (np.diff(cells) != 0)]
        ) * (max_size + 1)
        size_limits = (
            np.minimum(sizes / min_ratio + 1, max_size).astype(np.int64)
            if min_ratio > 0
            else max_size
        )
        end_indices = np.searchsorted(offsets + sizes, offsets + size_limits, "right")
        yield chunk.take(order), np.maximum(end_indices - np.arange(len(order)) - 1, 0)


def iter_pair_indices(
    chunk: pa.Table, candidate_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs with ``left < right``. A two-tile cell yields only cross-tile pairs."""
    sides = chunk["side"].to_numpy()
    rows = np.flatnonzero(candidate_counts)
    for batch_rows in np.split(
        rows,
        np.flatnonzero(np.diff(np.cumsum(candidate_counts[rows]) // PAIRS_PER_BATCH))
        + 1,
    ):
        counts = candidate_counts[batch_rows]
        left = np.repeat(batch_rows, counts)
        right = np.arange(len(left)) + np.repeat(
            batch_rows + 1 + counts - np.cumsum(counts), counts
        )
        is_valid_pair = sides[left] == -sides[right]
        yield left[is_valid_pair], right[is_valid_pair]
