"""Skew-safe pairwise comparison within hash buckets, without loading a large bucket into one task.

A *cell* is the unit of comparison, and a normal-sized bucket is a single cell. An oversized bucket
is hash-partitioned into tiles with one cell per pair of tiles, so each pair of its members is
compared in exactly one cell of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from tillroll.operators.graph import connected_components
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import materialize, repartition_for_parallelism


class CellBatch(NamedTuple):
    """A batch of complete cells. Cell ``i`` is ``rows[starts[i]:stops[i]]``; any second tile starts at ``middles[i]``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray


def assign_cells(
    members: DataFrame,
    bucket_cols: Sequence[str],
    member_col: str,
    tile_size: int,
    clique: Column | None = None,
) -> DataFrame:
    """Assign ``members`` to cells, adding ``cell`` and a ``second`` tile flag, and sort each partition by cell.

    Two-tile cells have positive ids. Members with the same non-null ``clique`` need not be compared.
    The largest clique in a bucket gets dedicated tiles, which are paired only with the other tiles.
    """
    with_clique = members.withColumn(
        "own_clique", lit(None).cast("bigint") if clique is None else clique
    )
    bucket_sizes = (
        members.groupBy(*bucket_cols)
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )
    clique_sizes = (
        with_clique.dropna(subset="own_clique")
        .groupBy(*bucket_cols, "own_clique")
        .agg(count("*").alias("size"))
    )
    largest_cliques = clique_sizes.groupBy(*bucket_cols).agg(
        F.max(struct("size", "own_clique")).alias("largest")
    )
    oversized = bucket_sizes.join(largest_cliques, list(bucket_cols), "left").select(
        *bucket_cols,
        expr("largest.own_clique AS set_apart"),
        expr(f"ceil((size - zeroifnull(largest.size)) / {tile_size}) AS n_open"),
        expr(f"ceil(zeroifnull(largest.size) / {tile_size}) AS n_apart"),
    )
    hash_sql = f"xxhash64({member_col})"
    assigned = (
        null_safe_join(with_clique, materialize(oversized), bucket_cols, "left")
        .fillna({"n_open": 1, "n_apart": 0})
        .filter("n_open > 0")
        .withColumn("n_tiles", col("n_open") + col("n_apart"))
        .withColumn(
            "tile",
            expr(
                f"IF(own_clique = set_apart, n_open + pmod({hash_sql}, n_apart), pmod({hash_sql}, n_open))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0L, IF(tile < n_open, n_tiles, n_open) - 1))"),
        )
        .select(
            *members.columns,
            expr(
                "IF(tile = other, -tile, least(tile, other) * n_tiles + greatest(tile, other)) AS cell"
            ),
            expr("tile > other AS second"),
        )
    )
    return repartition_by_cell(assigned, bucket_cols)


def repartition_by_cell(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Co-locate each cell's rows in one partition, with the first tile sorted before the second."""
    return repartition_for_parallelism(df, *bucket_cols, "cell").sortWithinPartitions(
        *bucket_cols, "cell", "second"
    )


def iter_cell_batches(
    batches: Iterable[pa.RecordBatch], bucket_cols: Sequence[str]
) -> Iterator[CellBatch]:
    """Rebatch the output of :func:`repartition_by_cell` so that no cell spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = [rows[column].to_numpy() for column in (*bucket_cols, "cell")]
        starts = np.flatnonzero(
            np.r_[True, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
        )
        if len(starts) > 1:
            yield _build_cell_batch(rows, starts)
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield _build_cell_batch(rows, np.array([0, len(rows)]))


def _build_cell_batch(rows: pa.RecordBatch, bounds: np.ndarray) -> CellBatch:
    """Build a batch from the cells delimited by ``bounds``, skipping those with no pair to compare."""
    starts, stops = bounds[:-1], bounds[1:]
    second_tile_cumsum = np.r_[
        0, np.cumsum(rows["second"].to_numpy(zero_copy_only=False))
    ]
    middles = stops - (second_tile_cumsum[stops] - second_tile_cumsum[starts])
    is_single_tile = rows["cell"].to_numpy()[starts] <= 0
    has_pairs = np.where(
        is_single_tile, stops - starts > 1, (starts < middles) & (middles < stops)
    )
    return CellBatch(rows, starts[has_pairs], middles[has_pairs], stops[has_pairs])


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in the connected component of each row's ``node``.

    A row with a null node forms its own component.
    """
    components = connected_components(edges)
    labelled = null_safe_join(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = materialize(labelled)
    min_ids = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("id").alias("component_id"))
    )
    return null_safe_join(labelled, min_ids, ["component"], "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )
