"""Iterative algorithms on an undirected graph, given as edges between numeric node IDs ``a`` and ``b``.

No iteration collects all of a node's neighbours in one task, so high-degree nodes are safe.
Each iteration is materialized to the shared scratch directory to survive executor loss, and is
deleted as soon as the next one has been written.
"""

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    get_shuffle_partitions,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 200
# Number of edges that a task buffers in memory and merges locally.
EDGES_PER_CHUNK = 500_000
# Target number of arcs (directed edges) per adjacency matrix tile. The ``lane`` column holds the tile ID.
ARCS_PER_LANE = 1_000_000


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm fails to converge and has no reliable result."""


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``. That root node itself has no row.

    Edges are first merged within chunks of bounded size, like a partial aggregate. The large-star
    and small-star steps of Kiveris et al. (2014) then merge across chunks, and flatten even a long
    chain in a logarithmic number of iterations.
    """
    input_edges, edge_metrics = materialize_with_metrics(
        edges.select("a", "b"), n_edges=count("*")
    )
    n_chunks = max(1, math.ceil(edge_metrics["n_edges"] / edges_per_chunk))
    current_edges = materialize(
        _merge_within_chunks(input_edges.coalesce(n_chunks), edges_per_chunk)
    )
    release_materialized(input_edges)
    for _ in range(MAX_PASSES):
        if _is_star_forest(current_edges):
            return current_edges.toDF("node", "component")
        previous_edges = current_edges
        large_star_edges = materialize(_large_star(current_edges))
        current_edges = materialize(_small_star(large_star_edges))
        release_materialized(previous_edges, large_star_edges)
    raise NotConvergedError(f"Components were still merging after {MAX_PASSES} passes.")


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run in-memory union-find and return an edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    arcs_per_lane: int = ARCS_PER_LANE,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and degree ``n_links`` of every ``node`` that has an edge.

    With weight matrix W and weighted degrees D, the scores are D x where (D - damping W) x = (1 - damping) / n.
    That system is symmetric, so conjugate gradients solve it in far fewer iterations than the power
    method; the variant of Chronopoulos and Gear (1989) takes one query per iteration. The stopping
    criterion bounds the relative error of every score by ``tolerance``.

    Nodes are hashed into blocks, and the arcs from one block to another form a matrix tile, keyed by
    ``lane``. Tiles are packed and partitioned once. Each iteration shuffles one value to and from
    a tile for each node in it.
    """
    input_edges, edge_metrics = materialize_with_metrics(
        edges.select("a", "b", "weight"), n_edges=count("*")
    )
    n_blocks = max(1, math.ceil(math.sqrt(2 * edge_metrics["n_edges"] / arcs_per_lane)))
    arcs = input_edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    # Bitmask of the blocks that contain a node's neighbours. With more than 64 blocks, bits are shared.
    block_mask = expr(
        f"bit_or(shiftleft(1L, {_block_id_sql('neighbour', n_blocks)} % 64)) AS reach"
    )
    nodes = materialize(
        arcs.groupBy("node").agg(
            count("*").alias("n_links"), F.sum("weight").alias("strength"), block_mask
        )
    )
    # Solve for a right-hand side of 1 and rescale at the end.
    state = nodes.selectExpr(
        "*", "0D AS solution", "1D AS residual", "0D AS direction", "0D AS effect"
    )
    step_size = 1.0
    previous_sq_norm = float("inf")
    stale_states = []
    with _cache_matrix_tiles(arcs, n_blocks) as tiles:
        for _ in range(MAX_PASSES):
            checkpoint, metrics = materialize_with_metrics(
                _with_response(
                    state, _compute_inflows(state, tiles, n_blocks), damping
                ),
                n_nodes=count("*"),
                worst=expr("zeroifnull(max(abs(residual)))"),
                size=expr("sum(residual * residual / strength)"),
                curvature=expr("sum(response * residual / strength)"),
            )
            release_materialized(*stale_states)
            if metrics["worst"] <= tolerance:
                release_materialized(input_edges, nodes)
                scale = (1 - damping) / max(metrics["n_nodes"], 1)
                return checkpoint.select(
                    "node",
                    "n_links",
                    (expr("solution * strength") * scale).alias("score"),
                )
            momentum, previous_sq_norm = (
                metrics["size"] / previous_sq_norm,
                metrics["size"],
            )
            step_size = metrics["size"] / (
                metrics["curvature"] - momentum * metrics["size"] / step_size
            )
            state, stale_states = _update_solver_state(
                checkpoint, step_size, momentum
            ), [checkpoint]
    raise NotConvergedError(f"Scores were still moving after {MAX_PASSES} passes.")


def _block_id_sql(node: str, n_blocks: int) -> str:
    return f"int(pmod(xxhash64(bigint({node})), {n_blocks}))"


def _repartition_by_tile(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.repartition(
        min(n_blocks**2, get_shuffle_partitions(rows.sparkSession)), "lane"
    )


@contextmanager
def _cache_matrix_tiles(arcs: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Cache the arcs as one row per tile. Lost partitions are recomputed from the materialized edges."""
    tile_id_sql = f"{_block_id_sql('neighbour', n_blocks)} * {n_blocks} + {_block_id_sql('node', n_blocks)} AS lane"
    tiled_arcs = _repartition_by_tile(
        arcs.selectExpr(
            tile_id_sql, "bigint(node)", "bigint(neighbour)", "double(weight)"
        ),
        n_blocks,
    )
    schema = "lane int, neighbours binary, sources binary, nodes binary, targets binary, weights binary"
    tiles = _repartition_by_tile(
        tiled_arcs.groupBy("lane").applyInArrow(_pack_sparse_tile, schema), n_blocks
    ).sortWithinPartitions("lane")
    tiles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield tiles
    finally:
        tiles.unpersist()


def _pack_sparse_tile(arcs: pa.Table) -> pa.Table:
    """Pack a tile as a sparse COO matrix: its neighbour and node IDs, plus each arc's indices and weight."""
    neighbours, sources = np.unique(arcs["neighbour"].to_numpy(), return_inverse=True)
    nodes, targets = np.unique(arcs["node"].to_numpy(), return_inverse=True)
    arrays = {
        "neighbours": neighbours,
        "sources": sources.astype(np.int32),
        "nodes": nodes,
        "targets": targets.astype(np.int32),
        "weights": arcs["weight"].to_numpy(),
    }
    return pa.table(
        {"lane": arcs["lane"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _multiply_tile(lane: pa.Table, contributions: pa.Table) -> pa.Table:
    """Multiply a packed tile by the vector of neighbour contributions to get each node's ``inflow``."""

    def unpack(name, dtype):
        return np.frombuffer(lane[name][0].as_buffer() if len(lane) else b"", dtype)

    contributions = contributions.sort_by("neighbour")
    indices = np.searchsorted(
        contributions["neighbour"].to_numpy(), unpack("neighbours", np.int64)
    )
    flows = contributions["push"].to_numpy()[indices][
        unpack("sources", np.int32)
    ] * unpack("weights", np.float64)
    inflows = np.bincount(unpack("targets", np.int32), flows).astype(np.float64)
    return pa.table({"node": unpack("nodes", np.int64), "inflow": inflows})


def _compute_inflows(state: DataFrame, tiles: DataFrame, n_blocks: int) -> DataFrame:
    """Multiply the weight matrix by ``residual / strength``, returning a partial ``inflow`` per ``node`` and tile."""
    tile_id_sql = f"{_block_id_sql('node', n_blocks)} * {n_blocks} + block AS lane"
    contributions = (
        state.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
        .filter("getbit(reach, block % 64) = 1")
        .selectExpr(
            tile_id_sql, "bigint(node) AS neighbour", "residual / strength AS push"
        )
    )
    cogrouped = tiles.groupBy("lane").cogroup(
        _repartition_by_tile(contributions, n_blocks).groupBy("lane")
    )
    return cogrouped.applyInArrow(_multiply_tile, "node bigint, inflow double")


def _with_response(state: DataFrame, inflows: DataFrame, damping: float) -> DataFrame:
    """Add ``response``, the product of the system matrix and the vector ``residual / strength``."""
    # Union each node's state row with its inflows and aggregate them together to avoid a join.
    state_aggs = [
        F.max(column).alias(column) for column in state.columns if column != "node"
    ]
    response = expr(f"max(residual) - {damping}D * sum(inflow) AS response")
    return (
        state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("node")
        .agg(*state_aggs, response)
    )


def _update_solver_state(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    direction_sql = f"(residual / strength + {momentum}D * direction)"
    matvec_sql = f"(response + {momentum}D * effect)"
    return state.selectExpr(
        "node",
        "n_links",
        "strength",
        "reach",
        f"solution + {step_size}D * {direction_sql} AS solution",
        f"residual - {step_size}D * {matvec_sql} AS residual",
        f"{direction_sql} AS direction",
        f"{matvec_sql} AS effect",
    )


def _merge_within_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Connect each node (``high``) to the smallest node (``low``) reachable within its chunk of edges."""

    def build_star_batch(chunk):
        a, b = (column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        return pa.record_batch(list(compute_star_edges(a, b)), ["high", "low"])

    def merge_partition(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield build_star_batch(chunk)
                chunk = []
        if chunk:
            yield build_star_batch(chunk)

    return edges.selectExpr("bigint(a)", "bigint(b)").mapInArrow(
        merge_partition, "high bigint, low bigint"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return null_safe_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = null_safe_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
