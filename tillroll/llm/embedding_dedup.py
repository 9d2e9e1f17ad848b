"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table quantises
several Gaussian projections, so similar vectors are likely to share a bucket in at least one table,
where their exact cosine similarity is computed. Pairs are never shuffled: each task emits only link
counts and a spanning forest.

The tables store only the sign bits of 128 projections per vector. The full vector is joined back
only for buckets in which the sign bits indicate a candidate match.

By the triangle inequality, vectors within half the threshold angle of a centroid are all linked to
each other. A cluster of near duplicates too large for one task is therefore counted as a *clique*.
Its members are hashed and compared as usual, but comparisons within the clique are skipped.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    equal_null,
    exists,
    expr,
    first,
    forall,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tillroll.functions.once import pushdown_barrier
from tillroll.llm.buckets import (
    assign_cells,
    repartition_by_cell,
    iter_cell_batches,
    with_component_id,
)
from tillroll.llm.projections import N_SIGN_BITS, HashTables
from tillroll.llm.tasks import ROWS_PER_SLICE, to_matrix
from tillroll.operators.graph import compute_star_edges
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    get_shuffle_partitions,
)

MIN_COSINE = 0.95
RECALL = 0.999
# The tile size for hot buckets is half the average rows per task, clamped to these bounds.
TILE_SIZES = (128, 1_024)
# Maximum sample size and minimum cluster size for finding centroids. Centroids are only an optimisation.
CENTRE_SAMPLE = 2_048
MIN_CROWD = 8
BUCKET = ("table", "n_dims", "bucket")
SIGN_WORDS = [f"signs_{index}" for index in range(N_SIGN_BITS // 64)]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` to other rows, ``component_id`` (the smallest
    id in the connected component), and ``kept``, which is true for the vector with that id. Pairs
    below the threshold are never linked. A pair at the threshold is found with probability
    ``recall`` regardless of table size, and closer pairs with higher probability. Identical vectors
    are deduplicated by a 128-bit digest before the search.

    Vectors that are null, empty or zero, or contain a null, NaN or infinite value, are never linked,
    nor are vectors of different dimensions. Repeated rows are linked like any other duplicates, and
    a null id is never the ``component_id`` of a group that has a non-null id. Other columns are
    ignored, and empty input returns no rows.
    """
    rows = vectors.select(
        col(id_col).alias("id"),
        pushdown_barrier(_valid_vector_or_null(col(vector_col))).alias("vector"),
    )
    rows = rows.selectExpr(
        "*",
        "nvl2(vector, struct(xxhash64(vector), xxhash64(1, reverse(vector))), NULL) AS digest",
    )
    vector_counts = (
        rows.dropna(subset="vector").groupBy("digest").agg(first("vector"), count("*"))
    )
    distinct, metrics = materialize_with_metrics(
        vector_counts.toDF("digest", "vector", "n_copies").withColumn(
            "node", monotonically_increasing_id()
        ),
        n=count("*"),
    )
    tables = HashTables.sized_for(metrics["n"], min_cosine, recall, seed)
    target_tile_size = (
        metrics["n"]
        * tables.n_tables
        // (2 * get_shuffle_partitions(vectors.sparkSession))
    )
    tile_size = int(np.clip(target_tile_size, *TILE_SIZES))
    hashed = materialize(
        _hash_vectors(
            distinct,
            tables,
            _find_dense_centroids(distinct, metrics["n"], tile_size, min_cosine),
            min_cosine,
        )
    )
    candidates = _find_candidates(hashed, tables.max_flips, tile_size)
    matches = materialize(
        _compare(candidates.join(distinct.drop("digest"), "node"), tables, min_cosine)
    )

    clique_sizes = hashed.groupBy("clique").agg(F.sum("n_copies").alias("clique_size"))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = null_safe_join(hashed, clique_sizes, ["clique"]).join(
        degrees, "node", "left"
    )
    link_counts = null_safe_join(rows, nodes, ["digest"], "left").selectExpr(
        "id",
        "clique AS node",
        "zeroifnull(clique_size - 1) + zeroifnull(n_links) AS n_links",
    )
    edges = (
        matches.filter("clique != root")
        .selectExpr("clique AS a", "root AS b")
        .distinct()
    )
    components = with_component_id(link_counts, edges)
    release_materialized(distinct, hashed, matches)
    is_canonical = equal_null("id", "component_id").alias("kept")
    return components.select(
        col("id").alias(id_col), "n_links", "component_id", is_canonical
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Max-abs scaling first prevents overflow and underflow when squaring."""
    scaled = to_matrix(vectors)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and unit vectors in batches of bounded size, grouped by dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for n_dims in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == n_dims)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / ROWS_PER_SLICE)
        ):
            yield batch_indices, _l2_normalise(vectors.take(batch_indices))


def _find_dense_centroids(
    distinct: DataFrame, n_vectors: int, tile_size: int, min_cosine: float
) -> list[np.ndarray]:
    """Return the unit centroids of clusters estimated from a sample to be larger than a tile."""
    fraction = min(CENTRE_SAMPLE / max(n_vectors, 1), 2 * MIN_CROWD / tile_size)
    sample = distinct.sample(fraction, seed=0).limit(CENTRE_SAMPLE)
    centroids = []
    for _, unit_vectors in _batch_by_dimension(
        sample.select("vector").toArrow()[0].combine_chunks()
    ):
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        for row in np.argsort(-adjacency.sum(axis=1)):
            if len(neighbours := np.flatnonzero(adjacency[row])) >= max(
                MIN_CROWD, fraction * tile_size
            ):
                mean = unit_vectors[neighbours].mean(axis=0)
                centroids.append(mean / np.linalg.norm(mean))
                adjacency[:, neighbours] = False
    return centroids


def _hash_vectors(
    distinct: DataFrame,
    tables: HashTables,
    centroids: list[np.ndarray],
    min_cosine: float,
) -> DataFrame:
    """Replace each vector with its sign bits, ``buckets`` and ``clique`` (negative near a centroid, else its node id)."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12

    @arrow_udf("array<bigint>")
    def compute_hashes(vectors: pa.Array) -> pa.Array:
        result = np.zeros(
            (len(vectors), 1 + len(SIGN_WORDS) + tables.n_tables), np.int64
        )
        for indices, unit_vectors in _batch_by_dimension(vectors):
            result[indices, 1:] = np.hstack(
                [tables.signs(unit_vectors), tables.buckets(unit_vectors)]
            )
            for centroid_id, centroid in reversed(list(enumerate(centroids, start=1))):
                if len(centroid) == unit_vectors.shape[1]:
                    result[indices[unit_vectors @ centroid >= half_angle_cosine], 0] = (
                        -centroid_id
                    )
        return pa.FixedSizeListArray.from_arrays(result.ravel(), result.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return distinct.withColumn("hashes", compute_hashes("vector")).selectExpr(
        "node",
        "digest",
        "n_copies",
        "size(vector) AS n_dims",
        "IF(hashes[0] < 0, hashes[0], node) AS clique",
        *(
            f"hashes[{index}] AS {sign_col}"
            for index, sign_col in enumerate(SIGN_WORDS, start=1)
        ),
        f"slice(hashes, {-tables.n_tables}, {tables.n_tables}) AS buckets",
    )


def _find_candidates(hashed: DataFrame, max_hamming: int, tile_size: int) -> DataFrame:
    """Return each ``node`` with the cells where its sign bits are within ``max_hamming`` of a node in another clique."""
    output_cols = ["node", "clique", *BUCKET, "cell", "second"]

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in iter_cell_batches(batches, BUCKET):
            cliques, *sign_words = (
                cells.rows[column].to_numpy().view(np.uint64)
                for column in ("clique", *SIGN_WORDS)
            )
            is_candidate = np.zeros(len(cells.rows), bool)
            for start, middle, stop in zip(cells.starts, cells.middles, cells.stops):
                left, right = slice(start, middle), slice(
                    middle if middle < stop else start, stop
                )
                distances = sum(
                    np.bitwise_count(word[left, None] ^ word[right])
                    for word in sign_words
                )
                pair_mask = (distances <= max_hamming) & (
                    cliques[left, None] != cliques[right]
                )
                is_candidate[left] |= pair_mask.any(axis=1)
                is_candidate[right] |= pair_mask.any(axis=0)
            yield cells.rows.select(output_cols).filter(is_candidate)

    members = hashed.select(
        "node",
        "clique",
        "n_dims",
        *SIGN_WORDS,
        posexplode("buckets").alias("table", "bucket"),
    )
    cells = assign_cells(
        members, BUCKET, "node", tile_size, clique=expr("IF(clique < 0, clique, NULL)")
    )
    return cells.mapInArrow(filter_candidates, cells.select(output_cols).schema)


def _compare(candidates: DataFrame, tables: HashTables, min_cosine: float) -> DataFrame:
    """Verify candidates, returning the link count and ``root`` clique of each linked ``node`` per cell."""

    def compare_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in iter_cell_batches(batches, BUCKET):
            results = [
                _find_edges_in_cell(
                    cells.rows[start:stop], middle - start, tables, min_cosine
                )
                for start, middle, stop in zip(cells.starts, cells.middles, cells.stops)
            ]
            if matches := [result for result in results if result is not None]:
                yield pa.concat_batches(matches)

    return repartition_by_cell(candidates, BUCKET).mapInArrow(
        compare_cells, "node bigint, n_links bigint, clique bigint, root bigint"
    )


def _find_edges_in_cell(
    cell: pa.RecordBatch, left_size: int, tables: HashTables, min_cosine: float
) -> pa.RecordBatch | None:
    """Compare a cell's vectors. Count only cross-clique pairs, and only in the first table where they collide."""
    unit_vectors = _l2_normalise(cell["vector"])
    right_start = left_size if left_size < len(cell) else 0
    left, right = np.nonzero(
        unit_vectors[:left_size] @ unit_vectors[right_start:].T >= min_cosine
    )
    right += right_start
    left, right = left[left < right], right[left < right]
    if not len(left):
        return None
    nodes, cliques, n_copies = (
        cell[column].to_numpy() for column in ("node", "clique", "n_copies")
    )
    for group_ids in [
        cliques,
        *tables.buckets(unit_vectors).T[: cell["table"][0].as_py()],
    ]:
        is_new = group_ids[left] != group_ids[right]
        left, right = left[is_new], right[is_new]

    n_links = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    leaf_indices, root_indices = compute_star_edges(left, right)
    roots[leaf_indices] = root_indices
    links = pa.record_batch(
        {"node": nodes, "n_links": n_links, "clique": cliques, "root": cliques[roots]}
    )
    return links.filter(n_links > 0)
