"""Customer similarity using MinHash LSH. Each distinct set of purchased stock codes (product set) has a ``range_id``."""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr

from tillroll.operators.cells import (
    partition_into_cells,
    iter_pair_indices,
    iter_cell_chunks,
)
from tillroll.operators.cleaning import drop_missing_stock_codes
from tillroll.operators.joins import null_safe_join
from tillroll.operators.pairs import TILE_SIZE, find_oversized_groups
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    repartition_for_parallelism,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# False negative rate for a pair exactly at the threshold; the rate is lower for more similar pairs.
MISS_RATE = 0.0005
MIN_BAND_LENGTH = 3
# Small enough to keep a single aggregation within Spark's codegen limits.
HASHES_PER_ROW = 48
# Maximum number of a customer's stock codes stored in a single array.
SHARD_SIZE = 20_000
# Product sets per tile of an LSH bucket. A task compares two tiles at a time.
BUCKET_TILE_SIZE = 2048
# The bitmap filter uses at least this many bits per code in the smaller set, clamped to the limits below.
BITS_PER_CODE = 8
MIN_BITS = 256
MAX_BITS = 32_768
# Cost of running the bitmap filter on one collision, relative to adding one product set to a bucket.
SCREEN_COST = 0.01


def similar_customers(
    sales: DataFrame,
    threshold: float = 0.4,
    min_codes: int = 5,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find customer pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    Sets that collide in any MinHash band become candidates unless a local bitmap filter rules them
    out. Each candidate is verified against the full sets, so every reported similarity is exact.
    Identical sets are deduplicated before the search. Stock codes are represented by their
    64-bit hashes throughout.
    """
    customer_codes = materialize(
        drop_missing_stock_codes(sales)
        .selectExpr("customer_id", "xxhash64(stock_code) AS code")
        .distinct()
    )
    customer_sets, metrics = materialize_with_metrics(
        _assign_product_set_ids(customer_codes, min_codes),
        n_ranges=expr("count_if(customer_id = range_id)"),
        largest=F.max("n_codes"),
    )
    product_sets = customer_sets.filter("customer_id = range_id").drop("customer_id")
    codes = materialize(
        null_safe_join(
            customer_codes.toDF("range_id", "code"),
            product_sets.drop("n_owners"),
            ["range_id"],
        )
    )
    # Aggregate each product set in a single task, sharding only those larger than shard_size.
    partitioned_dfs = [
        repartition_for_parallelism(
            codes.filter(col("n_codes") <= shard_size), "range_id"
        )
    ]
    if (metrics["largest"] or 0) > shard_size:
        shard = expr(f"pmod(code, ceil(n_codes / {shard_size}))")
        partitioned_dfs.append(
            repartition_for_parallelism(
                codes.filter(col("n_codes") > shard_size).withColumn("shard", shard),
                "range_id",
                "shard",
            )
        )

    band_length = choose_band_length(
        partitioned_dfs[0], metrics["n_ranges"], threshold, SCREEN_COST
    )
    compute_buckets = partial(
        _compute_lsh_buckets,
        n_bands=compute_num_bands(band_length, threshold),
        band_length=band_length,
    )
    buckets, bit_positions = (
        materialize(reduce(DataFrame.union, map(transform, partitioned_dfs)))
        for transform in (compute_buckets, _compute_bit_positions)
    )
    candidates = _find_candidate_pairs(buckets, bit_positions, threshold)
    release_materialized(customer_codes, buckets, bit_positions)
    similar_pairs = _compare(candidates, codes, shard_size).filter(
        col("similarity") >= threshold
    )
    identical_pairs = product_sets.filter("n_owners > 1").selectExpr(
        "range_id AS a", "range_id AS b", "n_codes AS n_shared", "1D AS similarity"
    )
    return _expand_to_customer_pairs(
        similar_pairs.unionByName(identical_pairs), customer_sets
    )


def compute_num_bands(band_length: int, threshold: float) -> int:
    """Return the fewest bands that keep the false negative rate at ``threshold`` within ``MISS_RATE``."""
    return next(
        n for n in itertools.count(1) if (1 - threshold**band_length) ** n <= MISS_RATE
    )


def choose_band_length(
    codes: DataFrame, n_ranges: int, threshold: float, collision_cost: float = 1
) -> int:
    """Choose the number of hashes per band that minimizes the estimated cost for this data.

    Short bands make dissimilar sets collide on popular products, while long ones require more
    bands. Collision counts are estimated from the bucket sizes of a few trial bands, without
    generating any pairs. ``collision_cost`` is the cost of one collision relative to one bucket entry.
    """
    min_cost = math.inf
    for band_length in itertools.count(MIN_BAND_LENGTH):
        n_bands = compute_num_bands(band_length, threshold)
        if n_bands * n_ranges >= min_cost:
            break
        n_trials = max(HASHES_PER_ROW // band_length, 1)
        bucket_sizes = (
            _compute_lsh_buckets(codes, n_trials, band_length).groupBy("group").count()
        )
        n_collisions = bucket_sizes.agg(
            expr("zeroifnull(sum(count * ((count - 1) / 2)))")
        ).first()[0]
        if (
            cost := n_bands * (n_ranges + collision_cost * n_collisions / n_trials)
        ) >= min_cost:
            break
        min_cost = cost
    return band_length - 1


def _assign_product_set_ids(customer_codes: DataFrame, min_codes: int) -> DataFrame:
    """Assign each customer a ``range_id``: the lowest customer ID with an identical product set."""
    fingerprint = ["n_codes", "first_hash", "second_hash"]
    customers = (
        customer_codes.groupBy("customer_id")
        .agg(count("*"), expr("bit_xor(code)"), expr("bit_xor(xxhash64(code))"))
        .toDF("customer_id", *fingerprint)
        .filter(col("n_codes") >= min_codes)
    )
    product_sets = customers.groupBy(*fingerprint).agg(
        F.min("customer_id").alias("range_id"), count("*").alias("n_owners")
    )
    return null_safe_join(customers, product_sets, fingerprint).select(
        "range_id", "customer_id", "n_codes", "n_owners"
    )


def _compute_lsh_buckets(codes: DataFrame, n_bands: int, band_length: int) -> DataFrame:
    """Compute one LSH bucket per product set and band, using partial aggregation to avoid collecting whole sets."""
    bands_per_row = min(n_bands, max(HASHES_PER_ROW // band_length, 1))
    n_rows = math.ceil(n_bands / bands_per_row)
    band_exprs = [
        "xxhash64("
        + ", ".join(
            f"min(xxhash64({band}, {hash_index}, token))"
            for hash_index in range(band_length)
        )
        + ")"
        for band in range(bands_per_row)
    ]
    return (
        codes.selectExpr("range_id", "code", f"explode(sequence(1, {n_rows})) AS seed")
        .selectExpr("range_id", "seed", "xxhash64(seed, code) AS token")
        .groupBy("range_id", "seed")
        .agg(expr(f"array({', '.join(band_exprs)}) AS bands"))
        .selectExpr("explode_outer(bands) AS group", "range_id AS member")
    )


def _compute_bit_positions(codes: DataFrame) -> DataFrame:
    """Return each product set as a ``member`` with its ``size`` and bit positions (``marks``) in the widest bitmap."""
    grouped_codes = codes.groupBy(
        col("range_id").alias("member"), col("n_codes").alias("size")
    )
    return grouped_codes.agg(
        expr(f"collect_set(smallint(pmod(code, {MAX_BITS}))) AS marks")
    )


def _find_candidate_pairs(
    buckets: DataFrame, bit_positions: DataFrame, threshold: float
) -> DataFrame:
    """Return colliding pairs that pass the bitmap filter, with set sizes. Most buckets are singletons and are dropped first."""
    collision_buckets = materialize(find_oversized_groups(buckets, 1))
    members = null_safe_join(
        null_safe_join(buckets, collision_buckets, ["group"], "left_semi"),
        bit_positions,
        ["member"],
    )
    cells = partition_into_cells(
        members,
        collision_buckets.filter(col("group_size") > BUCKET_TILE_SIZE),
        BUCKET_TILE_SIZE,
    )
    filtered_pairs = cells.mapInArrow(
        partial(_filter_pairs_by_bitmap, threshold),
        "a bigint, b bigint, size_a bigint, size_b bigint",
    )
    candidates = materialize(filtered_pairs.distinct())
    release_materialized(collision_buckets)
    return candidates


def _filter_pairs_by_bitmap(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield colliding pairs that could reach ``threshold``, with the smaller product set as ``a``.

    A bit set in only one of two bitmaps implies a code missing from the other product set. This gives
    an upper bound on the intersection size, so the filter introduces no false negatives.
    """
    for chunk, partner_counts in iter_cell_chunks(batches, threshold):
        all_sizes = chunk["size"].to_numpy()
        widths = np.clip(
            2 ** np.ceil(np.log2(all_sizes * BITS_PER_CODE)), MIN_BITS, MAX_BITS
        ).astype(int)
        for width in np.unique(widths[partner_counts > 0]):
            matches_width = widths == width
            is_eligible = (widths >= width) & (
                all_sizes <= all_sizes[matches_width].max() / threshold + 1
            )
            product_sets = chunk.filter(is_eligible)
            members = product_sets["member"].to_numpy().astype(np.int64)
            sizes = all_sizes[is_eligible]
            words = _build_bitmaps(product_sets["marks"].combine_chunks(), width)
            bit_collisions = sizes - np.bitwise_count(words).sum(axis=0, dtype=np.int64)
            for left, right in iter_pair_indices(
                product_sets, (partner_counts * matches_width)[is_eligible]
            ):
                max_shared = np.minimum(bit_collisions[left], bit_collisions[right])
                for word in words:
                    max_shared += np.bitwise_count(word[left] & word[right])
                is_candidate = (
                    max_shared / (sizes[left] + sizes[right] - max_shared) >= threshold
                )
                a, b = left[is_candidate], right[is_candidate]
                yield pa.record_batch(
                    {
                        "a": members[a],
                        "b": members[b],
                        "size_a": sizes[a],
                        "size_b": sizes[b],
                    }
                )


def _build_bitmaps(bit_positions: pa.ListArray, width: int) -> np.ndarray:
    """Build bitmaps of ``width`` bits, with one row per 64-bit word and one column per product set."""
    bits = np.zeros((len(bit_positions), width), bool)
    bits[
        bit_positions.value_parent_indices().to_numpy(),
        bit_positions.flatten().to_numpy() % np.int32(width),
    ] = True
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def _compare(candidates: DataFrame, codes: DataFrame, shard_size: int) -> DataFrame:
    """Compute each candidate's exact Jaccard similarity by array intersection, or by join if a set exceeds ``shard_size``."""
    code_arrays = (
        codes.filter(col("n_codes") <= shard_size)
        .groupBy("range_id")
        .agg(collect_list("code"))
    )
    small_pairs = candidates.filter(col("size_b") <= shard_size)
    large_pairs = candidates.filter(col("size_b") > shard_size)
    for side in ("a", "b"):
        small_pairs = null_safe_join(
            small_pairs, code_arrays.toDF(side, f"codes_{side}"), [side]
        )
    probe_rows = null_safe_join(
        large_pairs, codes.selectExpr("range_id AS a", "code"), ["a"]
    )
    large_set_codes = codes.filter(col("n_codes") > shard_size).selectExpr(
        "range_id AS b", "code"
    )
    return (
        null_safe_join(probe_rows, large_set_codes, ["b", "code"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .union(
            small_pairs.selectExpr(
                *candidates.columns, "size(array_intersect(codes_a, codes_b))"
            )
        )
        .selectExpr(
            "a",
            "b",
            "n_shared",
            "n_shared / (size_a + size_b - n_shared) AS similarity",
        )
    )


def _expand_to_customer_pairs(
    matches: DataFrame, customer_sets: DataFrame
) -> DataFrame:
    """Expand product set matches into customer pairs, splitting large customer lists into tiles."""
    tile = expr(f"pmod(xxhash64(customer_id), ceil(n_owners / {TILE_SIZE}))")
    tiles = customer_sets.groupBy("range_id", tile).agg(collect_list("customer_id"))
    for side in ("a", "b"):
        matches = null_safe_join(
            matches, tiles.toDF(side, f"tile_{side}", f"owners_{side}"), [side]
        )
    matches = repartition_for_parallelism(matches, "a", "b", "tile_a", "tile_b")
    for side in ("a", "b"):
        matches = matches.withColumn(f"owner_{side}", explode(f"owners_{side}"))
    return matches.filter("a != b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS customer_a",
        "greatest(owner_a, owner_b) AS customer_b",
        "n_shared",
        "similarity",
    )
