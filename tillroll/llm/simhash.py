"""Near-duplicate detection using SimHash (Charikar 2002) with pigeonring filtering (Qin and Xiao 2018).

A fingerprint is split into a ring of d + 1 segments. If two fingerprints are within Hamming
distance d, there is a starting segment from which every chain of l consecutive segments differs
in at most l * d / (d + 1) bits. The first two thresholds, 0 and 1, are built into the bucket
keys; longer chains prune each bucket's candidate pairs before the full Hamming distance check.
The filter has no false negatives.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lower, lpad

from tillroll.llm.buckets import (
    CellBatch,
    assign_cells,
    iter_cell_batches,
    with_component_id,
)
from tillroll.llm.documents import document_key, deduplicate_by_verdict, text_or_empty
from tillroll.llm.tasks import make_arrow_udf, slice_by_size
from tillroll.operators.graph import compute_star_edges
from tillroll.workspace import materialize, release_materialized

N_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 2_048
# Number of slices in a chain's second segment. Each bucket key masks out one to tolerate a 1-bit difference.
N_SLICES = 4
SHINGLES_PER_BATCH = 1 << 15
PAIRS_PER_BATCH = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, the ``fingerprint`` as 16 hex digits, the ``component_id``
    (the smallest id in the component), and ``kept``, which is true for the document with that id.

    Null, empty and blank texts have a fingerprint of zero and are matched normally. Texts are never
    truncated. Duplicate rows get the same result, and ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("node")
    )
    return _group_near_duplicates(fingerprints, max_distance).select(
        col("id").alias(id_col),
        lower(lpad(F.hex("node"), N_BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` group: the smallest id, nulls first."""
    key = document_key(id_col, text_col)
    keyed_df = docs.select(key.alias("key"), col(text_col).alias("text"))
    return deduplicate_by_verdict(
        docs,
        key,
        find_near_duplicates(keyed_df, "key", "text", shingle_words, max_distance),
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lower-cased. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(N_BITS, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return make_arrow_udf(compute_simhash, "bigint")(text_or_empty(text).cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect near duplicates among the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Each task reduces the pairs it finds to star graphs, so a dense component yields few edges.
    """
    ring = SegmentRing(max_distance)
    bucket_keys_sql = ", ".join(
        f"{start}, xxhash64({mask}L, node & {mask}L)" for start, mask in ring.keys
    )
    bucketed_df = fingerprints.selectExpr(
        "node", f"stack({len(ring.keys)}, {bucket_keys_sql}) AS (start, bucket)"
    )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in iter_cell_batches(batches, ["start", "bucket"]):
            nodes = cells.rows["node"].to_numpy()
            starts = cells.rows["start"].to_numpy()
            for left, right in _iter_candidate_pairs(cells):
                matches = ring.close(
                    (nodes[left] ^ nodes[right]).view(np.uint64), starts[left]
                )
                yield pa.record_batch(
                    list(
                        compute_star_edges(nodes[left[matches]], nodes[right[matches]])
                    ),
                    ["a", "b"],
                )

    cells_df = assign_cells(bucketed_df, ["start", "bucket"], "node", tile_size)
    return cells_df.mapInArrow(find_partition_edges, "a bigint, b bigint").distinct()


class SegmentRing:
    """Pigeonring filter holding the bit masks for a fingerprint's bucket keys and segment chains."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < N_BITS // N_SLICES:
            raise ValueError(
                f"The distance must be between 0 and {N_BITS // N_SLICES - 1} bits."
            )
        self.max_distance = max_distance
        self.n_segments = max_distance + 1
        segments = np.array_split(
            np.uint64(1) << np.arange(N_BITS, dtype=np.uint64), self.n_segments
        )
        masks = np.array([segment.sum() for segment in segments])
        # chains[start, length - 1] is the bit mask of `length` consecutive segments beginning at `start`.
        self.chains = np.array(
            [np.cumsum(np.roll(masks, -start)) for start in range(self.n_segments)]
        )
        self.keys = [
            (
                start,
                (masks[start] | (next_segment.sum() ^ excluded_bits.sum()))
                .view(np.int64)
                .item(),
            )
            for start, next_segment in enumerate([*segments[1:], segments[0]])
            for excluded_bits in np.array_split(next_segment, N_SLICES)
        ]

    def close(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that pass every chain threshold and the final Hamming distance check."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.n_segments):
            chain_distances = np.bitwise_count(
                diff_bits[candidates] & self.chains[starts[candidates], length - 1]
            )
            candidates = candidates[
                chain_distances <= length * self.max_distance // self.n_segments
            ]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def _group_near_duplicates(df: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = materialize(df)
    distinct_fingerprints = materialize(fingerprints.select("node").distinct())
    components = with_component_id(
        fingerprints, find_hamming_edges(distinct_fingerprints, max_distance)
    )
    release_materialized(fingerprints, distinct_fingerprints)
    return components.withColumn("kept", equal_null("id", "component_id"))


def _iter_candidate_pairs(cells: CellBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each cell's candidate pairs, in batches of bounded size."""
    cell_indices, left_rows = _expand_ranges(cells.starts, cells.middles)
    right_stops = cells.stops[cell_indices]
    right_starts = np.where(
        cells.middles[cell_indices] < right_stops,
        cells.middles[cell_indices],
        left_rows + 1,
    )
    for batch_slice in slice_by_size(
        pa.array(right_stops - right_starts), PAIRS_PER_BATCH
    ):
        range_indices, right_rows = _expand_ranges(
            right_starts[batch_slice], right_stops[batch_slice]
        )
        yield left_rows[batch_slice][range_indices], right_rows


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, stop)`` into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )
