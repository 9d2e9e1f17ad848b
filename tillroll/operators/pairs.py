"""Pairwise co-occurrence counts, computed without loading a large group into a single task."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.operators.cells import (
    partition_into_cells,
    partition_into_runs,
    iter_pair_indices,
    iter_cell_chunks,
    iter_run_chunks,
)
from tillroll.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Members per tile. A task generates pairs between two tiles at a time.
TILE_SIZE = 512
# Target number of groups per lane. Members in more groups are salted across multiple lanes to limit skew.
GROUPS_PER_LANE = 20_000


def find_oversized_groups(members: DataFrame, size: int) -> DataFrame:
    """Return ``group`` and ``group_size`` for groups with more than ``size`` members."""
    return (
        members.groupBy("group")
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > size)
    )


def count_shared_groups(
    members: DataFrame,
    oversized_groups: DataFrame,
    tile_size: int = TILE_SIZE,
    min_shared: int = 1,
    min_overlap: float = 0,
) -> DataFrame:
    """Count shared groups for each member pair ``a < b`` that co-occurs in at least ``min_shared`` groups.

    ``members`` must have distinct ``group`` and ``member`` rows, with the member's group count as
    ``size``. Instead of shuffling every pair in a group, each member emits an adjacency list of its
    more frequent partners. Lists are partitioned by member, so counts are finalized locally and
    infrequent pairs are pruned without another shuffle. Only hot members are salted across multiple
    lanes, and their lists are short because few members are more frequent.

    Pairs whose shared fraction of either member's groups is below ``min_overlap`` may be omitted.
    """
    partner_lists = partition_into_cells(
        members, oversized_groups, tile_size
    ).mapInArrow(
        partial(_build_partner_lists, min_shared, min_overlap),
        "member bigint, lane bigint, needed bigint, partners array<bigint>",
    )
    lane_counts = partition_into_runs(partner_lists, "member", "lane").mapInArrow(
        _count_partners, "a bigint, b bigint, shared bigint, is_final boolean"
    )
    counts = materialize(lane_counts)
    merged_counts = (
        counts.filter("NOT is_final")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return (
        counts.filter("is_final")
        .drop("is_final")
        .union(merged_counts.filter(col("shared") >= min_shared))
    )


def _build_partner_lists(
    min_shared: int, min_overlap: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each ``member`` of a cell with its ``partners`` and minimum count ``needed`` (0 for salted members)."""
    for chunk, partner_counts in iter_cell_chunks(batches, min_overlap):
        members, sizes, run_ids = (
            chunk[name].to_numpy() for name in ("member", "size", "run")
        )
        n_lanes = (sizes - 1) // GROUPS_PER_LANE + 1
        min_counts = np.where(
            n_lanes > 1,
            0,
            np.maximum((sizes * min_overlap).astype(np.int64), max(min_shared, 1)),
        )
        for left, right in iter_pair_indices(chunk, partner_counts):
            offsets = np.flatnonzero(np.diff(left, prepend=-1))
            row_indices = left[offsets]
            partners = pa.ListArray.from_arrays(
                np.r_[offsets, len(left)], members[right]
            )
            member_columns = {
                "member": members[row_indices],
                "lane": run_ids[row_indices] % n_lanes[row_indices],
                "needed": min_counts[row_indices],
            }
            yield pa.record_batch(member_columns | {"partners": partners})


def _count_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count partner occurrences in each member's lists, keeping pairs that meet the ``needed`` threshold."""
    for chunk in iter_run_chunks(batches):
        members, first_rows, row_to_member = np.unique(
            chunk["member"].to_numpy(), return_index=True, return_inverse=True
        )
        partner_lists = chunk["partners"].combine_chunks()
        encoded_partners = partner_lists.flatten().dictionary_encode()
        partners = encoded_partners.dictionary.to_numpy()
        pair_keys = (
            np.repeat(
                row_to_member * len(partners), partner_lists.value_lengths().to_numpy()
            )
            + encoded_partners.indices.to_numpy()
        )
        pair_keys, shared_counts = np.unique(pair_keys, return_counts=True)
        member_indices, partner_indices = np.divmod(pair_keys, len(partners))
        min_counts = chunk["needed"].to_numpy()[first_rows][member_indices]
        mask = shared_counts >= min_counts
        pair_members = members[member_indices[mask]], partners[partner_indices[mask]]
        yield pa.record_batch(
            {
                "a": np.minimum(*pair_members),
                "b": np.maximum(*pair_members),
                "shared": shared_counts[mask],
                "is_final": min_counts[mask] > 0,
            }
        )
