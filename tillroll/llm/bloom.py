"""A blocked Bloom filter (Putze, Sanders and Singler 2007), built and probed with Spark expressions.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe is one lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillroll.workspace import materialize

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the bit array at 128 MB. The false positive rate rises beyond 67 million keys.
MAX_BLOCKS = 1 << 21


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, stored sparsely: ``blocks`` holds only the non-zero ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column. Bits are aggregated map-side, so only blocks are shuffled."""
        n_blocks = min(
            max(1, math.ceil(n_keys * BITS_PER_KEY / (64 * len(WORD_COLUMNS)))),
            max_blocks,
        )
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        return cls(
            materialize(_hash_keys(keys_df, n_blocks).groupBy("block").agg(*words)),
            n_blocks,
        )

    def possible_hits(self, probes_df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter. False positives are possible, false negatives are not."""
        all_bits_set = reduce(
            and_,
            (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()),
        )
        joined_df = _hash_keys(probes_df, self.n_blocks).join(
            broadcast(self.blocks), "block"
        )
        return joined_df.filter(all_bits_set).select(probes_df.columns)


def _hash_keys(keys_df: DataFrame, n_blocks: int) -> DataFrame:
    return keys_df.selectExpr(
        "*",
        f"pmod(xxhash64(key), {n_blocks}) AS block",
        "xxhash64(key, 1) AS bit_choices",
    )


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word, selected by six bits of the key's hash."""
    return {
        word: expr(f"shiftleft(1L, int(shiftright(bit_choices, {6 * i}) & 63))")
        for i, word in enumerate(WORD_COLUMNS)
    }
