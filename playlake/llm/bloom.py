"""A size-capped, blocked Bloom filter over hashes, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BLOCKS = 2**21
# A hash's low bits select a 64-bit block. The six bits at each of these offsets select a bit within that block.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed longs.

        The input is scanned twice. Exceeding the filter's capacity only raises the false positive rate.
        """
        hash_col = F.col(hashes_df.columns[0])
        num_blocks = min(2 ** (hashes_df.count().bit_length() + 2), _MAX_BLOCKS)
        bit_masks = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), _extract_bit_index(hash_col, offset)
            )
            for offset in _HASH_BIT_OFFSETS
        )
        nonzero_blocks = (
            hashes_df.groupBy(hash_col.bitwiseAND(num_blocks - 1))
            .agg(F.bit_or(reduce(_bitwise_or, bit_masks)))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
        return cls(blocks)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed `hashes` that may be in the filter. There are no false negatives."""
        blocks = self.blocks[hashes & (len(self.blocks) - 1)]
        indices = np.flatnonzero(blocks)
        for offset in _HASH_BIT_OFFSETS:
            indices = indices[
                (blocks[indices] >> (hashes[indices] >> offset & 63) & 1).astype(bool)
            ]
        return indices


def _extract_bit_index(hash_col: Column, offset: int) -> Column:
    return F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)
