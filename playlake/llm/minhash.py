"""b-bit MinHash signatures of word shingles (Li and König, 2010) for estimating Jaccard similarity."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from playlake.llm.batches import Columns, list_column
from playlake.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash over shingles of `shingle_words` words, with a minimum Jaccard similarity of `threshold`.

    Each shingle set has `minima` MinHash values. Every `band_rows` values form an LSH band, and the lowest `bits` bits
    of each value form the signature. With the defaults, a pair exactly at the threshold has a one-in-a-million chance
    of sharing no band, and is rejected by the similarity estimate with probability at most `miss_rate`. The false
    negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    minima: int = 256
    band_rows: int = 5
    bits: int = 2
    miss_rate: float = 1e-7

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError(
                "a signature must fill whole 64-bit words with 1, 2, 4 or 8 bits of each minimum"
            )

    def shingles(self, text: str) -> set[bytes]:
        """Return the shingle set of a text. Too few words yield a single shorter shingle, and no words yield none."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.between_spaces(texts)
        word_counts = words.counts()
        # Zero padding between texts completes the single shingle of a text with too few words.
        starts = words.bounds[:-1] + self.shingle_words * np.arange(len(word_counts))
        padded_hashes = np.zeros(
            len(words.starts) + self.shingle_words * len(word_counts), np.uint64
        )
        padded_hashes[concat_ranges(starts, word_counts)] = words.hashes()
        ngrams = ngram_hashes(padded_hashes, self.shingle_words)
        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        sorted_hashes = (
            np.sort(ngrams[start : start + size])
            for start, size in zip(starts.tolist(), sizes.tolist())
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def is_enough(
        self, overlap: int | Column, left_size: int | Column, right_size: int | Column
    ) -> bool | Column:
        """Check the Jaccard threshold for two sets with `overlap` shared elements, using exact integer arithmetic."""
        threshold = Fraction(str(self.threshold))
        return overlap * threshold.denominator >= threshold.numerator * (
            left_size + right_size - overlap
        )

    def are_similar(self, left: set, right: set) -> bool:
        return self.is_enough(len(left & right), len(left), len(right))

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's `n_shingles`, set `digest`, `bands` and packed `signature`. Empty sets have no bands."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array(list(map(len, shingle_sets)))
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        # Multiplying by an odd number permutes the 32-bit integers.
        minima = np.stack(
            [
                np.minimum.reduceat(hashes * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ],
            1,
        )
        # Rehash so that the low bits of unequal minima are independent across permutations.
        minima = mix64(minima + seeds)

        n_bands = self.minima // self.band_rows
        fields_per_word = 64 // self.bits
        bands = (
            minima[:, : n_bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(-1, fields_per_word)
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=1)
        return {
            "n_shingles": sizes,
            "digest": [hashlib.sha256(shingles).digest() for shingles in shingle_sets],
            "bands": list_column(bands.view(np.int64), (sizes > 0) * n_bands),
            "signature": list_column(
                packed.view(np.int64), (sizes > 0) * (self.minima // fields_per_word)
            ),
        }

    def estimate(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""

        def count_diffs(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    self._field_marks
                )
            )

        return self._corrected(
            F.aggregate(
                F.zip_with(left, right, count_diffs), F.lit(0), lambda acc, x: acc + x
            )
        )

    def estimate_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the signature rows of `left` and `right`."""
        diff_bits = (left[:, None] ^ right[None]).view(np.uint64)
        fields = reduce(
            np.bitwise_or, (diff_bits >> np.uint64(shift) for shift in range(self.bits))
        )
        return self._corrected(
            np.bitwise_count(fields & np.uint64(self._field_marks % 2**64)).sum(axis=2)
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability at most `miss_rate`."""
        p_diff = (1 - self.threshold) * (1 - 2**-self.bits)
        counts = range(self.minima, -1, -1)
        probabilities = (
            comb(self.minima, k) * p_diff**k * (1 - p_diff) ** (self.minima - k)
            for k in counts
        )
        max_diffs = next(
            k
            for k, tail in zip(counts, accumulate(probabilities))
            if tail > self.miss_rate
        )
        return self._corrected(max_diffs + 0.5)

    @property
    def _field_marks(self) -> int:
        """Bitmask of the lowest bit of each packed field, as a signed 64-bit integer."""
        return (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

    def _corrected(self, n_diffs):
        """Convert a mismatch count to a similarity, correcting for the 1 in 2**bits chance of a low-bit collision."""
        return 1 - n_diffs / (self.minima * (1 - 2**-self.bits))
