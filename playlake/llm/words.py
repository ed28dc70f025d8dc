"""Vectorized word tokenization and hashing for batches of text, and corpus-wide word counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    sliding_view,
    pad_bytes,
    concat_ranges,
)
from playlake.llm.batches import Columns, map_partitions

# Bitmasks that select the lowest 0 to 8 bytes.
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)

# A task aggregates and flushes its partial word counts once it has buffered this many.
_COUNTS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges of `data`. Text `i` has the words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A-Z."""
        data, offsets = _flatten_with_newlines(pc.ascii_lower(texts))
        return cls._where((data != 0x20) & (data - np.uint8(0x09) > 4), data, offsets)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric runs. Outside ASCII, only common punctuation blocks are separators."""
        data, offsets = _flatten_with_newlines(pc.utf8_lower(texts))
        is_word_byte = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        lead_positions = np.flatnonzero(data >= 0xC2)
        first_byte = data[lead_positions]
        second_byte = data[lead_positions + 1]
        latin1_punct = lead_positions[first_byte == 0xC2]
        general_and_cjk_punct = lead_positions[
            ((first_byte == 0xE2) | (first_byte == 0xE3)) & (second_byte == 0x80)
        ]
        is_word_byte[latin1_punct[:, None] + np.arange(2)] = False
        is_word_byte[general_and_cjk_punct[:, None] + np.arange(3)] = False
        return cls._where(is_word_byte, data, offsets)

    @classmethod
    def _where(
        cls, is_word_byte: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            pad_bytes(data),
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        num_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(num_chunks), num_chunks)
        tail_chunks = self._eight_bytes(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words in `selection` (all by default) as an Arrow string array."""
        boundaries = np.stack([self.starts, self.starts + self.lengths], axis=1).ravel()
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries),
            pa.py_buffer(np.append(boundaries, len(self.data))),
            pa.py_buffer(self.data),
        )
        return words_and_gaps.take(2 * np.arange(len(self.starts))[selection])

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_view(self.data, "<u8")[starts]
            & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams cross text boundaries and are zero-padded after the last word."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    ngrams = hashes
    for offset in range(1, ngram_size):
        ngrams = ngrams * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def frequent_words(
    texts: DataFrame, vocab_size: int, max_length: int
) -> dict[str, int]:
    """Return the counts of the `vocab_size` most frequent words of up to `max_length` letters in all non-null `text`.

    Results are ordered by descending frequency, then alphabetically.
    """
    partial_counts = map_partitions(
        texts.select("text"), _count_words, "word string, uses long"
    )
    filtered_counts = partial_counts.filter(
        (F.length("word") <= max_length) & ~F.col("word").rlike("[0-9]")
    )
    totals = filtered_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    top = totals.orderBy(F.desc("uses"), "word").limit(vocab_size).toArrow()
    return dict(
        sorted(
            zip(top["word"].to_pylist(), top["uses"].to_pylist()),
            key=lambda entry: (-entry[1], entry[0]),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def sum_counts(tables: list[pa.Table]) -> Columns:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return {"word": totals["values"], "uses": totals["counts_sum"]}

    buffer = []
    for batch in batches:
        buffer.append(
            pa.Table.from_struct_array(
                Words.alphanumeric(batch["text"]).strings().value_counts()
            )
        )
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield sum_counts(buffer)
            buffer = []
    if buffer:
        yield sum_counts(buffer)


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the texts to bytes and offsets, appending a newline to each so that no word spans two texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )
