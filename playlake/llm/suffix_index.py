"""An incremental suffix array index that finds long duplicate substrings (logarithmic method, Bentley and Saxe, 1980).

Suffix arrays are built for each new batch. These are merge-scanned against those of all stored levels, and are
then compacted with levels of similar size, so that level sizes grow geometrically and the level count stays low.

A level is a Parquet table of small suffix arrays. Windows are sharded by anchor, so identical windows are always in
the same shard, and Spark merges each shard independently. A skewed shard, caused by a very frequent anchor, is split
across several tasks by a hash of the whole window.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.anchors import (
    MAX_WINDOW_BYTES,
    build_anchored_chunks,
    substring_hashes,
)
from playlake.llm.arrays import flatten_bytes, mix64
from playlake.llm.batches import (
    Columns,
    equal_key_slices,
    map_batches,
    map_groups,
    map_partitions,
)
from playlake.llm.index_folder import IndexStore
from playlake.llm.suffix_arrays import SPAN_DTYPE, SuffixArray
from playlake.operators.joins import prefilter_by_keys, broadcast_or_salted_lookup
from playlake.sources.scratch import releasing_shuffles, stage, staging

# A level is merged into the next one unless it is more than this many times as large.
_SIZE_RATIO_TOLERANCE = 1.5
# A shard is split across several tasks if it is more than this many times the average size.
_OVERSIZE_FACTOR = 2.0

_CHUNKS_SCHEMA = "key long, offset long, anchor long, text binary"
_SPANS_SCHEMA = "array<struct<key long, start long, end long>>"
_SUFFIX_ARRAYS_SCHEMA = (
    f"shard long, part long, windows long, suffix_array binary, repeats {_SPANS_SCHEMA}"
)


class SuffixIndex:
    """Opens or creates the index at `path`. A new index finds duplicate substrings of at least `min_bytes`.

    The shard count doubles as the index grows, so that each shard holds about `shard_windows` suffixes. Pass the
    total size of all batches as `expected_bytes` to avoid resharding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bytes: int = 200,
        expected_bytes: int = 0,
        shard_windows: int = 2**16,
    ):
        if not 0 < min_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}")
        self._folder = IndexStore(spark, path)
        self._shard_windows = shard_windows
        num_shards = self._shards_for(expected_bytes)
        self._state = self._folder.load() or {
            "width": min_bytes,
            "shards": num_shards,
            "levels": [],
        }

    @property
    def level_sizes(self) -> list[int]:
        """The number of input bytes indexed in each level, oldest first."""
        return [level["size"] for level in self._state["levels"]]

    def add(self, passages: DataFrame) -> DataFrame:
        """Index a batch and return the spans of its duplicate windows: `key`, and `start` and `end` in bytes.

        A passage is the binary `text` at `offset` in the document identified by the long `key`. These must be non-null,
        and no two passages may contain the same window of a document. The input is read twice. Spans may overlap, and
        include the earlier occurrence in other batches, so the union of all calls' results covers every duplicate.
        """
        with releasing_shuffles(self._folder.spark):
            incoming_bytes = passages.agg(
                F.zeroifnull(F.sum(F.octet_length("text")))
            ).first()[0]
            self._make_room(incoming_bytes)
            batch_table = self._folder.write(self._sorted_batch(passages), "batch")

            retained_levels, tables_to_merge, merged_size = (
                list(self._state["levels"]),
                [],
                incoming_bytes,
            )
            while (
                retained_levels
                and retained_levels[-1]["size"] <= _SIZE_RATIO_TOLERANCE * merged_size
            ):
                tables_to_merge.append(retained_levels[-1]["table"])
                merged_size += retained_levels.pop()["size"]
            merged_table = self._merge_scan(
                [level["table"] for level in retained_levels],
                [*tables_to_merge, batch_table],
            )

            duplicate_spans = stage(
                self._folder.read(
                    _SUFFIX_ARRAYS_SCHEMA, batch_table, merged_table
                ).select(F.inline("repeats"))
            )
            self._commit(
                [*tables_to_merge, batch_table],
                levels=[*retained_levels, {"table": merged_table, "size": merged_size}],
            )
        return duplicate_spans

    def _shards_for(self, num_windows: int) -> int:
        return 2 ** (num_windows // self._shard_windows).bit_length()

    def _make_room(self, incoming_bytes: int) -> None:
        """Reshard all levels if their shards would grow too large. Suffix order is preserved, so no sort is needed."""
        num_shards = self._shards_for(sum(self.level_sizes) + incoming_bytes)
        levels = self._state["levels"]

        def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for serialized in (
                serialized for batch in batches for serialized in batch["suffix_array"]
            ):
                array = SuffixArray.from_bytes(serialized.as_py())
                yield from (
                    _serialize_array_row(shard, 0, subarray)
                    for shard, subarray in _partition_suffixes(
                        array, array.anchors() % num_shards
                    )
                )

        def reshard_table(table: str) -> str:
            arrays = self._folder.read(_SUFFIX_ARRAYS_SCHEMA, table).select(
                "suffix_array"
            )
            return self._folder.write(
                map_partitions(arrays, split_shards, _SUFFIX_ARRAYS_SCHEMA), "level"
            )

        if num_shards > self._state["shards"]:
            resharded_levels = [
                {**level, "table": reshard_table(level["table"])} for level in levels
            ]
            self._commit(
                [level["table"] for level in levels],
                shards=num_shards,
                levels=resharded_levels,
            )

    def _sorted_batch(self, passages: DataFrame) -> DataFrame:
        width = self._state["width"]
        buffer_limit = self._shard_windows

        def chunk_passages(batch: pa.RecordBatch) -> Columns:
            data, offsets = flatten_bytes(batch["text"])
            # Short anchors produce long chunks, which reduces the text duplicated at chunk boundaries.
            chunks = build_anchored_chunks(data, offsets, width, max(width // 8, 1))
            text = data.tobytes()
            ends = chunks.start + chunks.windows + width - 1
            return {
                "key": batch["key"].take(chunks.owner),
                "offset": (batch["offset"].to_numpy() - offsets[:-1])[chunks.owner]
                + chunks.start,
                "anchor": chunks.anchor,
                "text": [
                    text[start:end]
                    for start, end in zip(chunks.start.tolist(), ends.tolist())
                ],
            }

        def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            slices = (
                entry for batch in batches for entry in equal_key_slices(batch, "shard")
            )
            for shard, shard_slices in groupby(slices, itemgetter(0)):
                unsorted_arrays = (
                    _build_unsorted_array(rows, width) for _, rows in shard_slices
                )
                yield from (
                    _serialize_array_row(shard, 0, *result)
                    for result in _build_sorted_arrays(unsorted_arrays, buffer_limit)
                )

        chunks = map_batches(
            passages.select("key", "offset", "text"), chunk_passages, _CHUNKS_SCHEMA
        )
        # A shard's rows need not be co-located yet, so Spark is free to split skewed partitions.
        rebalanced = chunks.withColumn(
            "shard", F.pmod("anchor", F.lit(self._state["shards"]))
        ).hint("rebalance", "shard")
        return map_partitions(
            rebalanced.sortWithinPartitions("shard", "anchor"),
            sort_shards,
            _SUFFIX_ARRAYS_SCHEMA,
        )

    def _merge_scan(
        self, retained_tables: list[str], tables_to_merge: list[str]
    ) -> str:
        """Scan all tables for duplicates, and write a new level with the windows found only in `tables_to_merge`."""

        def read_arrays(tables: list[str]) -> DataFrame:
            return (
                self._folder.read(_SUFFIX_ARRAYS_SCHEMA, *tables)
                .filter(F.col("windows") > 0)
                .drop("part", "repeats")
            )

        new_arrays = read_arrays(tables_to_merge)
        retained_arrays = (
            prefilter_by_keys(read_arrays(retained_tables), new_arrays, ["shard"])
            if retained_tables
            else read_arrays([])
        )
        arrays = new_arrays.withColumn("merges", F.lit(True)).unionByName(
            retained_arrays.withColumn("merges", F.lit(False))
        )
        with staging(self._folder.spark) as stage_scoped:
            shard_sizes = (
                read_arrays([*retained_tables, *tables_to_merge])
                .groupBy("shard")
                .agg(F.sum("windows").alias("windows"))
            )
            capped_avg_size = shard_sizes.agg(
                F.least(F.avg("windows"), F.lit(self._shard_windows))
            ).scalar()
            baseline_size = F.greatest(capped_avg_size, F.lit(self._shard_windows / 16))
            num_parts = F.ceil(
                F.col("windows") / (_OVERSIZE_FACTOR * baseline_size)
            ).alias("parts")
            skewed_shards = stage_scoped(
                shard_sizes.select("shard", num_parts).filter(F.col("parts") > 1)
            )
            shard_parts = arrays.withColumn("part", F.lit(0).cast("long"))
            if not skewed_shards.isEmpty():
                with_part_counts = broadcast_or_salted_lookup(
                    shard_parts, skewed_shards, ["shard"], by=["suffix_array"]
                )
                split_arrays = map_partitions(
                    with_part_counts.filter(F.col("parts") > 1),
                    _split_oversized_arrays,
                    f"{_SUFFIX_ARRAYS_SCHEMA}, merges boolean",
                )
                shard_parts = with_part_counts.filter(
                    F.col("parts").isNull()
                ).unionByName(split_arrays, allowMissingColumns=True)
            tile = (F.col("part") * self._state["shards"] + F.col("shard")).alias(
                "tile"
            )
            tiles = shard_parts.select(tile, "shard", "merges", "suffix_array")
            return self._folder.write(
                map_groups(tiles, "tile", _merge_tile, _SUFFIX_ARRAYS_SCHEMA), "level"
            )

    def _commit(self, superseded_tables: list[str], **changes) -> None:
        state = {**self._state, **changes}
        self._folder.commit(state, *superseded_tables)
        self._state = state


def _build_unsorted_array(chunks: pa.RecordBatch, width: int) -> SuffixArray:
    chunk_metadata = (chunks[name].to_numpy() for name in ("key", "offset", "anchor"))
    return SuffixArray.unsorted(width, *flatten_bytes(chunks["text"]), *chunk_metadata)


def _build_sorted_arrays(
    unsorted_arrays: Iterable[SuffixArray], buffer_limit: int
) -> Iterator[tuple[SuffixArray, np.ndarray]]:
    """Sort a shard's suffixes, about `buffer_limit` at a time, and yield each array with the duplicate spans found.

    An array that is small after deduplication stays in the buffer, so highly duplicated input ends up in one array.
    """
    buffer = []
    for part in unsorted_arrays:
        buffer.append(part)
        if sum(map(len, buffer)) >= buffer_limit:
            array, duplicate_spans = SuffixArray.chained(buffer).scanned(merging=False)
            buffer = [array.subset()] if len(array) < buffer_limit // 2 else []
            yield array.subset(slice(0 if buffer else None)), duplicate_spans
    if buffer:
        array, duplicate_spans = SuffixArray.chained(buffer).scanned(merging=False)
        yield array.subset(), duplicate_spans


def _split_oversized_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        array = SuffixArray.from_bytes(row["suffix_array"])
        part_ids = mix64(
            substring_hashes(array.text, array.width)[array.suffixes]
        ) % np.uint64(row["parts"])
        for part, subarray in _partition_suffixes(array, part_ids):
            yield {
                **_serialize_array_row(row["shard"], part, subarray),
                "merges": [row["merges"]],
            }


def _merge_tile(tile: pa.Table) -> Iterator[Columns]:
    if not any(tile["merges"].to_pylist()):
        return
    # Retained levels sort first, so a window that one of them already contains is not stored again.
    rows = sorted(zip(tile["merges"].to_pylist(), tile["suffix_array"].to_pylist()))
    arrays = [SuffixArray.from_bytes(serialized) for _, serialized in rows]
    first_new_offset = sum(
        len(array.text)
        for (should_merge, _), array in zip(rows, arrays)
        if not should_merge
    )
    merged, duplicate_spans = SuffixArray.chained(arrays).scanned(merging=True)
    yield _serialize_array_row(
        tile["shard"][0].as_py(),
        0,
        merged.subset(merged.suffixes >= first_new_offset),
        duplicate_spans,
    )


def _partition_suffixes(
    array: SuffixArray, partition_ids: np.ndarray
) -> Iterator[tuple[int, SuffixArray]]:
    """Group the suffixes by partition id and return `(id, subarray)` pairs."""
    order = np.argsort(partition_ids, stable=True)
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return zip(unique_ids.tolist(), map(array.subset, np.split(order, starts[1:])))


def _serialize_array_row(
    shard: int,
    part: int,
    array: SuffixArray,
    duplicate_spans: np.ndarray = np.zeros(0, SPAN_DTYPE),
) -> Columns:
    spans = pa.StructArray.from_arrays(
        [duplicate_spans[name].copy() for name in SPAN_DTYPE.names], SPAN_DTYPE.names
    )
    columns = {
        "shard": [shard],
        "part": [part],
        "windows": [len(array)],
        "suffix_array": [bytes(array)],
    }
    return {**columns, "repeats": pa.ListArray.from_arrays([0, len(spans)], spans)}
