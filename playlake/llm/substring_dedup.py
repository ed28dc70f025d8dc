"""Exact substring deduplication: remove long passages that are repeated in a corpus, using sharded suffix arrays."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.anchors import build_anchored_chunks
from playlake.llm.arrays import flatten_bytes, find_runs
from playlake.llm.batches import Columns, append_batch_columns, map_batches
from playlake.llm.corpus import Corpus
from playlake.llm.suffix_index import SuffixIndex
from playlake.operators.joins import find_hot_keys, salted_lookup
from playlake.sources.scratch import StagingArea, releasing_shuffles, staging

_PASSAGES_SCHEMA = "key long, batch long, offset long, text binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    batches: int = 3,
    shard_windows: int = 2**16,
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes for every row.

    A byte is removed if it lies in a substring of length `min_bytes` that also occurs at another position, in the same
    document or any other. All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. `removed` holds the merged spans, as `start` and exclusive `end`. `kept` is binary because a span
    boundary may split a multibyte character.

    The corpus is added to a `SuffixIndex` in `batches` batches; the batch count does not affect the result. Texts are
    scanned in full, and null texts are treated as empty. Rows with null or duplicate ids are separate documents, so a
    duplicate row counts as duplicate text. Other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(documents)
    texts = corpus.rows.select("key", "doc_id", F.col("text").cast("binary"))
    with releasing_shuffles(corpus.spark), staging(corpus.spark) as scratch:
        passages = _find_candidate_passages(texts, min_bytes, batches, scratch)
        total_bytes = passages.agg(F.zeroifnull(F.sum("size"))).first()[0]
        index = SuffixIndex(
            corpus.spark,
            scratch.folder("suffixes"),
            min_bytes,
            total_bytes,
            shard_windows,
        )
        batch_spans = [
            index.add(passages.filter(F.col("batch") == batch_id))
            for batch_id in range(batches)
        ]
    duplicate_spans = (
        reduce(DataFrame.union, batch_spans).groupBy("key").agg(_collect_sorted_spans())
    )
    schema = "n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return append_batch_columns(
        texts.join(duplicate_spans, "key", "left"), ["doc_id"], _remove_spans, schema
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, batches: int, scratch: StagingArea
) -> DataFrame:
    """Return the passages that may contain a duplicate substring, each with its `size` and assigned `batch`.

    A window with a unique anchor cannot be a duplicate. Since the full corpus is available, counting anchors prunes
    most suffixes before sorting, with no false negatives.
    """

    def chunk_texts(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        chunks = build_anchored_chunks(data, offsets, width, max(width // 3, 1))
        starts = chunks.start - offsets[chunks.owner]
        position_cols = {
            "key": batch["key"].take(chunks.owner),
            "start": starts,
            "windows": chunks.windows,
        }
        return {**position_cols, "anchor": chunks.anchor, "uses": chunks.uses}

    # Computing the chunks twice costs about as much as materializing them, and uses no disk.
    chunks = map_batches(
        texts.drop("doc_id"),
        chunk_texts,
        "key long, start long, windows int, anchor long, uses int",
    )
    shared_anchors = scratch(
        chunks.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    spans = chunks.select(
        "key",
        "start",
        (F.col("start") + F.col("windows") + width - 1).alias("end"),
        "anchor",
    )
    hot_keys = find_hot_keys(shared_anchors, ["anchor"], "uses")
    candidates = salted_lookup(
        spans, shared_anchors, ["anchor"], "semi", by=["key", "start"], hot=hot_keys
    )
    # Duplicates usually share their minimum anchor. Batching them together stores them once, not once per index level.
    batch_id = F.pmod(F.xxhash64(F.min("anchor")), batches).alias("batch")
    doc_spans = scratch(
        candidates.groupBy("key").agg(_collect_sorted_spans(), batch_id)
    )
    scratch.release(shared_anchors)

    passages = map_batches(
        texts.drop("doc_id").join(doc_spans, "key"), _extract_passages, _PASSAGES_SCHEMA
    )
    return scratch.replace(
        doc_spans,
        passages.withColumn("size", F.octet_length("text")).sortWithinPartitions(
            "batch"
        ),
    )


def _collect_sorted_spans() -> Column:
    return F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")


def _merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    if not spans.is_valid:
        return []
    starts, ends = (field.to_numpy() for field in spans.values.flatten())
    max_ends = np.maximum.accumulate(ends)
    run_starts, counts = find_runs(starts[1:] <= max_ends[:-1], len(starts))
    return list(
        zip(starts[run_starts].tolist(), max_ends[run_starts + counts - 1].tolist())
    )


def _extract_passages(batch: pa.RecordBatch) -> Columns:
    rows = zip(
        *(batch[name].to_pylist() for name in ("key", "batch", "text")), batch["spans"]
    )
    passages = (
        (*ids, start, text[start:end])
        for *ids, text, spans in rows
        for start, end in _merge_spans(spans)
    )
    return dict(zip(("key", "batch", "offset", "text"), zip(*passages)))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    def strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    texts = batch["text"].to_pylist()
    removed = list(map(_merge_spans, batch["spans"]))
    return {
        "n_bytes": list(map(len, texts)),
        "removed": removed,
        "kept": list(map(strip_spans, texts, removed)),
    }
