from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.anchors import build_anchored_chunks
from playlake.llm.corpus import read_documents
from playlake.llm.queries import repeated_passages
from playlake.llm.substring_dedup import remove_duplicate_substrings
from playlake.llm.suffix_arrays import SuffixArray
from playlake.llm.suffix_index import SuffixIndex
from tests.llm.brute_force import remove_spans, find_repeated_spans
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    replace_random_words,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)

BYTE_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\x00a \xff"), max_size=60).map(bytes),
    min_size=1,
    max_size=6,
)


def flatten_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def spans_to_positions(spans):
    return {(key, pos) for key, start, end in spans for pos in range(start, end)}


def find_repeated_positions(texts, width):
    return spans_to_positions(
        (key, *span)
        for key, spans in enumerate(find_repeated_spans(texts, width))
        for span in spans
    )


def assert_matches_brute_force(spark, texts, width, **options):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(create_documents_df(spark, texts), width, **options)
    )
    encoded_texts = [(text or "").encode() for text in texts]
    for doc_id, (text, spans) in enumerate(
        zip(encoded_texts, find_repeated_spans(encoded_texts, width))
    ):
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            len(text),
            spans,
            remove_spans(text, spans),
        )


@settings(deadline=None, database=None)
@given(BYTE_TEXTS, st.integers(1, 20), st.integers(1, 12))
def test_each_window_belongs_to_one_chunk_and_equal_windows_share_an_anchor(
    texts, width, anchor_bytes
):
    data, offsets = flatten_texts(texts)
    chunks = build_anchored_chunks(data, offsets, width, min(anchor_bytes, width))
    windows = [
        (pos, anchor)
        for _, start, size, anchor, _ in zip(*chunks)
        for pos in range(start, start + size)
    ]
    assert [pos for pos, _ in windows] == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - width + 1)
    ]
    anchor_by_window = {}
    assert all(
        anchor_by_window.setdefault(bytes(data[pos : pos + width]), anchor) == anchor
        for pos, anchor in windows
    )


def test_mean_windows_per_chunk_is_about_half_the_candidate_anchor_positions():
    chunks = build_anchored_chunks(
        *flatten_texts([Random(0).randbytes(200_000)]), width=200, anchor_bytes=25
    )
    assert chunks.windows.mean() == pytest.approx(88, rel=0.1)


@settings(deadline=None, database=None)
@given(BYTE_TEXTS, st.integers(1, 12))
def test_scanned_suffix_array_has_sorted_distinct_windows_after_serialization(
    texts, width
):
    texts = [text.ljust(width, b"a") for text in texts]
    keys = np.arange(len(texts))
    suffix_array, repeated_spans = SuffixArray.unsorted(
        width, *flatten_texts(texts), keys, 0 * keys, keys
    ).scanned(merging=False)
    deserialized = SuffixArray.from_bytes(bytes(suffix_array.subset()))
    distinct_windows = {
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    }
    assert [
        bytes(deserialized.text[pos : pos + width]) for pos in deserialized.suffixes
    ] == sorted(distinct_windows)
    assert spans_to_positions(repeated_spans.tolist()) == find_repeated_positions(
        texts, width
    )


def test_duplicate_spans_require_min_length_and_respect_document_boundaries(spark):
    rng = Random(1)
    exact_text, short_text, split_text, repeated_text = (
        rng.randbytes(size).hex() for size in (100, 100, 150, 120)
    )
    texts = [
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        f"{repeated_text}-{repeated_text}",
        "é" * 100,
        "ü" * 101,
        None,
        "",
        f"é{exact_text}é",
        f"ĩ{exact_text}è",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("batches", [1, 4])
def test_skewed_shards_match_brute_force_for_any_batch_count(
    unbroadcast_spark, batches
):
    rng = Random(2)
    boilerplate = make_random_text(rng, 8)
    original = make_random_text(rng, 60)
    texts = [
        f"{make_random_text(rng, 9)} {boilerplate} {make_random_text(rng, 9)}"
        for _ in range(150)
    ]
    texts += [original] * 150 + [
        replace_random_words(rng, original, 0.1) for _ in range(50)
    ]
    assert_matches_brute_force(
        unbroadcast_spark, texts, 40, batches=batches, shard_windows=256
    )


def test_processes_long_and_periodic_texts_without_truncation(spark):
    long_text = make_random_text(Random(3), 150_000)
    assert_matches_brute_force(
        spark, [long_text, long_text[-300:], "ab" * 300_000 + "end"], 200, batches=2
    )


def test_levels_merge_geometrically_and_reopened_index_finds_cross_batch_duplicates(
    spark, tmp_path
):
    rng = Random(4)
    shared_substrings = [rng.randbytes(40) for _ in range(12)]
    texts = [
        rng.randbytes(30) + rng.choice(shared_substrings) + rng.randbytes(30)
        for _ in range(20)
    ]
    duplicate_positions, level_history = set(), []
    for batch_start in range(0, 20, 4):
        index = SuffixIndex(
            spark, str(tmp_path / "index"), min_bytes=25, shard_windows=300
        )
        batch = [(key, 0, texts[key]) for key in range(batch_start, batch_start + 4)]
        duplicate_positions |= spans_to_positions(
            index.add(
                spark.createDataFrame(batch, "key long, offset long, text binary")
            ).collect()
        )
        assert duplicate_positions == find_repeated_positions(
            texts[: batch_start + 4], 25
        )
        level_history.append(index.level_sizes)
    assert level_history == [[400], [800], [800, 400], [1600], [1600, 400]]


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    duplicate_text = "0123456789abcdef"
    unique_text = "ghijklmnopqrstuv"
    documents_df = spark.createDataFrame(
        [(1, duplicate_text), (1, duplicate_text), (None, unique_text), (None, None)],
        DOCUMENT_SCHEMA,
    )
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents_df), 10, batches=1
    ).select("doc_id", "kept")
    assert to_multiset(result_df) == to_multiset(
        [(1, b""), (1, b""), (None, unique_text.encode()), (None, b"")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(
        create_documents_df(spark, []), batches=2
    ).isEmpty()


def test_query_matches_brute_force(spark, sample_archive):
    doc_ids, texts = zip(
        *read_documents(spark, sample_archive).select("doc_id", "text").collect()
    )
    texts = [text.encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(remove_spans(text, spans)).hexdigest(),
        )
        for doc_id, text, spans in zip(doc_ids, texts, find_repeated_spans(texts, 200))
    ]
    assert to_multiset(repeated_passages(spark, sample_archive)) == to_multiset(
        expected
    )
