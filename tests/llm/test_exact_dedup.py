from random import Random

import pytest
from pyspark.sql import functions as F

from playlake.llm import exact_dedup
from playlake.llm.cuckoo import CuckooFilter
from playlake.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from playlake.llm.index_folder import IndexStore
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def open_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MIN_SHARDS", 2)
    return lambda **options: DigestIndex(spark, str(tmp_path / "index"), **options)


def insert(spark, index, texts_by_key: dict) -> dict:
    result_df = index.insert(
        spark.createDataFrame(list(texts_by_key.items()), "key long, text string")
    )
    return {row.key: (row.keep_key, row.group_size) for row in result_df.collect()}


def filters(index) -> list[CuckooFilter]:
    return [CuckooFilter(row.filter) for row in index.filters().collect()]


def test_cuckoo_filter_has_no_false_negatives_few_false_positives_and_supports_removal():
    rng = Random(1)
    present, absent = ([rng.randbytes(32) for _ in range(14_000)] for _ in range(2))
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(present)))
    assert len(bytes(cuckoo)) < 3 * len(present)
    assert all(digest in cuckoo for digest in present)
    assert sum(digest in cuckoo for digest in absent) < 10
    assert all(map(cuckoo.remove, present[::2]))
    assert all(digest in cuckoo for digest in present[1::2])
    assert sum(digest in cuckoo for digest in present[::2]) < 5


def test_full_cuckoo_filter_reports_overflow():
    cuckoo, rng = CuckooFilter(), Random(2)
    assert [cuckoo.add(rng.randbytes(32)) for _ in range(5)] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_resizes_overflowing_filters_from_stored_digests(spark, open_index):
    insert(spark, open_index(), {900: "first", 901: "second"})
    initial_size = sum(len(bytes(cuckoo)) for cuckoo in filters(open_index()))
    insert(spark, open_index(), {key: f"text {key}" for key in range(10, 500)})
    resized_filters = filters(open_index())
    assert sum(len(bytes(cuckoo)) for cuckoo in resized_filters) > 20 * initial_size
    assert all(
        any(row.digest in cuckoo for cuckoo in resized_filters)
        for row in open_index().live().collect()
    )
    result = insert(spark, open_index(), {1: "first", 2: "text\n\n77", 3: "third"})
    assert result == {1: (900, 2), 2: (77, 2), 3: (3, 1)}


def test_retains_digest_until_last_document_is_deleted(spark, open_index):
    index = open_index()
    insert(spark, index, {1: "twice", 2: "twice", 3: "once"})
    digests = {row.content: row.digest for row in index.live().collect()}
    index.delete(spark.createDataFrame([(1,), (3,), (3,), (99,), (None,)], "key long"))
    assert [
        text
        for text in digests
        if any(digests[text] in cuckoo for cuckoo in filters(index))
    ] == ["twice"]
    assert insert(spark, open_index(), {3: "once", 4: "twice"}) == {
        3: (3, 1),
        4: (2, 2),
    }


def test_compaction_purges_deleted_texts_and_preserves_insertion_order(
    spark, open_index, tmp_path
):
    index = open_index()
    insert(spark, index, {7: "early", 8: "deleted"})
    insert(spark, index, {5: "early", 6: "late"})
    index.delete(spark.createDataFrame([(8,)], "key long"))
    assert index.compact() == []
    stored_df = spark.read.parquet(f"{tmp_path}/index/contents_*").select(
        "key", "content"
    )
    assert to_multiset(stored_df) == to_multiset(
        [(7, "early"), (5, "early"), (6, "late")]
    )
    assert insert(spark, open_index(), {1: "early", 2: "late", 8: "deleted"}) == {
        1: (7, 3),
        2: (6, 2),
        8: (8, 1),
    }


def test_compaction_returns_tables_from_previous_runs_without_deleting_them(
    spark, open_index, tmp_path
):
    assert open_index().compact() == []
    insert(spark, open_index(), {1: "kept"})
    previous_paths = sorted((tmp_path / "index").glob("contents_*"))
    assert open_index().compact() == list(map(str, previous_paths))
    assert all(path.exists() for path in previous_paths)
    assert to_multiset(open_index().live().select("key", "content")) == to_multiset(
        [(1, "kept")]
    )


def test_resolves_hash_collisions_by_comparing_content(spark, open_index):
    index = open_index(digest=lambda content: sha256(F.left(content, F.lit(1))))
    assert insert(spark, index, {1: "ab", 2: "ac", 3: "ab"}) == {
        1: (1, 2),
        2: (2, 1),
        3: (1, 2),
    }
    assert insert(spark, index, {4: "ac", 5: "ad"}) == {4: (2, 2), 5: (5, 1)}


def test_failed_insert_leaves_index_unchanged(spark, open_index, monkeypatch):
    insert(spark, open_index(), {1: "kept"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IndexStore, "commit", lambda *_: 1 / 0)
        insert(spark, open_index(), {2: "lost"})
    assert insert(spark, open_index(), {2: "lost", 3: "kept"}) == {2: (2, 1), 3: (1, 2)}


def test_normalization_only_collapses_ascii_whitespace(spark):
    long_prefix = "word " * 400_000
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\nb",
        "A b",
        "a\xa0b",
        " a b",
        None,
        "",
        " ",
        "\n\n",
    ]
    texts += [f"{long_prefix}x", f"{long_prefix}y"]
    rows_by_id = collect_by_id(find_exact_duplicates(create_documents_df(spark, texts)))
    assert [rows_by_id[doc_id].keep_id for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
        10,
        11,
    ]


def test_counts_all_duplicates_in_skewed_group(unbroadcast_spark):
    texts = [
        "flood" if doc_id % 3 == 1 else f"text {doc_id}" for doc_id in range(3_000)
    ]
    result_df = find_exact_duplicates(
        create_documents_df(unbroadcast_spark, texts)
    ).drop("digest")
    assert to_multiset(result_df) == to_multiset(
        (n, 1, 1_000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(3_000)
    )


def test_keeps_one_row_per_group_preserves_columns_and_ranks_null_ids_last(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c")]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    expected = [
        (None, 7, 3, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 1, True),
        (None, None, 1, True),
    ]
    assert to_multiset(
        find_exact_duplicates(documents_df).drop("digest")
    ) == to_multiset(expected)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert (
        deduplicated_df.columns,
        to_multiset(deduplicated_df.select("doc_id", "text")),
    ) == (documents_df.columns, to_multiset(rows[2:]))


def test_supports_string_ids(spark):
    documents_df = spark.createDataFrame(
        [("b", "x"), ("a", "x")], "doc_id string, text string"
    )
    assert to_multiset(
        find_exact_duplicates(documents_df).select("doc_id", "keep_id")
    ) == to_multiset([("a", "a"), ("b", "a")])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
