from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.alignment import align_locally
from playlake.llm.corpus import read_documents, read_table
from playlake.llm.decontamination import drop_contaminated, find_leaks
from playlake.llm.queries import benchmark_leaks
from tests.llm.brute_force import smith_waterman_score, plain_words
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    replace_random_words,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=15)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_local_alignment_matches_smith_waterman(pairs):
    items, passages = (
        [np.array(sequence) for sequence in side] for side in zip(*pairs)
    )
    for (item, passage), score, start, end in zip(
        pairs, *align_locally(items, passages)
    ):
        assert (
            score
            == smith_waterman_score(item, passage)
            == smith_waterman_score(item, passage[start:end])
        )


def test_edited_item_scores_match_all_pairs_alignment(unbroadcast_spark):
    rng = Random(1)
    items = [make_random_text(rng, rng.randint(20, 60)) for _ in range(6)]

    def perturb_text(text):
        words = replace_random_words(rng, text, rng.choice([0, 0.1, 0.2, 0.8])).split()
        del words[rng.randrange(len(words))]
        words.insert(rng.randrange(len(words)), "moreover,")
        return " ".join(words).capitalize()

    texts = [
        f"{make_random_text(rng, rng.randint(0, 300))}. {perturb_text(item)}! {make_random_text(rng, 30)}"
        for item in items * 8
    ]
    reference_scores = {
        (doc_id, item_id): smith_waterman_score(item.split(), plain_words(text))
        / (2 * len(item.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    benchmark_df = unbroadcast_spark.createDataFrame(
        list(enumerate(items)), ITEM_SCHEMA
    )
    rows = find_leaks(
        create_documents_df(unbroadcast_spark, texts), benchmark_df
    ).collect()
    actual_scores = {
        (row.doc_id, leak.item_id): leak.score for row in rows for leak in row.leaks
    }
    assert actual_scores == pytest.approx(
        {pair: score for pair, score in reference_scores.items() if score >= 0.5}
    )
    assert 20 < len(actual_scores) < len(texts)


def test_detects_widely_leaked_item_and_ignores_prefix_only_matches(spark):
    rng = Random(2)
    prefix = "which of the following is true"
    item = f"{prefix} {make_random_text(rng, 20)}"
    texts = [
        f"{make_random_text(rng, 5)} {item if doc_id % 3 == 0 else prefix} {make_random_text(rng, 5)}"
        for doc_id in range(3_000)
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, texts),
        spark.createDataFrame([(1, item)], ITEM_SCHEMA),
    )
    assert set(collect_by_id(clean_df)) == {
        doc_id for doc_id in range(3_000) if doc_id % 3
    }


def test_handles_long_inputs_ties_and_edge_case_items(spark):
    rng = Random(3)
    short_item, other_item, long_item, null_id_item = (
        make_random_text(rng, size) for size in (20, 20, 500, 20)
    )
    items = [
        (5, short_item),
        (4, short_item.upper()),
        (4, short_item),
        (3, other_item),
        (6, long_item),
    ]
    items += [(None, null_id_item), (7, None), (8, "ka lo")]
    excerpt = " ".join(long_item.split()[200:300])
    texts = [
        f"{make_random_text(rng, 200_000)} “{short_item}”",
        f"{short_item} {other_item} {short_item}",
        excerpt,
        null_id_item,
        "ka lo",
        "",
        None,
    ]
    rows_by_id = collect_by_id(
        find_leaks(
            create_documents_df(spark, texts),
            with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA)),
        )
    )
    assert [rows_by_id[doc_id].leaks for doc_id in range(len(texts))] == [
        [(1.0, 4, 200_000, 200_019)],
        [(1.0, 3, 20, 39), (1.0, 4, 0, 19)],
        [(1.0, 6, 24, 87)],
        [(1.0, None, 0, 19)],
        *[[]] * 3,
    ]


def test_filters_rows_with_null_or_duplicate_ids_independently(spark):
    item = make_random_text(Random(4), 20)
    rows = [(1, item), (None, item), (1, "clean"), (1, "clean"), (None, None)]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    clean_df = drop_contaminated(
        documents_df, spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    )
    assert (clean_df.columns, to_multiset(clean_df.select("doc_id", "text"))) == (
        documents_df.columns,
        to_multiset(rows[2:]),
    )


def test_handles_empty_inputs(spark):
    assert find_leaks(
        create_documents_df(spark, ["a b c d"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).collect() == [(0, [])]
    assert find_leaks(
        create_documents_df(spark, []),
        spark.createDataFrame([(1, "a b c d")], ITEM_SCHEMA),
    ).isEmpty()


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_archive):
    items = [
        " ".join(plain_words(row.text))
        for row in read_table(spark, sample_archive, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(plain_words(row.text))
        for row in read_documents(spark, sample_archive).collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert to_multiset(
        benchmark_leaks(spark, sample_archive).select("doc_id", "contaminated")
    ) == to_multiset(expected)
