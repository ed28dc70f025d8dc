from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import bucket_search
from playlake.llm.corpus import read_documents
from playlake.llm.minhash import MinHash
from playlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from playlake.llm.queries import near_copy_groups
from tests.llm.brute_force import compute_near_duplicate_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    replace_random_words,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts):
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, texts))
    ) == to_multiset(compute_near_duplicate_rows(list(enumerate(texts))))


def first_words(text, count):
    return " ".join(text.split()[:count])


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shingles", [4, 100])
def test_corrected_jaccard_estimate_is_unbiased_and_accepts_pairs_at_threshold(
    spark, bits, shingles
):
    rng, minhash = Random(1), MinHash(bits=bits)
    full_texts = [make_random_text(rng, shingles + 4) for _ in range(300)]
    prefixes = [first_words(text, shingles * 3 // 4 + 4) for text in full_texts]
    sketches = [minhash.sketch(pa.array(texts)) for texts in (full_texts, prefixes)]
    full_signatures, prefix_signatures = (
        np.array(sketch["signature"].to_pylist()) for sketch in sketches
    )
    estimates = minhash.estimate_all(full_signatures, prefix_signatures)
    assert full_signatures.shape == (300, 256 * bits // 64)
    assert estimates.diagonal().mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.diagonal(1).mean() == pytest.approx(0, abs=0.015)
    assert (
        estimates.diagonal().min()
        >= minhash.least_estimate()
        > estimates.diagonal(1).max()
    )
    assert (
        np.equal(*(sketch["bands"].to_pylist() for sketch in sketches))
        .any(axis=1)
        .all()
    )

    pair_df = spark.createDataFrame(
        [(full_signatures[0].tolist(), prefix_signatures[0].tolist())],
        "a array<long>, b array<long>",
    )
    assert pair_df.select(minhash.estimate("a", "b")).first()[0] == pytest.approx(
        estimates[0, 0]
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rng = Random(2)
    at_threshold, below_threshold, chain_text = (
        make_random_text(rng, 104) for _ in range(3)
    )
    texts = [
        at_threshold,
        first_words(at_threshold, 79),
        below_threshold,
        first_words(below_threshold, 78),
    ]
    texts += [first_words(chain_text, count) for count in (53, 104, 66, 84)]
    texts += [None, "", " \n", "", "One two", "one\tTWO ", "one two three", "É", "é"]
    texts += ["a b c d e " * 9, "a b c d e " * 2]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("plain_rows", [0, 1_000], ids=["thinned out", "as it is"])
def test_tiled_search_finds_all_matches_in_skewed_bucket(
    unbroadcast_spark, monkeypatch, plain_rows
):
    monkeypatch.setattr(bucket_search, "_TILE_WEIGHT", 20_000)
    monkeypatch.setattr(bucket_search, "_MAX_PLAIN_ROWS", plain_rows)
    rng = Random(3)
    original = make_random_text(rng, 80)
    variants = [
        replace_random_words(rng, original, rng.uniform(0.02, 0.09)) for _ in range(400)
    ]
    texts = (
        variants
        + [replace_random_words(rng, text, 0.02) for text in variants[::2]]
        + [variants[7]] * 300
    )
    assert_matches_brute_force(unbroadcast_spark, texts)


def test_prunes_boilerplate_only_candidates_before_tiling_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_search, "_TILE_WEIGHT", 20_000)
    row_counts = []
    original_tiled = bucket_search._tiled
    monkeypatch.setattr(
        bucket_search,
        "_tiled",
        lambda df: row_counts.append(df.count()) or original_tiled(df),
    )
    rng = Random(5)
    boilerplate = make_random_text(rng, 100)
    # The first texts become the hubs of all large buckets but have no near-duplicates themselves.
    texts = [
        f"{boilerplate} {make_random_text(rng, num_words)}"
        for num_words in [40] * 800 + [30] * 20
    ] + [boilerplate]
    assert_matches_brute_force(spark, texts)
    assert row_counts[0] <= 21 * 51


def test_compares_long_texts_without_truncation(spark):
    rng = Random(4)
    prefix, suffix_a, suffix_b = (make_random_text(rng, 60_000) for _ in range(3))
    assert_matches_brute_force(
        spark,
        [
            f"{prefix} {suffix_a}",
            f"{prefix} {suffix_b}",
            replace_random_words(rng, f"{prefix} {suffix_a}", 0.01),
        ],
    )


def test_keeps_one_row_per_group_preserves_columns_and_ranks_null_ids_last(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (None, "d"),
        (8, None),
        (8, None),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows[2:]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_matches_brute_force(spark, texts)


def test_query_matches_brute_force(spark, sample_archive):
    documents = read_documents(spark, sample_archive).select("doc_id", "text").collect()
    assert to_multiset(near_copy_groups(spark, sample_archive)) == to_multiset(
        compute_near_duplicate_rows(documents)
    )
