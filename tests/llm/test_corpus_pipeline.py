"""Tests for the corpus pipeline. All documents, including the toxic one, are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from playlake.llm.corpus import read_documents
from playlake.sources.scratch import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    make_random_text,
    with_conflicting_columns,
)

ORIGINAL, OTHER, ITEM, LONG = (
    make_random_text(Random(size), size) for size in (100, 101, 30, 150_000)
)
CLEAN_DOCUMENTS = [(1, ORIGINAL), (2, None), (None, OTHER), (3, LONG), (4, " ")]
DROPPED_BY_STAGE = {
    "toxicity": [(0, f"{ORIGINAL}. You are an idiot")],
    "exact_dedup": [(1, ORIGINAL), (5, ORIGINAL.replace(" ", "\n")), (6, "")],
    "near_dedup": [(7, f"{ORIGINAL} and more")],
    "decontamination": [(8, f"Before. {ITEM.upper()}. After")],
}
DOCUMENTS = CLEAN_DOCUMENTS + [
    row for rows in DROPPED_BY_STAGE.values() for row in rows
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(DOCUMENTS, DOCUMENT_SCHEMA).write.parquet(
        f"{root}/documents.parquet"
    )
    spark.createDataFrame([(0, 1), (7, 0)], "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet"
    )
    return str(root)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, folder):
    conflicting_docs = with_conflicting_columns(read_documents(spark, folder))
    # Column names that differ only in case cannot be written to Parquet.
    docs = conflicting_docs.toDF(*conflicting_docs.columns[:-1], "n_tokens")
    expected_columns = docs.columns
    expected_rows = to_multiset(DOCUMENTS)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder))
        expected_rows = expected_rows - to_multiset(DROPPED_BY_STAGE[name])
        assert (docs.columns, to_multiset(docs.select("doc_id", "text"))) == (
            expected_columns,
            expected_rows,
        )
    tokens = STAGES[-1][1](spark, docs, folder).select("doc_id", "decoded_sha256")
    assert to_multiset(tokens) == to_multiset(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in CLEAN_DOCUMENTS
    )


def test_pipeline_encodes_only_clean_documents(spark, folder):
    rows = run(spark, folder).collect()
    assert to_multiset((row.doc_id, bool(row.ids)) for row in rows) == to_multiset(
        (doc_id, bool(text)) for doc_id, text in CLEAN_DOCUMENTS
    )


@pytest.mark.parametrize("apply", dict(STAGES).values(), ids=list(dict(STAGES)))
def test_empty_input_returns_no_rows(spark, folder, apply):
    assert apply(spark, read_documents(spark, folder).limit(0), folder).isEmpty()
