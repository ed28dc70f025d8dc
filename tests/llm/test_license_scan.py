from random import Random

import pytest

from playlake.llm.license_scan import scan_licenses
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

WRAPPED_LGPL = """Some prose.
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation.
"""


@pytest.mark.parametrize("percent", [30, 70, 100])
def test_candidate_filters_keep_all_matching_block_template_pairs(
    unbroadcast_spark, percent
):
    rng = Random(percent)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_tokens(max_tokens: int) -> list[str]:
        return rng.choices(
            vocabulary, weights=range(1, 31), k=rng.randint(1, max_tokens)
        )

    templates = [sample_tokens(12) for _ in range(25)]
    documents = [
        [sample_tokens(40) for _ in range(rng.randint(1, 4))] for _ in range(80)
    ]
    expected = [
        (doc_id, block_id, template_id, overlap)
        for doc_id, blocks in enumerate(documents)
        for block_id, tokens in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if 100 * (overlap := len(set(template) & set(tokens)))
        >= percent * len(set(template))
    ]
    documents_df = create_documents_df(
        unbroadcast_spark, [".\n".join(map(" ".join, blocks)) for blocks in documents]
    )
    rows = scan_licenses(
        documents_df,
        [("any", " ".join(template)) for template in templates],
        {},
        percent / 100,
    ).collect()
    actual = [
        (row.doc_id, notice.block, notice.template, notice.overlap)
        for row in rows
        for notice in row.notices
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert len(expected) > 100


def test_combines_labels_from_notices_and_phrases(spark):
    expected = {
        WRAPPED_LGPL: (["lgpl"], 1.0),
        WRAPPED_LGPL.replace("modify", "change"): (["lgpl"], 22 / 23),
        "Licensed under CC BY-NC 4.0. All rights reserved.": (
            ["all-rights-reserved", "cc-by", "cc-by-nc"],
            1.0,
        ),
        "They discussed an Apache license.": (["apache"], 0.0),
        "All is well.\nRights matter.\n\nSeats are reserved.": ([], 0.0),
    }
    rows_by_id = collect_by_id(scan_licenses(create_documents_df(spark, expected)))
    assert [
        (rows_by_id[doc_id].labels, rows_by_id[doc_id].score)
        for doc_id in range(len(expected))
    ] == list(expected.values())


def test_handles_null_empty_duplicate_and_long_documents(spark):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (None, notice), (3, notice), (3, notice), (3, "x")]
    rows.append((4, "the mit.\n" * 100_000 + notice))
    result_rows = scan_licenses(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ).collect()
    summaries = [
        (row.doc_id, row.n_words, len(row.notices), *row.mentions)
        for row in result_rows
    ]
    expected_licensed = [(doc_id, 5, 1, (3, "mit")) for doc_id in (None, 3, 3)]
    assert to_multiset(summaries) == to_multiset(
        [
            (1, 0, 0),
            (2, 0, 0),
            *expected_licensed,
            (3, 1, 0),
            (4, 200_005, 1, (200_003, "mit")),
        ]
    )


def test_handles_empty_input_and_blank_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert (
        scan_licenses(
            create_documents_df(spark, ["text"]), [("blank", "...")], {"": "none"}
        )
        .first()
        .labels
        == []
    )


def test_physical_plan_has_no_python_operators(spark, sample_archive, capsys):
    scan_licenses(spark.read.parquet(f"{sample_archive}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
