"""Tests for secret scanning. All passwords, keys and tokens are fake."""

import re
import tracemalloc
from functools import cache
from hashlib import sha256
from itertools import chain
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import guess_cost
from playlake.llm.corpus import read_documents
from playlake.llm.guess_cost import find_min_cost_segments
from playlake.llm.queries import secret_spans
from playlake.llm.secret_scan import find_secrets
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

RANKS = {"password": 1, "dragon": 20, "drag": 900, "on": 5}
PATTERN_EDGE_CASES = [
    "é🎵 API_KEY' :  'abcdefghijkl' apikey=abcdefghijk",
    "token=0123456789abcdef 0123456789abcde secret=AKIAMADEUP00000000 AKIAMADEUP0000000",
    "token=secret= abcdefghijklmnop passwd=token=abcdefgh toKen=abcdefghijkl token\t=abcdefghijkl",
]


def shapes(text: str) -> list[tuple[int, str, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    matches = chain(
        (
            ("assign", match)
            for match in re.finditer(assignment_pattern, ascii_lower(text))
            if len(match[2]) >= 12
        ),
        (
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ),
        (
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ),
    )
    return sorted((match.start(), kind, match.end()) for kind, match in matches)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("", []),
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        ("dragondragondragon", [("word", "dragon"), ("repeat", "dragondragon")]),
        ("zxcvbnm24.12.1999", [("walk", "zxcvbnm"), ("date", "24.12.1999")]),
        ("k7#Qx9dragon", [("brute", "k7#Qx9"), ("word", "dragon")]),
    ],
)
def test_segments_value_by_pattern(value, expected):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in find_min_cost_segments(value, RANKS)
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["drag", "0n", "19", "99", "12", "qwe", "r", "a", "İ", "!"]),
        max_size=7,
    ).map("".join)
)
def test_segmentation_has_minimum_cost(value):
    matches_per_pattern = (
        guess_cost._match_dictionary_words(value, RANKS),
        *(
            matcher(value)
            for matcher in (guess_cost._match_dates, guess_cost._match_repeats)
        ),
    )
    candidates = [
        segment
        for matches in chain(
            *matches_per_pattern, guess_cost._match_keyboard_walks(value)
        )
        for segment in matches
    ]

    @cache
    def enumerate_costs(start: int) -> set[float]:
        if start == len(value):
            return {0.0}
        steps = [
            (segment.end, segment.bits)
            for segment in candidates
            if segment.start == start
        ]
        steps.append((start + 1, guess_cost._character_bits(value[start])))
        return {
            round(bits + suffix_bits, 9)
            for end, bits in steps
            for suffix_bits in enumerate_costs(end)
        }

    segments = find_min_cost_segments(value, RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert sum(segment.bits for segment in segments) == pytest.approx(
        min(enumerate_costs(0))
    )


def test_contextual_detection_flags_only_hard_to_guess_values(spark):
    strong_value = "k7#Qx9!vB2z"
    contexts = [
        "pwd: {}",
        "The password is {}.",
        "login --password {}",
        "db://sam:{}@host/x",
        "passphrase = '{}'",
    ]
    weak_values = [
        "P@ssw0rd1987",
        "qwertyuiop12",
        "xkxkxkxkxkxkxkxk",
        "${DB_PASSWORD}",
        "<your key>",
        "unremarkable",
    ]
    texts = (
        [context.format(strong_value) for context in contexts]
        + [f'pwd: "{value}"' for value in weak_values]
        + [strong_value]
    )
    rows_by_id = collect_by_id(
        find_secrets(create_documents_df(spark, texts), dictionary=["Unremarkable"])
    )
    actual = [
        [
            (secret.kind, text[secret.start : secret.end])
            for secret in rows_by_id[doc_id].secrets
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert actual == [[("unguessable", strong_value)]] * len(contexts) + [[]] * (
        len(weak_values) + 1
    )


def test_reports_regex_match_once_regardless_of_strength(spark):
    rows_by_id = collect_by_id(
        find_secrets(
            create_documents_df(
                spark, ["password=monkeymonkeymonkey", "password=k7Qx9vB2zT4mW"]
            )
        )
    )
    (weak_secret,), (strong_secret,) = rows_by_id[0].secrets, rows_by_id[1].secrets
    assert (
        weak_secret.kind,
        weak_secret.start,
        weak_secret.value_start,
        weak_secret.patterns,
    ) == ("assign", 0, 9, ["word", "repeat"])
    assert weak_secret.guess_bits < 20 and strong_secret.guess_bits > 50


def test_handles_null_empty_duplicate_and_long_documents(spark):
    access_key = "AKIAMADEUP00000000"
    rows = [
        (1, None),
        (2, ""),
        (None, access_key),
        (3, access_key),
        (3, access_key),
        (4, "x " * 500_000 + "token=" + "xy" * 20_000),
    ]
    result_rows = find_secrets(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ).collect()
    end_offsets = [
        (doc_id, *(secret.end for secret in secrets)) for doc_id, secrets in result_rows
    ]
    assert to_multiset(end_offsets) == to_multiset(
        [(1,), (2,), (None, 18), (3, 18), (3, 18), (4, 1_040_006)]
    )
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_regexes(spark, sample_archive, tmp_path):
    texts = [
        row.text for row in read_documents(spark, sample_archive).collect()
    ] + PATTERN_EDGE_CASES
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(shapes, texts)):
        formatted_spans = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        counts = [
            sum(span[1] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_fully_segments_long_blob_with_low_peak_memory():
    blob = Random(1).randbytes(10_000).hex()
    tracemalloc.start()
    try:
        segments = find_min_cost_segments(blob, RANKS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert "".join(blob[segment.start : segment.end] for segment in segments) == blob
    assert peak_bytes < 60 * len(blob)
