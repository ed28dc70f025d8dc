import base64
import os
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from playlake.llm.corpus import read_documents
from playlake.llm.queries import token_round_trip
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    create_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "7",
    "²",
    "!",
    "_",
    "é",
    "語",
    "。",
    "🎵",
]


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_cutter():
    return Tokenizer(chunk_chars=1)


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    library, eager_cutter, text
):
    assert eager_cutter.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("unit", [" ", "a", "語", "!"])
def test_long_text_without_boundaries_round_trips(unit):
    text = unit * 1_100_000 + "x"
    tokenizer = Tokenizer()
    assert tokenizer.decode(tokenizer.encode(text).tolist()) == text.encode()


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "Ж🎵\x00"),
        (3, "Ж🎵\x00"),
        (4, "It's  long.\n\n" * 50_000),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    tokenizer = Tokenizer()
    actual = decode_documents(
        encode_documents(documents, tokenizer), tokenizer
    ).collect()
    expected = [
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == to_multiset(expected)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, library):
    partial_char_ids = library.encode_ordinary("🎵")[:1]
    id_lists = [partial_char_ids, None, [], [10**6], [-1], [1, None]]
    actual = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<int>"),
        Tokenizer(),
    )
    expected = [library.decode_bytes(partial_char_ids), b"", b"", None, None, None]
    assert to_multiset(actual.drop("ids")) == to_multiset(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(
        encode_documents(create_documents_df(spark, []), Tokenizer()), Tokenizer()
    ).isEmpty()


def test_query_matches_tiktoken_on_unchunked_texts(spark, sample_archive, library):
    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )

    expected = [
        make_expected_row(row.doc_id, row.text)
        for row in read_documents(spark, sample_archive).collect()
    ]
    assert to_multiset(token_round_trip(spark, sample_archive)) == to_multiset(expected)
