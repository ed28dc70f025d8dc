import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.corpus import Corpus, read_documents, texts
from playlake.llm.words import Words, frequent_words
from tests.llm.brute_force import ascii_lower, plain_words

FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "É",
    "語",
    "7",
    " ",
    "\n",
    "\x0b",
    "\x00",
    ",",
    "’",
    "«",
    "\xa0",
    "。",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def group_words_by_text(words: Words) -> list[list[str]]:
    strings = words.strings().to_pylist()
    return [strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizers_match_python_reference(batch):
    sliced = pa.array(["skipped", *batch])[1:]
    assert group_words_by_text(Words.alphanumeric(sliced)) == list(
        map(plain_words, batch)
    )
    assert group_words_by_text(Words.between_spaces(sliced)) == [
        re.findall(r"[^ \t-\r]+", ascii_lower(text)) for text in batch
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(batch):
    words = Words.between_spaces(pa.array(batch))
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_frequent_words_are_counted_over_all_texts(spark, sample_archive):
    documents = texts(read_documents(spark, sample_archive))
    counts = Counter(
        word for row in documents.collect() for word in plain_words(row.text)
    )
    expected = sorted(
        (-count, word)
        for word, count in counts.items()
        if len(word) <= 6 and word.isalpha()
    )[:2_000]
    assert [
        (-count, word) for word, count in frequent_words(documents, 2_000, 6).items()
    ] == expected


def test_corpus_reads_first_duplicate_column_and_preserves_all_columns(spark):
    documents = spark.createDataFrame(
        [("first", 1, "second")], ["text", "doc_id", "text"]
    )
    corpus = Corpus.of(documents)
    filtered_df = corpus.without(corpus.ids.limit(0))
    assert (corpus.texts.collect(), filtered_df.columns) == (
        [(1, "first")],
        documents.columns,
    )
    assert filtered_df.collect() == documents.collect()
