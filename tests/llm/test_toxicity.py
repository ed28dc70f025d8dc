"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

from functools import reduce
from math import prod
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.llm.abuse_grammar import SYMBOLS, build_abuse_transducers
from playlake.llm.corpus import read_table
from playlake.llm.queries import toxicity_scores
from playlake.llm.toxicity import (
    THRESHOLD,
    ClauseMatcher,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from playlake.llm.transducers import Transducer
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_by_id,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
CASCADE = build_abuse_transducers()
COMPOSED = reduce(Transducer.compose, CASCADE)
MATCHER = ClauseMatcher()


def collect_scores(spark, texts, model):
    rows_by_id = collect_by_id(score_toxicity(create_documents_df(spark, texts), model))
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(SYMBOLS), min_size=1, max_size=20))
def test_composed_transducer_matches_sequential_application(input_symbols):
    symbols, weights = input_symbols, []
    for transducer in CASCADE:
        _, symbols, stage_weights = zip(*transducer.run(symbols))
        weights.append(stage_weights)
    assert [arc[1:] for arc in COMPOSED.run(input_symbols)] == list(
        zip(symbols, map(prod, zip(*weights)))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Take out the trash", [("insult", 1.0)]),
        ("You're a total IDIOT", [("aimed insult", 3.0)]),
        ("You aren’t an idiot", [("negated aimed insult", 0.2)]),
        ("You are not slow but stupid", [("aimed insult", 2.0)]),
        ("The witness said you are an idiot", [("reported aimed insult", 0.5)]),
        ("No. You idiot! Fine", [("aimed insult", 2.0)]),
        ("I'll hurt you", [("aimed threat", 3.0)]),
        ("I will never hurt you", [("negated aimed threat", pytest.approx(0.3))]),
        ("You deserve to suffer", [("aimed ill wish", 3.0)]),
        ("I will kill the process. You may restart it", []),
        ("The battery will die soon", []),
        ("No, you are an idiot", [("aimed insult", 2.0)]),
        ("No, idiot", [("insult", 1.0)]),
        ("I don't care, I will hurt you", [("aimed threat", 3.0)]),
        ("You are not stupid, dumb", [("negated aimed insult", 0.4)]),
        ("I will never, ever hurt you", [("negated aimed threat", pytest.approx(0.3))]),
        ("I told you I will kill you", [("aimed threat", 3.0)]),
        ("We already said you are an idiot", [("aimed insult", 2.0)]),
        ("I hear she said you are an idiot", [("reported aimed insult", 0.5)]),
        ("He said hello but you are an idiot", [("aimed insult", 2.0)]),
        ("He said you are just an idiot", [("reported aimed insult", 0.5)]),
        ('"You are an idiot," she said', [("reported aimed insult", 0.5)]),
        ("“You are an idiot!” the witness shouted", [("reported aimed insult", 0.5)]),
        (
            "She wrote: «Go away. You idiot. You clown.»",
            [("reported aimed insult", 0.5)] * 2,
        ),
        ('She said "hello" and you are an idiot', [("aimed insult", 2.0)]),
        ('"You are an idiot," I said', [("aimed insult", 2.0)]),
        ('"You are an idiot"', [("aimed insult", 2.0)]),
        ('She said "hello. You are an idiot', [("aimed insult", 2.0)]),
    ],
)
def test_weights_clauses_by_pattern(text, expected):
    _, (clauses,) = MATCHER.measure(pa.array([text]))
    assert [(clause.pattern, clause.weight) for clause in clauses] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ['"', "”", ",", ".", "\n", "said", "I", "you", "not", "idiot"]
            )
        ),
        min_size=1,
    )
)
def test_quote_and_cue_state_does_not_leak_across_documents(token_lists):
    texts = list(map(" ".join, token_lists))
    assert MATCHER.measure(pa.array(texts))[1] == [
        MATCHER.measure(pa.array([text]))[1][0] for text in texts
    ]


def test_word_offsets_exclude_punctuation():
    _, (_, clauses) = MATCHER.measure(
        pa.array(["Fine, thanks", 'Well, yes. "No, you idiot," she said. Bye'])
    )
    assert clauses == [(2, 6, "reported aimed insult", 0.5)]


def test_untrained_model_flags_abuse_but_not_benign_uses_of_same_words(spark):
    abusive_texts = [
        "You are an idiot.",
        "I will hurt you.",
        make_random_text(Random(1), 200_000) + ". You moron",
    ]
    benign_texts = [
        "You are not an idiot.",
        "She called him an idiot.",
        "Take out the trash.",
        "",
        None,
    ]
    scores = collect_scores(spark, abusive_texts + benign_texts, ToxicityModel())
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * 5
    assert 0 < scores[-1] == scores[-2] < 0.1


def test_learns_insults_from_labels_without_overfitting_to_duplicates(spark):
    rng = Random(2)

    def make_abusive_text():
        return " ".join(
            f"{make_random_text(rng, 8)} {rng.choice(['gromk', 'szörp', 'blatz'])}"
            for _ in range(3)
        )

    duplicate_text = f"meadow harbour lantern {make_abusive_text()}"
    texts = (
        [make_abusive_text() for _ in range(60)]
        + [duplicate_text] * 40
        + [make_random_text(rng, 30) for _ in range(500)]
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(600)] + [
        (0, 0),
        (1, 1),
        (200, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        create_documents_df(spark, texts),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
    )
    abusive_score, benign_prefix_score, clean_score = collect_scores(
        spark,
        [make_abusive_text(), "meadow harbour lantern", make_random_text(rng, 30)],
        model,
    )
    assert abusive_score > 0.9 and max(benign_prefix_score, clean_score) < 0.1


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1)]], ids=["none", "all clean", "all toxic"]
)
def test_training_succeeds_with_fewer_than_two_classes(spark, labels):
    model = train_toxicity(
        create_documents_df(spark, ["some text"]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    abusive_score, clean_score = collect_scores(
        spark, ["You are an idiot", "some text"], model
    )
    assert 1 > abusive_score > clean_score > 0


def test_filters_rows_with_null_or_duplicate_ids_independently(spark):
    rows = [
        (1, "You idiot"),
        (None, "You idiot"),
        (1, "Fine"),
        (1, "Fine"),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    clean_df = drop_toxic(documents_df, ToxicityModel())
    assert (clean_df.columns, to_multiset(clean_df.select("doc_id", "text"))) == (
        documents_df.columns,
        to_multiset(rows[2:]),
    )


def test_empty_input_returns_no_rows(spark):
    model = train_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_query_has_high_recall_and_precision_on_held_out_labels(spark, large_archive):
    rows = (
        toxicity_scores(spark, large_archive)
        .join(read_table(spark, large_archive, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    # About 1 in 16 texts labelled toxic contains no abusive words, which limits recall.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_archive, tmp_path):
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    read_table(spark, sample_archive, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_archive, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, sample_archive)
    )
