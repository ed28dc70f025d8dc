"""All URLs in these tests are synthetic."""

from collections import Counter
from math import prod

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm.queries import url_verdicts
from playlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    Segmenter,
    classify_urls,
    tokenize_urls,
    train_classifier,
)
from tests.llm.corpora import to_multiset, collect_by_id, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
SEGMENTER = Segmenter(
    {
        "lucky": 40,
        "spin": 30,
        "spins": 20,
        "road": 50,
        "roads": 30,
        "maps": 30,
        "a": 500,
        "ab": 90,
    }
)
EXAMPLES = [
    ("http://luckycasino.test/spin", True),
    ("http://casinospins.test/", True),
    ("http://roadmaps.test/maps", False),
    ("http://cityroads.test/", False),
    ("http://cityroads.test/", False),
    ("http://lucky.test/", None),
    (None, False),
]


def train_on_examples(spark, examples):
    labelled_df = spark.createDataFrame(examples, "url string, blocked boolean")
    return train_classifier(
        tokenize_urls(labelled_df, SEGMENTER, ["blocked"]), SEGMENTER
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_on_examples(spark, EXAMPLES)


def enumerate_segmentations(text: str) -> list[list[str]]:
    return (
        [
            [text[:end], *rest]
            for end in range(1, len(text) + 1)
            for rest in enumerate_segmentations(text[end:])
        ]
        if text
        else [[]]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "b", "spin", "s", "road", "x"]), max_size=3).map(
        "".join
    )
)
def test_segmenter_finds_minimum_cost_split(text):
    segments = SEGMENTER.split(text)
    assert "".join(segments) == text
    assert sum(map(SEGMENTER.cost, segments)) == pytest.approx(
        min(
            sum(map(SEGMENTER.cost, candidate))
            for candidate in enumerate_segmentations(text)
        )
    )


def test_tokens_splits_compound_names_without_emitting_subwords():
    assert (
        SEGMENTER.tokens("LuckyCasino24-cityroads/free%20zqxv")
        == "lucky casino city roads free zqxv".split()
    )


def test_lexicon_from_pages_ignores_html_tags(spark):
    pages = spark.createDataFrame(
        [("<nightowl>night owl</nightowl> night",), (None,)], "html string"
    )
    assert Segmenter.from_pages(pages).split("nightowl") == ["night", "owl"]


def test_block_probability_matches_multinomial_naive_bayes(classifier):
    blocked = Counter("lucky casino test spin casino spins test".split())
    allowed = Counter("road maps test maps city roads test city roads test".split())

    def joint_likelihood(counts, num_examples):
        total = counts.total() + 0.1 * len(blocked | allowed)
        return (num_examples + 1) * prod(
            (counts[token] + 0.1) / total for token in ("lucky", "maps", "maps", "test")
        )

    expected = joint_likelihood(blocked, 2) / (
        joint_likelihood(blocked, 2) + joint_likelihood(allowed, 4)
    )
    assert classifier.block_probability(
        ["lucky", "maps", "maps", "test", "unseen"]
    ) == pytest.approx(expected, 1e-5)


def test_longest_rule_applies_with_block_on_ties_and_classifier_fallback(
    spark, classifier
):
    rules = [
        Rule(ALLOW, "org", "/"),
        Rule(BLOCK, "org", "/a/"),
        Rule(ALLOW, "x.org", "/"),
        Rule(ALLOW, "org", "/a/b"),
    ]
    expected = {
        "http://luckycasino.org/": ("org/", ALLOW),
        "http://x.org/a/": ("org/a/", BLOCK),
        "http://x.org/a/b": ("org/a/b", ALLOW),
        "http://luckyspins.test/": (None, BLOCK),
        "http://unknown.test/" + "0" * 500_000 + "/luckycasino": (None, BLOCK),
        "http://citymaps.test/?casino": (None, ALLOW),
    }
    rows_by_id = collect_by_id(
        classify_urls(
            spark.createDataFrame(enumerate(expected), PAGE_SCHEMA), rules, classifier
        )
    )
    assert [
        (rows_by_id[i].rule, rows_by_id[i].verdict) for i in range(len(expected))
    ] == list(expected.values())


def test_classify_urls_handles_null_duplicate_and_empty_input(spark, classifier):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(1, None), (2, ""), (None, "casino"), (2, "")], PAGE_SCHEMA
        )
    )
    classified_df = classify_urls(pages, [], classifier).drop(
        "block_probability", "tokens"
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, "", "", None, ALLOW) for page_id in (1, 2, None, 2)
    )
    assert classify_urls(pages.limit(0), [], classifier).isEmpty()


def test_empty_training_set_gives_neutral_probability(spark):
    assert train_on_examples(spark, []).block_probability(["casino"]) == 0.5


def test_url_verdicts_blocks_only_suspicious_hosts_when_no_rule_matches(
    spark, large_archive
):
    suspicious_hosts = (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    rows = url_verdicts(spark, large_archive).filter("rule IS NULL").collect()
    assert {
        (any(name in row.host for name in suspicious_hosts), row.verdict)
        for row in rows
    } == {(True, BLOCK), (False, ALLOW)}
