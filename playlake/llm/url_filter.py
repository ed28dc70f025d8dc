"""URL filtering with allow and block rules, falling back to a classifier over host and path tokens.

A name like `freecasinobonus` is segmented into its most likely words under a unigram model, and a multinomial naive
Bayes classifier scores those words. Both models are bounded in size, so they can be broadcast to avoid a shuffle.
"""

import re
import zlib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from math import log, tanh
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import Columns, append_batch_columns, broadcast_model
from playlake.llm.corpus import select_columns, sanitize_text
from playlake.llm.words import frequent_words

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate a gambling, adult, pill-selling, advertising or piracy site.
BLOCKED_WORDS = frozenset("""
    casino casinos poker bets betting gambling jackpot roulette slots lottery adult porn porno xxx escort escorts
    pills viagra cialis ads adserver popunder spam phishing malware warez keygen torrent torrents payday
""".split())

# Words that are far more common in URLs than in ordinary text.
URL_WORDS = """
    www com org net edu gov info html htm php index example blog news shop store mail wiki forum docs help online
    best free cheap buy win bonus top web site page home search city school library science health
""".split()

_MAX_WORD_CHARS = 24
_MAX_CACHED_NAMES = 100_000
# The number of feature hashing buckets. Hashing bounds the classifier's size without dropping any token.
_NUM_FEATURES = 2**20
_LETTERS = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """Applies `verdict` to URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class Segmenter:
    """A unigram word segmenter built from word `counts`. The `extra_words` are treated as fairly common."""

    def __init__(
        self,
        counts: Mapping[str, int],
        extra_words: Iterable[str] = (*URL_WORDS, *BLOCKED_WORDS),
    ):
        total = sum(counts.values())
        self._costs = {word: log(total / count) for word, count in counts.items()}
        self._costs |= {
            word: min(self._costs.get(word, np.inf), log(10_000))
            for word in extra_words
        }
        self._unknown_cost = log(max(total, 100_000))
        self._remembered: dict[str, list[str]] = {}

    @classmethod
    def from_pages(cls, pages: DataFrame, vocab_size: int = 100_000) -> "Segmenter":
        """Build a segmenter from the `vocab_size` most frequent words in the pages' `html`, with tags stripped."""
        page_texts = select_columns(pages, "html").select(
            F.regexp_replace(sanitize_text("html"), "<[^<>]*+>", " ").alias("text")
        )
        return cls(frequent_words(page_texts, vocab_size, _MAX_WORD_CHARS))

    def tokens(self, text: str) -> list[str]:
        """Tokenize a host or path into words. Digits and punctuation act only as separators."""
        if len(self._remembered) > _MAX_CACHED_NAMES:
            self._remembered.clear()
        names = _LETTERS.findall(unquote(text).lower())
        self._remembered.update(
            (name, self.split(name)) for name in names if name not in self._remembered
        )
        return [word for name in names for word in self._remembered[name]]

    def split(self, name: str) -> list[str]:
        """Return the most likely segmentation of `name` using the Viterbi algorithm. Ties favour a longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(end - _MAX_WORD_CHARS, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        """Return a word's negative log probability. Each letter makes an unknown word ten times less likely."""
        return self._costs.get(word, self._unknown_cost + len(word) * log(10))


@dataclass(frozen=True)
class UrlClassifier:
    """A naive Bayes classifier. The log odds of blocking are the `prior` plus the `weights` of the hashed tokens."""

    segmenter: Segmenter
    prior: float
    weights: np.ndarray

    def block_probability(self, tokens: list[str]) -> float:
        log_odds = (
            self.prior
            + self.weights[
                [zlib.crc32(token.encode()) % _NUM_FEATURES for token in tokens]
            ].sum()
        )
        return (1 + tanh(log_odds / 2)) / 2


def tokenize_urls(
    pages: DataFrame, segmenter: Segmenter, keep_columns: Collection[str] = ()
) -> DataFrame:
    """Tokenize each row's `url`, returning `keep_columns` followed by `host_tokens` and `path_tokens`."""
    segmenter_bc = broadcast_model(pages.sparkSession, segmenter)

    def tokenize(batch: pa.RecordBatch) -> Columns:
        return {
            f"{part}_tokens": list(
                map(segmenter_bc.value.tokens, batch[part].to_pylist())
            )
            for part in ("host", "path")
        }

    added_schema = "host_tokens array<string>, path_tokens array<string>"
    return append_batch_columns(
        _parse_urls(pages, *keep_columns), list(keep_columns), tokenize, added_schema
    )


def label_by_host_words(
    tokenized: DataFrame, blocked_words: Collection[str] = BLOCKED_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: `blocked` is true if any host token is in `blocked_words`."""
    return tokenized.withColumn(
        "blocked",
        F.exists("host_tokens", lambda token: token.isin(sorted(blocked_words))),
    )


def train_classifier(
    examples: DataFrame, segmenter: Segmenter, smoothing: float = 0.1
) -> UrlClassifier:
    """Fit naive Bayes to all tokenized URLs that have a non-null boolean `blocked`.

    Unseen tokens have zero weight. If either class has no examples, only the prior is used; with no examples at
    all, every URL is allowed.
    """
    features = F.transform(
        F.concat("host_tokens", "path_tokens"),
        lambda token: F.crc32(token) % _NUM_FEATURES,
    )
    # Append one sentinel feature to every URL to count the examples per class in the same pass.
    occurrences = examples.select(
        "blocked", F.explode(F.array_append(features, _NUM_FEATURES)).alias("feature")
    )
    table = (
        occurrences.groupBy("feature")
        .agg(F.count_if(~F.col("blocked")), F.count_if("blocked"))
        .toArrow()
    )
    counts = np.zeros((2, _NUM_FEATURES + 1))
    counts[:, table[0].to_numpy()] = table[1].to_numpy(), table[2].to_numpy()

    (num_allowed, num_blocked), counts = counts[:, -1], counts[:, :-1]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    if num_allowed and num_blocked:
        seen = counts.any(axis=0)
        smoothed = counts[:, seen] + smoothing
        likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
        weights[seen] = np.log(likelihoods[1] / likelihoods[0])
    return UrlClassifier(segmenter, log((num_blocked + 1) / (num_allowed + 1)), weights)


def classify_urls(
    pages: DataFrame, rules: Collection[Rule], classifier: UrlClassifier
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, `rule`, `verdict`, `block_probability` and `tokens`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both are empty
    for a null URL or one without `://`. The matching rule with the longest combined host and path takes precedence;
    ties go to block rules, then to the longer host. If no rule matches, `rule` is null and the URL is blocked if
    it has tokens and its block probability exceeds 0.5.

    URLs are never truncated. Null ids and duplicate rows pass through, other columns are ignored, and
    empty input returns no rows. The rules and classifier are broadcast after a size check.
    """
    rules_by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_depth = max((host.count(".") + 1 for host in rules_by_host), default=0)
    rules_and_model_bc = broadcast_model(
        pages.sparkSession, (rules_by_host, classifier)
    )

    def classify_url(host: str, path: str) -> tuple:
        host_rules, model = rules_and_model_bc.value
        tokens = model.segmenter.tokens(host) + model.segmenter.tokens(path)
        probability = model.block_probability(tokens)
        if rule := _find_matching_rule(host_rules, max_depth, host, path):
            return rule.host + rule.path, rule.verdict, probability, tokens
        return (
            None,
            BLOCK if tokens and probability > 0.5 else ALLOW,
            probability,
            tokens,
        )

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        results = map(
            classify_url, batch["host"].to_pylist(), batch["path"].to_pylist()
        )
        return dict(
            zip(("rule", "verdict", "block_probability", "tokens"), zip(*results))
        )

    added_schema = (
        "rule string, verdict string, block_probability double, tokens array<string>"
    )
    return append_batch_columns(
        _parse_urls(pages, "page_id"),
        ["page_id", "host", "path"],
        classify_batch,
        added_schema,
    )


def _parse_urls(pages: DataFrame, *keep_columns: str) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return select_columns(pages, *keep_columns, "url").select(
        *keep_columns, host.alias("host"), path.alias("path")
    )


def _find_matching_rule(
    rules_by_host: Mapping[str, list[Rule]], max_depth: int, host: str, path: str
) -> Rule | None:
    labels = host.split(".")
    domains = (
        ".".join(labels[-depth:]) for depth in range(1, min(max_depth, len(labels)) + 1)
    )
    matching_rules = (
        rule
        for domain in domains
        for rule in rules_by_host.get(domain, ())
        if path.startswith(rule.path)
    )
    return max(matching_rules, key=_precedence, default=None)


def _precedence(rule: Rule) -> tuple:
    return len(rule.host + rule.path), rule.verdict == BLOCK, len(rule.host)
