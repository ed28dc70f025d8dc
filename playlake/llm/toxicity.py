"""Toxicity scoring based on clauses matched by a weighted finite-state grammar, rather than on isolated words.

"You are an idiot" scores higher than "an idiot", and both score higher than "you are not an idiot" or "she called him
an idiot". The grammar works on English without training. Training on labels learns insults in any language and
calibrates the score. Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.abuse_grammar import (
    ENGLISH_LEXICON,
    INSULT,
    OTHER,
    Finding,
    build_abuse_transducers,
)
from playlake.llm.arrays import HashTable
from playlake.llm.batches import (
    Columns,
    append_batch_columns,
    list_column,
    broadcast_model,
)
from playlake.llm.clauses import clauses_with_triggers
from playlake.llm.corpus import Corpus, select_columns, texts
from playlake.llm.insult_lexicon import STEM_BYTES, InsultLexicon, train_insult_lexicon
from playlake.llm.transducers import Transducer
from playlake.llm.words import LOW_BYTE_MASKS, Words
from playlake.sources.scratch import staging

THRESHOLD = 0.7

# The weights of an untrained model: the bias, then one for each feature from `ClauseMatcher.measure`.
_PRIOR_WEIGHTS = (-3.0, 4.5, 1.5, 1.5)
_PRIOR_STRENGTH = 0.2

# Learned words with an insult probability below this threshold are treated as ordinary words.
_MIN_CONFIDENCE = 0.2


class Clause(NamedTuple):
    first_word: int
    last_word: int
    pattern: str
    weight: float


_CLAUSE_SCHEMA = (
    "struct<first_word long, last_word long, pattern string, weight double>"
)


class ClauseMatcher:
    """Matches the composed grammar using the word classes in `base_lexicon` and the insults in `learned_lexicon`."""

    def __init__(
        self,
        learned_lexicon: InsultLexicon = InsultLexicon(),
        base_lexicon: Mapping[int, str] = ENGLISH_LEXICON,
    ):
        classes = {
            word: word_class
            for word_class, words in base_lexicon.items()
            for word in words.split()
        }
        stems = np.array(
            [int.from_bytes(stem, "little") for stem in learned_lexicon.stems],
            np.uint64,
        )
        self._grammar = reduce(Transducer.compose, build_abuse_transducers())
        self._classes = _build_word_lookup(classes)
        self._word_odds = _build_word_lookup(learned_lexicon.words)
        self._stem_odds = HashTable(
            stems, np.array(list(learned_lexicon.stems.values()))
        )

    def measure(
        self, batch: pa.Array, discounts: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[list[Clause]]]:
        """Return the feature vector and the matched clauses for each text.

        The features are a bias term and the log1p of three values: the match weight from base lexicon words, the
        weight from learned words, and the latter per 100 words. A text's discount lowers its learned words' log odds.
        """
        words = Words.alphanumeric(batch)
        classes, insult_probs = self._classify(
            words, np.zeros(len(batch)) if discounts is None else discounts
        )
        totals = np.zeros((2, len(batch)))
        clauses = [[] for _ in range(len(batch))]
        for row, symbols, positions in clauses_with_triggers(words, classes):
            matches = []
            for position, arc in zip(positions, self._grammar.run(symbols)):
                if isinstance(arc.output, Finding):
                    matches.append(
                        (arc.weight * insult_probs.get(position, 1.0), arc.output)
                    )
                    totals[int(position in insult_probs), row] += matches[-1][0]
            if matches:
                offset, weight = int(words.bounds[row]), sum(
                    weight for weight, _ in matches
                )
                clauses[row].append(
                    Clause(
                        positions[0] - offset,
                        positions[-1] - offset,
                        str(max(matches)[1]),
                        weight,
                    )
                )
        density = 100 * totals[1] / np.maximum(words.counts(), 100)
        return (
            np.column_stack([np.ones(len(batch)), *np.log1p([*totals, density])]),
            clauses,
        )

    def _classify(
        self, words: Words, discounts: np.ndarray
    ) -> tuple[np.ndarray, dict[int, float]]:
        """Return the class of every word, and the probability of each learned insult keyed by word position."""
        hashes, prefixes = words.hashes(), words.heads()
        classes = np.full(len(hashes), OTHER, np.uint8)
        log_odds = np.full(len(hashes), -np.inf)
        indices, base_classes = self._classes.find(hashes)
        classes[indices] = base_classes
        stem_matches = (
            self._stem_odds.find(prefixes & LOW_BYTE_MASKS[size]) for size in STEM_BYTES
        )
        for indices, match_log_odds in (self._word_odds.find(hashes), *stem_matches):
            log_odds[indices] = np.maximum(log_odds[indices], match_log_odds)

        candidates = np.flatnonzero(np.isfinite(log_odds) & (classes == OTHER))
        insult_probs = _sigmoid(
            log_odds[candidates]
            - discounts[np.searchsorted(words.bounds, candidates, "right") - 1]
        )
        is_insult = insult_probs >= _MIN_CONFIDENCE
        classes[candidates[is_insult]] = INSULT
        return classes, dict(
            zip(candidates[is_insult].tolist(), insult_probs[is_insult].tolist())
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A clause matcher and the logistic regression weights for its features. The defaults need no training."""

    matcher: ClauseMatcher = field(default_factory=ClauseMatcher)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the insult lexicon and weights on a hash-based sample of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and a document with conflicting
    labels counts as toxic. Returns the untrained model if there are no examples. The weights are fitted with each
    example's own contribution removed from the lexicon (leave-one-out), so that they generalize to unseen texts.
    """
    deduped_labels = (
        select_columns(labels, "doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with staging(documents.sparkSession) as stage:
        examples = stage(texts(documents).join(F.broadcast(sampled_labels), "doc_id"))
        lexicon = train_insult_lexicon(examples)
        matcher = ClauseMatcher(lexicon)
        matcher_bc = broadcast_model(documents.sparkSession, matcher)
        support = np.array(lexicon.support)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            features, _ = matcher_bc.value.measure(
                batch["text"], support[batch["toxic"].cast(pa.int8()).to_numpy()]
            )
            return {
                "measures": list_column(
                    features.ravel(), [features.shape[1]] * len(features)
                )
            }

        featurized = append_batch_columns(
            examples, ["doc_id", "toxic"], extract_features, "measures array<double>"
        )
        table = (
            featurized.distinct()
            .orderBy(F.xxhash64("doc_id", "measures"))
            .limit(max_examples)
            .toArrow()
        )
    features = np.reshape(table["measures"].to_pylist(), (-1, len(_PRIOR_WEIGHTS)))
    return ToxicityModel(matcher, _fit_logistic(features, table["toxic"].to_numpy()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and matched `clauses`, based only on that row's full text.

    A clause has the zero-based indices of its first and last word, its highest-weighted `pattern`, and its total
    `weight`. Null or empty text scores the same as text with no match. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input returns no rows.
    """
    return _score_rows(texts(documents), "doc_id", model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _score_rows(corpus.texts, "key", model).filter(F.col("score") >= threshold)
    )


def _score_rows(df: DataFrame, id_column: str, model: ToxicityModel) -> DataFrame:
    model_bc = broadcast_model(df.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features, clauses = model_bc.value.matcher.measure(batch["text"])
        return {
            "score": _sigmoid((features * model_bc.value.weights).sum(axis=1)),
            "clauses": clauses,
        }

    return append_batch_columns(
        df, [id_column], score_batch, f"score double, clauses array<{_CLAUSE_SCHEMA}>"
    )


def _build_word_lookup(values_by_word: Mapping[str, float]) -> HashTable:
    words = Words.between_spaces(pa.array([" ".join(values_by_word)]))
    return HashTable(words.hashes(), np.array(list(values_by_word.values())))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with L2 regularization towards the prior weights."""
    weights = prior = np.array(_PRIOR_WEIGHTS)

    def loss(trial_weights: np.ndarray) -> float:
        log_odds = features @ trial_weights
        return np.sum(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + _PRIOR_STRENGTH / 2 * np.sum((trial_weights - prior) ** 2)

    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())
