"""Train a language-agnostic insult lexicon from documents labelled toxic or clean.

Two hypotheses are compared for each word: it occurs in toxic documents at the base rate, or it occurs almost
exclusively in them. The word's score is the log odds of the second hypothesis.
"""

from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import GOLDEN_RATIO_64
from playlake.llm.batches import Columns, map_batches
from playlake.llm.words import Words
from playlake.sources.scratch import staging

STEM_BYTES = range(4, 9)

_PRIOR_LOG_ODDS = log(1 / 1_000)
# Assumed fraction of an insult's occurrences that are in toxic documents.
_INSULT_PURITY = 0.97
# Words at or above this threshold have enough evidence on their own and are not pooled by stem.
_CONFIDENT_LOG_ODDS = 5.0
# Entries below this threshold remain unlikely even if one clean document is excluded from their counts.
_MIN_LOG_ODDS = -6.0
_MAX_WORD_BYTES = 64


@dataclass(frozen=True)
class InsultLexicon:
    """Log odds of being an insult, for exact `words` and for `stems` matched as word prefixes.

    `support` holds the log odds that one clean and one toxic document, respectively, contribute to their words.
    """

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[bytes, float] = field(default_factory=dict)
    support: tuple[float, float] = (0.0, 0.0)


def train_insult_lexicon(
    examples: DataFrame, max_entries: int = 50_000
) -> InsultLexicon:
    """Learn the top `max_entries` words and top `max_entries` stems from examples with `text` and a boolean `toxic`.

    In toxic documents, a word is counted once per distinct preceding word, so that a heavily duplicated document
    does not mark all its words as insults. Stems pool word forms that are too rare to score individually.
    """
    with staging(examples.sparkSession) as staging_area:
        occurrences = map_batches(
            examples,
            _first_word_occurrences,
            "word string, toxic boolean, context long",
        )
        context_counts = occurrences.groupBy("word", "toxic", "context").count()
        clean_count = F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("count")))
        word_counts = staging_area(
            context_counts.groupBy("word").agg(
                F.count_if("toxic").alias("toxic"), clean_count.alias("clean")
            )
        )
        base_rate_df = examples.agg(
            F.try_divide(
                F.sum(F.when(F.col("toxic"), F.length("text"))), F.sum(F.length("text"))
            )
        )
        base_rate = base_rate_df.first()[0]
        if not base_rate or base_rate >= _INSULT_PURITY:
            return InsultLexicon()

        log_likelihood_ratios = log((1 - _INSULT_PURITY) / (1 - base_rate)), log(
            _INSULT_PURITY / base_rate
        )
        log_odds = (
            _PRIOR_LOG_ODDS
            + F.col("clean") * log_likelihood_ratios[0]
            + F.col("toxic") * log_likelihood_ratios[1]
        )

        def collect_top_entries(entries: DataFrame, key_col: str) -> dict:
            candidates = entries.filter(
                (F.col("toxic") > 1) & (log_odds > _MIN_LOG_ODDS)
            )
            return dict(
                candidates.select(key_col, log_odds.alias("odds"))
                .orderBy(F.desc("odds"), key_col)
                .head(max_entries)
            )

        stem_counts = (
            word_counts.filter(log_odds < _CONFIDENT_LOG_ODDS)
            .withColumn("size", F.explode(F.lit(list(STEM_BYTES))))
            .filter(F.octet_length("word") >= F.col("size"))
            .groupBy(
                F.substr(F.col("word").cast("binary"), F.lit(1), "size").alias("stem")
            )
            .agg(
                F.sum("toxic").alias("toxic"),
                F.sum("clean").alias("clean"),
                F.count("*").alias("forms"),
            )
            .filter(F.col("forms") > 2)
        )
        return InsultLexicon(
            collect_top_entries(word_counts, "word"),
            collect_top_entries(stem_counts, "stem"),
            log_likelihood_ratios,
        )


def _first_word_occurrences(batch: pa.RecordBatch) -> Columns:
    """Return each word's first occurrence per document, with the preceding word's hash if the document is toxic."""
    words = Words.alphanumeric(batch["text"])
    hashes = words.hashes()
    doc_indices = words.owners()
    first_indices = np.unique(
        hashes + doc_indices.view(np.uint64) * GOLDEN_RATIO_64, return_index=True
    )[1]
    first_indices = first_indices[words.lengths[first_indices] <= _MAX_WORD_BYTES]
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices[first_indices]]
    has_context = is_toxic & (first_indices > words.bounds[doc_indices[first_indices]])
    return {
        "word": words.strings(first_indices),
        "toxic": is_toxic,
        "context": hashes[first_indices - 1].view(np.int64) * has_context,
    }
