"""Benchmark decontamination: detect verbatim or edited benchmark items in training text by seeding and alignment.

A seed is a word n-gram from a benchmark item that is unlikely to occur by chance, based on corpus-wide word
frequencies. Passages are joined to items on shared seeds, and only those candidate pairs are aligned. Documents are
scanned twice and never shuffled in full; a Bloom filter prunes passages without a seed before the join.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.alignment import MATCH, align_locally
from playlake.llm.arrays import concat_ranges, find_runs
from playlake.llm.batches import (
    Columns,
    append_batch_columns,
    list_column,
    map_batches,
    broadcast_model,
)
from playlake.llm.bloom import BloomFilter
from playlake.llm.corpus import Corpus, select_columns, sanitize_text
from playlake.llm.words import Words, ngram_hashes
from playlake.operators.joins import broadcast_or_salted_lookup
from playlake.sources.scratch import StagingArea, stage, staging

# Items and documents are split into chunks of twice the stride (in words), with 50% overlap. This guarantees that
# any span up to twice the length of an item chunk is fully contained in at least one passage.
_ITEM_STRIDE = 32
_PASSAGE_STRIDE = 128

# Smoothing term added to the total word count, so that no word appears frequent in a small corpus.
_UNSEEN_VOCAB_SIZE = 1_000_000


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of `seed_words` words is a seed if its probability of occurring by chance is at most `max_chance` and
    it appears in at most `max_sharers` items. Each item always keeps its `min_seeds` rarest n-grams. A leak must reach
    `min_score`, as a fraction of a verbatim copy's alignment score. It must also reach the score of `min_words`
    matching words if the item is at least that long.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_sharers: int = 16
    min_seeds: int = 4
    min_score: float = 0.5
    min_words: int = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id` and `leaks` for every row, with the best alignment of each `benchmark` item in its full text.

    Each leak has a `score` of at most 1, an `item_id`, and zero-based `first_word` and `last_word` positions in the
    document. Leaks are sorted by descending score, then by item id and position. Matching ignores case and
    punctuation. Items longer than 64 words are scored by their best 64-word chunk.

    Items with identical words are reported once, under the smallest id; items that are null or shorter than a seed
    are skipped. Null or empty text has no leaks, and an empty benchmark produces none. Rows with null or duplicate
    ids are evaluated independently, other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(documents)
    leak = F.struct(
        (-F.col("score")).alias("score"), "item_id", "first_word", "last_word"
    )
    best_per_item = (
        _compute_leaks(corpus, benchmark, config)
        .groupBy("key", "item_id")
        .agg(F.min(leak).alias("leak"))
    )
    leaks_by_doc = best_per_item.groupBy("key").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )
    leaks = F.transform(
        F.coalesce("leaks", F.array()),
        lambda leak: leak.withField("score", -leak["score"]),
    )
    return corpus.ids.join(leaks_by_doc, "key", "left").select(
        "doc_id", leaks.alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows in which `find_leaks` detects no leaks, with all columns unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _compute_leaks(corpus, benchmark, config).select("key").distinct()
    )


def _compute_leaks(
    corpus: Corpus, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    with staging(corpus.spark) as staging_area:
        chunks = staging_area(_chunk_benchmark_items(benchmark, config))
        seeds = staging_area(
            _select_seed_ngrams(
                chunks,
                _compute_word_surprisal(corpus, chunks, staging_area),
                config,
                staging_area,
            )
        )
        passages = staging_area(_find_candidate_passages(corpus, seeds, config))

        passage_keys = ["key", "offset"]
        hits = passages.select(
            *passage_keys, F.explode(F.array_distinct("grams")).alias("gram")
        )
        pairs = (
            broadcast_or_salted_lookup(hits, seeds, ["gram"], "inner", by=passage_keys)
            .select(*passage_keys, "piece")
            .distinct()
        )
        items = chunks.select("piece", "item_id", F.col("words").alias("item"))
        pairs = broadcast_or_salted_lookup(
            pairs, items, ["piece"], "inner", by=passage_keys
        ).join(passages.drop("grams"), passage_keys)

        alignment_schema = "points int, item_words int, first_word long, last_word long"
        aligned = append_batch_columns(
            pairs, ["key", "item_id"], _align, alignment_schema
        )
        score = F.col("points") / (MATCH * F.col("item_words"))
        meets_min_words = F.col("points") >= MATCH * F.least(
            "item_words", F.lit(config.min_words)
        )
        return stage(
            aligned.withColumn("score", score).filter(
                (score >= config.min_score) & meets_min_words
            )
        )


def _chunk_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Split items into deduplicated chunks with their word hashes (`words`) and n-gram hashes (`grams`)."""

    def hash_items(batch: pa.RecordBatch) -> Columns:
        words = Words.alphanumeric(batch["text"])
        hashes = {"words": words.hashes()}
        hashes["grams"] = ngram_hashes(hashes["words"], config.seed_words)
        return {
            name: list_column(values.view(np.int64), words.counts())
            for name, values in hashes.items()
        }

    items = select_columns(benchmark, "item_id", "text").withColumn(
        "text", sanitize_text("text")
    )
    hashed = append_batch_columns(
        items, ["item_id"], hash_items, "words array<long>, grams array<long>"
    )
    chunk_size = F.least(F.size("words"), F.lit(2 * _ITEM_STRIDE))
    last_start = F.size("words") - chunk_size + 1
    return (
        hashed.filter(chunk_size >= config.seed_words)
        .withColumn(
            "start",
            F.explode(
                F.array_append(
                    F.sequence(F.lit(1), last_start, F.lit(_ITEM_STRIDE)), last_start
                )
            ),
        )
        .groupBy(
            F.slice("words", "start", chunk_size).alias("words"),
            F.slice("grams", "start", chunk_size - config.seed_words + 1).alias(
                "grams"
            ),
        )
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("piece", F.monotonically_increasing_id())
    )


def _compute_word_surprisal(
    corpus: Corpus, chunks: DataFrame, staging_area: StagingArea
) -> DataFrame:
    """Compute the surprisal (negative log corpus frequency) of every benchmark word."""
    vocabulary = chunks.select(F.explode("words").alias("word"))
    vocab_filter = broadcast_model(corpus.spark, BloomFilter.of(vocabulary))

    def count_words(batch: pa.RecordBatch) -> Columns:
        """Count each word that passes the Bloom filter, and emit the total word count under a null key."""
        hashes = Words.alphanumeric(batch["text"]).hashes().view(np.int64)
        words, occurrences = np.unique(
            hashes[vocab_filter.value.candidates(hashes)], return_counts=True
        )
        return {
            "word": [None, *words.tolist()],
            "uses": [len(hashes), *occurrences.tolist()],
        }

    partial_counts = map_batches(
        corpus.texts.select("text"), count_words, "word long, uses long"
    )
    with_unseen = partial_counts.unionByName(vocabulary.withColumn("uses", F.lit(0)))
    counts = staging_area(with_unseen.groupBy("word").agg(F.sum("uses").alias("uses")))
    total = counts.agg(F.zeroifnull(F.max("uses"))).first()[0] + _UNSEEN_VOCAB_SIZE
    return counts.select("word", F.log(total / (F.col("uses") + 1)).alias("surprise"))


def _select_seed_ngrams(
    chunks: DataFrame,
    surprisal: DataFrame,
    config: ContaminationConfig,
    staging_area: StagingArea,
) -> DataFrame:
    """Select seeds by word frequency rather than n-gram frequency, so that heavily leaked items keep their seeds."""
    words = chunks.select(
        "piece", F.posexplode(F.arrays_zip("words", "grams")).alias("position", "at")
    )
    words = words.select(
        "piece",
        "position",
        F.col("at.words").alias("word"),
        F.col("at.grams").alias("gram"),
    )
    ngram_window = (
        Window.partitionBy("piece")
        .orderBy("position")
        .rowsBetween(0, config.seed_words - 1)
    )
    ngrams = staging_area(
        broadcast_or_salted_lookup(words, surprisal, ["word"], "inner", by=["piece"])
        .withColumn("surprise", F.sum("surprise").over(ngram_window))
        .filter(F.col("gram").isNotNull())
        .groupBy("piece", "gram")
        .agg(F.min("surprise").alias("surprise"))
    )
    frequent_ngrams = (
        ngrams.groupBy("gram")
        .agg(F.count("*").alias("sharers"))
        .filter(F.col("sharers") > config.max_sharers)
    )
    rarity_window = Window.partitionBy("piece").orderBy(
        F.asc_nulls_first("sharers"), F.desc("surprise"), "gram"
    )
    ranked = broadcast_or_salted_lookup(
        ngrams, frequent_ngrams, ["gram"], by=["piece"]
    ).withColumn("rank", F.row_number().over(rarity_window))
    return ranked.filter(_is_rare(config) | (F.col("rank") <= config.min_seeds)).select(
        "gram", "piece"
    )


def _is_rare(config: ContaminationConfig) -> Column:
    return F.col("sharers").isNull() & (F.col("surprise") >= -log(config.max_chance))


def _find_candidate_passages(
    corpus: Corpus, seeds: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return passages that may contain a seed, with their `offset` in the document, `words` and candidate `grams`."""
    seed_filter = broadcast_model(corpus.spark, BloomFilter.of(seeds.select("gram")))

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = Words.alphanumeric(batch["text"])
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, config.seed_words).view(np.int64)
        hits = seed_filter.value.candidates(ngrams)
        doc_starts = words.bounds[np.searchsorted(words.bounds, hits, "right") - 1]
        stride_starts = hits - (hits - doc_starts) % _PASSAGE_STRIDE
        starts = np.concatenate(
            [np.maximum(stride_starts - _PASSAGE_STRIDE, doc_starts), stride_starts]
        )

        order = np.argsort(starts)
        run_starts, hit_counts = find_runs(np.diff(starts[order]) == 0, len(order))
        starts = starts[order][run_starts]
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        sizes = np.minimum(words.bounds[doc_indices + 1] - starts, 2 * _PASSAGE_STRIDE)
        return {
            "key": batch["key"].take(doc_indices),
            "offset": starts - words.bounds[doc_indices],
            "words": list_column(
                hashes[concat_ranges(starts, sizes)].view(np.int64), sizes
            ),
            "grams": list_column(np.tile(ngrams[hits], 2)[order], hit_counts),
        }

    return map_batches(
        corpus.texts,
        extract_passages,
        "key long, offset long, words array<long>, grams array<long>",
    )


def _align(batch: pa.RecordBatch) -> Columns:
    items, passages = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("item", "words")
    )
    scores, starts, ends = align_locally(items, passages)
    offsets = batch["offset"].to_numpy()
    item_lengths = list(map(len, items))
    return {
        "points": scores,
        "item_words": item_lengths,
        "first_word": offsets + starts,
        "last_word": offsets + ends - 1,
    }
