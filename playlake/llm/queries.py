"""Queries that run the operators on the full tables of a corpus directory and format the results for comparison.

The directory contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Every query returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.byte_bpe import Tokenizer, decode_documents, encode_documents
from playlake.llm.corpus import select_columns, read_documents, read_table
from playlake.llm.decontamination import find_leaks
from playlake.llm.exact_dedup import find_exact_duplicates
from playlake.llm.license_scan import scan_licenses
from playlake.llm.near_dedup import find_near_duplicates
from playlake.llm.secret_scan import (
    SECRET_FORMATS,
    UNGUESSABLE,
    build_corpus_dictionary,
    find_secrets,
)
from playlake.llm.substring_dedup import remove_duplicate_substrings
from playlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from playlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    Segmenter,
    classify_urls,
    label_by_host_words,
    tokenize_urls,
    train_classifier,
)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring and return removal counts and a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts per known format, a digest of those secrets' spans, and all `spans` as a string.

    A known-format span covers the full match. `values_sha256` is the equivalent digest of the value spans only.
    """
    documents = read_documents(spark, data_dir)
    format_matches = F.filter("secrets", lambda secret: secret["kind"] != UNGUESSABLE)

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def get_value_span(secret: Column) -> Column:
        format_rank = F.array_position(F.lit(list(SECRET_FORMATS)), secret["kind"])
        other_fields = (secret[name].alias(name) for name in ("kind", "end"))
        return F.struct(
            secret["value_start"].alias("start"), format_rank, *other_fields
        )

    return find_secrets(documents, build_corpus_dictionary(documents)).select(
        "doc_id",
        *map(count_secrets, SECRET_FORMATS),
        F.sha2(format_spans(format_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.sha2(
            format_spans(F.sort_array(F.transform(format_matches, get_value_span))), 256
        ).alias("values_sha256"),
        F.array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and whether it was `held_out` from training."""
    return score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = select_columns(
        read_table(spark, data_dir, "labels"), "doc_id", "toxic"
    ).filter(~_is_held_out())
    return train_toxicity(read_documents(spark, data_dir), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return summarize_tokens(read_documents(spark, data_dir)).drop("ids")


def summarize_tokens(documents: DataFrame) -> DataFrame:
    """Return the `token_round_trip` columns for the given documents, followed by the token `ids`."""
    tokenizer = Tokenizer()
    return decode_documents(encode_documents(documents, tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.75 on five-word shingles) and mark one per group as `kept`."""
    return find_near_duplicates(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, leaked item count, and best match's score, item and position."""
    best_match = F.get("leaks", 0)
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, falling back to a classifier trained on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = Segmenter.from_pages(pages)
    classifier = train_classifier(
        label_by_host_words(tokenize_urls(pages, segmenter)), segmenter
    )
    return classify_urls(pages, URL_RULES, classifier).withColumn(
        "tokens", F.array_join("tokens", " ")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of license mentions, plus the full label set including matched notices."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical apart from whitespace, mark one per group as `kept`, and include the digest."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
