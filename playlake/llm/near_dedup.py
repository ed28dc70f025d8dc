"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

Candidate pairs are generated from LSH bands, filtered by signature and verified on the full shingle sets. These steps
avoid an all-pairs self-join within each bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's hub, the member with the smallest key. This linear step connects most
   groups, regardless of size.
3. Search buckets that still span multiple groups for pairs that would merge two of them; see `bucket_search`.

Every pair that shares a band is therefore already connected, pruned by an exact bound, or compared. There is no cap
on the number of candidates.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import Columns, append_batch_columns, map_groups
from playlake.llm.bucket_search import find_cross_group_candidates
from playlake.llm.corpus import Corpus
from playlake.llm.minhash import MinHash
from playlake.operators.components import find_connected_components
from playlake.operators.joins import broadcast_if_small, find_hot_keys, salted_lookup
from playlake.operators.ranking import first_per_key
from playlake.sources.scratch import StagingArea, releasing_shuffles, stage, staging


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Texts are split on ASCII whitespace with A-Z lowercased, and are never truncated. Documents with similar shingle
    sets are linked into connected components. A component's id is its smallest doc_id (nulls last), and that row is
    marked as kept; among duplicate rows, exactly one is kept. Null texts and texts without words never match, not even
    each other. Other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(documents)
    labeled = corpus.with_ids(
        _find_connected_components(corpus, minhash),
        doc_id="key",
        component_id="component",
    )
    return labeled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("key") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the one row per group that `find_near_duplicates` keeps, with all columns unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _find_connected_components(corpus, minhash).filter(
            F.col("key") != F.col("component")
        )
    )


def _find_connected_components(corpus: Corpus, minhash: MinHash) -> DataFrame:
    """Return each `key` with its `n_shingles` and its `component`, identified by the component's smallest key."""
    with releasing_shuffles(corpus.spark), staging(corpus.spark) as scratch:
        schema = (
            "n_shingles long, digest binary, bands array<long>, signature array<long>"
        )
        sketches = scratch(
            append_batch_columns(
                corpus.texts,
                ["key"],
                lambda batch: minhash.sketch(batch["text"]),
                schema,
            )
        )
        deduped = scratch(
            first_per_key(sketches.filter(F.col("n_shingles") > 0), ["digest"], ["key"])
        )
        members = scratch(_bucket_members(deduped, scratch))
        candidate_keys = broadcast_if_small(scratch(members.select("key").distinct()))
        texts = scratch(corpus.texts.join(candidate_keys, "key", "semi"))

        hub_candidates = scratch(_find_hub_candidates(members, deduped, minhash))
        hub_groups = find_connected_components(
            _verify_candidates(hub_candidates, texts, minhash)
        ).toDF("key", "group")
        candidates = scratch(
            find_cross_group_candidates(
                _with_groups(members, hub_groups), deduped, texts, minhash, scratch
            )
        )
        merged_groups = find_connected_components(
            _verify_candidates(candidates, texts, minhash)
        ).toDF("group", "joined")

        labels = _with_groups(deduped.select("digest", "key"), hub_groups)
        labels = salted_lookup(
            labels,
            merged_groups,
            ["group"],
            by=["key"],
            hot=find_hot_keys(hub_groups, ["group"]),
        )
        labels = labels.select(
            "digest", F.coalesce("joined", "group").alias("component")
        )
        labeled = salted_lookup(
            sketches.select("key", "n_shingles", "digest"),
            labels,
            ["digest"],
            by=["key"],
        )
        return stage(
            labeled.select(
                "key", "n_shingles", F.coalesce("component", "key").alias("component")
            )
        )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "key", "left").withColumn(
        "group", F.coalesce("group", "key")
    )


def _bucket_members(sketches: DataFrame, scratch: StagingArea) -> DataFrame:
    """Return one row per member of each non-singleton LSH bucket, with the bucket's `size` and `hub`."""
    entries = sketches.select(
        "key", "n_shingles", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("key").alias("hub"), F.count("*").alias("size")
    )
    shared = scratch(buckets.filter(F.col("size") > 1))
    return salted_lookup(
        entries,
        shared,
        ["bucket"],
        "inner",
        by=["key"],
        hot=find_hot_keys(shared, ["bucket"], "size"),
    )


def _find_hub_candidates(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a candidate set for each document from its bucket hubs whose estimated similarity meets the cutoff."""
    pairs = members.filter(F.col("key") != F.col("hub")).select("key", "hub").distinct()
    signatures = sketches.select("key", "signature")
    joined = salted_lookup(
        pairs, signatures.toDF("hub", "hub_signature"), ["hub"], by=["key"]
    ).join(signatures, "key")
    likely_pairs = joined.filter(
        minhash.estimate("signature", "hub_signature") >= minhash.least_estimate()
    )
    candidates = likely_pairs.groupBy(F.col("key").alias("trial")).agg(
        F.collect_list("hub").alias("hubs")
    )
    return candidates.withColumn(
        "key", F.explode(F.array_append("hubs", F.col("trial")))
    ).select(
        "trial",
        "key",
        F.col("key").alias("group"),
        F.when(F.col("key") == F.col("trial"), F.col("hubs"))
        .otherwise(F.array())
        .alias("partners"),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return the resulting edges between groups.

    Each candidate set, identified by `trial`, has one row per document: its `key`, its current `group` and the
    `partners` to compare it with. Each text is therefore shuffled once per candidate set rather than once per pair.
    """

    def verify(candidate_set: pa.Table) -> Iterator[Columns]:
        keys = candidate_set["key"].to_pylist()
        groups = dict(zip(keys, candidate_set["group"].to_pylist()))
        text_by_key = dict(zip(keys, candidate_set["text"]))
        get_shingles = cache(lambda key: minhash.shingles(text_by_key[key].as_py()))
        parents = {}

        def find_root(key: int) -> int:
            group = groups[key]
            while group in parents:
                group = parents[group]
            return group

        # Iterate in a deterministic order so that a retried task selects the same spanning edges.
        for key, partners in sorted(zip(keys, candidate_set["partners"].to_pylist())):
            for partner in partners:
                min_root, max_root = sorted((find_root(key), find_root(partner)))
                if min_root != max_root and minhash.are_similar(
                    get_shingles(key), get_shingles(partner)
                ):
                    parents[max_root] = min_root
        if parents:
            yield {"one": list(parents), "other": list(parents.values())}

    return map_groups(
        salted_lookup(candidates, texts, ["key"], by=["trial"]),
        "trial",
        verify,
        "one long, other long",
    )
