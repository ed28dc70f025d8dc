"""Exact deduplication using a sharded cuckoo filter index that supports inserts and deletes.

The filters store one fingerprint per live digest. A filter miss guarantees that a digest is new, so its text needs
no comparison. Only hits are verified against the stored contents of their shards. Each content file is bucketed by
shard and sorted by digest, which requires no shuffle and lets readers skip unrelated buckets. A filter that
overflows is rebuilt with more capacity from its shard's stored digests.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.batches import Columns, map_batches, map_groups
from playlake.llm.corpus import Corpus, select_columns, sanitize_text
from playlake.llm.cuckoo import CuckooFilter
from playlake.llm.index_folder import IndexStore
from playlake.operators.joins import broadcast_or_salted_lookup, salted_lookup
from playlake.parallel import run_concurrently
from playlake.sources.scratch import StagingArea, releasing_shuffles, stage, staging

_DIGESTS_PER_SHARD = 250_000
_MIN_SHARDS = 1_024
# When hits span more shards than this, predicate pushdown can skip almost no pages of the content files.
_MAX_LISTED_SHARDS = 256

_CONTENTS_SCHEMA = "shard long, digest binary, batch int, key long, content string"
_DIGESTS_SCHEMA = "shard long, digest binary"
_DELETED_SCHEMA = "batch int, key long"
_FILTERS_SCHEMA = "shard long, filter binary"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "
    )


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


class DigestIndex:
    """Persistent deduplication index, opened or created at `path`. A new index is sharded for `expected_documents`.

    `digest` must return at least 18 uniformly distributed bytes. Collisions are safe because contents are compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        expected_documents: int = 0,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._folder = IndexStore(spark, path)
        self._digest = digest
        num_shards = max(ceil(expected_documents / _DIGESTS_PER_SHARD), _MIN_SHARDS)
        initial_state = {
            "shards": num_shards,
            "batches": 0,
            "contents": [],
            "deleted": [],
            "filters": [],
        }
        self._state = self._folder.load() or initial_state

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert documents with a `text` and a long `key`. Keys must not already belong to a live document.

        Returns their `key`, `digest`, `keep_key` and `group_size`, the number of live documents with equal content.
        Each group keeps the document from the earliest batch, with ties broken by the smallest key.
        """
        with releasing_shuffles(self._folder.spark), staging(
            self._folder.spark
        ) as staging_area:
            batch_id = self._state["batches"]
            table = self._folder.write(self._bucketed(documents, batch_id), "contents")
            batch = self._folder.read(_CONTENTS_SCHEMA, table)
            live_entries = self.live().unionByName(batch)

            hits = staging_area(self._probe(batch))
            pruned_entries = live_entries.filter(_shard_pruning_predicate(hits))
            candidates = staging_area(
                broadcast_or_salted_lookup(
                    pruned_entries,
                    hits.select("digest"),
                    ["digest"],
                    "semi",
                    by=["key"],
                )
            )
            duplicate_groups = candidates.groupBy("digest", "content").agg(
                F.min(F.struct("batch", "key"))["key"].alias("keep_key"),
                F.count("*").alias("group_size"),
            )
            new_candidates = candidates.filter(F.col("batch") == batch_id)
            verified = salted_lookup(
                new_candidates,
                duplicate_groups,
                ["digest", "content"],
                "inner",
                by=["key"],
            )
            results = batch.join(
                verified.select("key", "keep_key", "group_size"), "key", "left"
            ).select(
                "key",
                "digest",
                F.coalesce("keep_key", "key").alias("keep_key"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
            )

            existing_digests = _distinct_digests(
                candidates.filter(F.col("batch") < batch_id)
            )
            new_digests = _distinct_digests(batch).join(
                existing_digests, ["shard", "digest"], "anti"
            )
            results, filters_table = run_concurrently(
                self._folder.spark,
                lambda: stage(results),
                lambda: self._change_filters(
                    new_digests, CuckooFilter.add, live_entries, staging_area
                ),
            )
            self._commit(
                filters=[filters_table],
                contents=[*self._state["contents"], table],
                batches=batch_id + 1,
            )
        return results

    def delete(self, keys: DataFrame) -> None:
        """Delete documents by `key`, ignoring unknown keys. A digest is removed once no live document has it."""
        with releasing_shuffles(self._folder.spark), staging(
            self._folder.spark
        ) as staging_area:
            entries = self.live().drop("content")
            delete_keys = select_columns(keys, "key").distinct()
            deleted = staging_area(entries.join(delete_keys, "key", "semi"))
            remaining = entries.join(delete_keys, "key", "anti")
            orphaned_digests = _distinct_digests(deleted).join(
                _distinct_digests(remaining), ["shard", "digest"], "anti"
            )
            filters_table = self._change_filters(
                orphaned_digests, CuckooFilter.remove, remaining, staging_area
            )
            tombstone_table = self._folder.write(
                deleted.select("batch", "key"), "deleted"
            )
            self._commit(
                filters=[filters_table],
                deleted=[*self._state["deleted"], tombstone_table],
            )

    def compact(self) -> list[str]:
        """Rewrite live documents as one table sorted by shard, dropping deleted text. Later results are unaffected.

        Obsolete tables written by this instance are removed. Returns the paths of other unreferenced tables, left by
        earlier runs or interrupted writes. Deleted text is not fully purged until the caller removes those too.
        """
        # Include the key so that a heavily duplicated digest can be split across tasks.
        sort_cols = "shard", "digest", "key"
        with releasing_shuffles(self._folder.spark):
            table = self._folder.write(
                self.live()
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols),
                "contents",
            )
        self._commit(contents=[table], deleted=[])
        return self._folder.tables_besides(_referenced_tables(self._state))

    def live(self) -> DataFrame:
        """Return the stored `key`, `digest` and `content` of all documents that have not been deleted."""
        stored = self._folder.read(_CONTENTS_SCHEMA, *self._state["contents"])
        tombstone_tables = self._state["deleted"]
        return (
            stored.join(
                self._folder.read(_DELETED_SCHEMA, *tombstone_tables),
                ["batch", "key"],
                "anti",
            )
            if tombstone_tables
            else stored
        )

    def filters(self) -> DataFrame:
        """Return the serialized `filter` for each `shard`."""
        return self._folder.read(_FILTERS_SCHEMA, *self._state["filters"])

    def _bucketed(self, documents: DataFrame, batch_id: int) -> DataFrame:
        digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
        return (
            select_columns(documents, "key", "text")
            .select(
                F.col("key").cast("long"),
                normalize_whitespace(sanitize_text("text")).alias("content"),
            )
            .withColumns(
                {"digest": self._digest(F.col("content")), "batch": F.lit(batch_id)}
            )
            .withColumn("shard", digest_prefix % self._state["shards"])
            .sortWithinPartitions("shard", "digest")
        )

    def _probe(self, batch: DataFrame) -> DataFrame:
        """Return digests with a filter hit, caused by either an indexed document or another one in the batch."""
        incoming_digests = map_batches(
            batch.select("shard", "digest"), _cap_duplicate_digests, _DIGESTS_SCHEMA
        )
        return self._per_shard(incoming_digests, _probe_filters, _DIGESTS_SCHEMA)

    def _change_filters(
        self,
        digests: DataFrame,
        change: Callable,
        live_entries: DataFrame,
        staging_area: StagingArea,
    ) -> str:
        """Apply `change` for each digest and write the filters, rebuilding any that overflow from `live_entries`."""

        def update_filter(
            shard: int, shard_filter: CuckooFilter, shard_digests: list[bytes]
        ) -> Columns:
            succeeded = all(change(shard_filter, digest) for digest in shard_digests)
            return {
                "shard": [shard],
                "filter": [bytes(shard_filter) if succeeded else None],
            }

        updated = staging_area(self._per_shard(digests, update_filter, _FILTERS_SCHEMA))
        overflowed_shards = updated.filter(F.col("filter").isNull()).select("shard")
        stored_digests = _distinct_digests(live_entries).join(
            overflowed_shards, "shard", "semi"
        )
        rebuilt = map_groups(stored_digests, "shard", _rebuild_filter, _FILTERS_SCHEMA)
        return self._folder.write(
            updated.filter(F.col("filter").isNotNull()).unionByName(rebuilt), "filters"
        )

    def _per_shard(
        self, digests: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Call `func` once per shard with the shard id, its filter and its sorted `digests`."""

        def process_shard(group: pa.Table) -> Iterator[Columns]:
            shard_filter = CuckooFilter(*group["filter"].drop_null().to_pylist())
            yield func(
                group["shard"][0].as_py(),
                shard_filter,
                sorted(group["digest"].drop_null().to_pylist()),
            )

        return map_groups(
            digests.unionByName(self.filters(), allowMissingColumns=True),
            "shard",
            process_shard,
            schema,
        )

    def _commit(self, **changes) -> None:
        state = {**self._state, **changes}
        self._folder.commit(
            state, *(_referenced_tables(self._state) - _referenced_tables(state))
        )
        self._state = state


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` for every row.

    Texts of any length are duplicates if they are identical after `normalize_whitespace`; null and empty texts form
    one group. Each group keeps the row with the smallest id, nulls last. Identical rows count as duplicates, and
    exactly one is kept. Other columns are ignored, and empty input returns no rows.
    """
    corpus = Corpus.of(documents)
    groups = corpus.with_ids(
        _compute_duplicate_groups(corpus), doc_id="key", keep_id="keep_key"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("key") == F.col("keep_key")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _compute_duplicate_groups(corpus).filter(F.col("key") != F.col("keep_key"))
    )


def _compute_duplicate_groups(corpus: Corpus) -> DataFrame:
    with staging(corpus.spark) as staging_area:
        return DigestIndex(
            corpus.spark, staging_area.folder("digests"), corpus.ids.count()
        ).insert(corpus.texts)


def _referenced_tables(state: dict) -> set[str]:
    return {*state["contents"], *state["deleted"], *state["filters"]}


def _shard_pruning_predicate(hits: DataFrame) -> Column:
    """Build a scan predicate that selects the shards with hits, or all shards if there are too many to list."""
    shards = [
        shard
        for (shard,) in hits.select("shard")
        .distinct()
        .orderBy("shard")
        .head(_MAX_LISTED_SHARDS + 1)
    ]
    return (
        F.col("shard").isin(shards)
        if len(shards) <= _MAX_LISTED_SHARDS
        else F.lit(True)
    )


def _distinct_digests(entries: DataFrame) -> DataFrame:
    return entries.select("shard", "digest").distinct()


def _cap_duplicate_digests(arrivals: pa.RecordBatch) -> Columns:
    """Keep the first two rows of each run of equal digests, since two are enough to guarantee a filter hit."""
    digests = arrivals["digest"].to_numpy(zero_copy_only=False)
    return arrivals.filter(
        np.concatenate([[True, True], digests[2:] != digests[:-2]])[: len(digests)]
    ).to_pydict()


def _probe_filters(shard: int, stored: CuckooFilter, arrivals: list[bytes]) -> Columns:
    """Return digests that hit the stored filter or a batch-local filter. Misses are added to the batch-local one."""
    seen = CuckooFilter.holding([], room=len(arrivals))
    misses = []
    hits = set()
    for digest in arrivals:
        if digest in stored or digest in seen:
            hits.add(digest)
        else:
            misses.append(digest)
            if not seen.add(digest):
                seen = CuckooFilter.holding(misses, room=len(arrivals))
    return {"shard": [shard] * len(hits), "digest": sorted(hits)}


def _rebuild_filter(stored: pa.Table) -> Iterator[Columns]:
    digests = sorted(stored["digest"].to_pylist())
    yield {
        "shard": stored["shard"][:1],
        "filter": [bytes(CuckooFilter.holding(digests, room=len(digests) // 4))],
    }
