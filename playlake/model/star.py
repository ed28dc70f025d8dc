"""The full star schema, built from a song catalog and an event log."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import MATCH_KEYS
from playlake.model.plays import (
    ATTRIBUTES,
    TRACK_ATTRIBUTES,
    deduplicate_plays,
    extract_play_events,
    build_songplay_fact,
    build_time_dimension,
    build_user_dimension,
    with_fact_columns,
)
from playlake.model.songs import (
    build_artist_dimension,
    match_tracks,
    max_track_bytes,
    build_song_dimension,
    build_track_lookup,
    with_match_keys,
)
from playlake.model.specs import STAR_TABLES
from playlake.operators.joins import broadcast_if_small, get_broadcast_limit, lookup
from playlake.sources.archive import read_archive
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import TableSpec


@dataclass(frozen=True)
class Star:
    """Derives each table from catalog `records` and log `events` on demand, without publishing it."""

    records: DataFrame
    events: DataFrame

    @classmethod
    def from_archive(
        cls,
        spark: SparkSession,
        data_dir: str,
        records: str = "song_records",
        events: str = "log_events",
    ) -> "Star":
        """Create a `Star` from the named catalog and event tables of the archive in `data_dir`."""
        return cls(
            read_archive(spark, data_dir, records),
            read_archive(spark, data_dir, events),
        )

    @cached_property
    def songs(self) -> DataFrame:
        return build_song_dimension(self.records)

    @cached_property
    def artists(self) -> DataFrame:
        return build_artist_dimension(self.records)

    @cached_property
    def tracks(self) -> DataFrame:
        return build_track_lookup(self.songs, self.artists)

    @cached_property
    def measured_tracks(self) -> DataFrame:
        """The track lookup for repeated joins: eagerly checkpointed, and broadcast if small enough."""
        return broadcast_if_small(checkpoint(self.tracks))

    @cached_property
    def bounded_tracks(self) -> DataFrame:
        """The track lookup for a single join: lazy, and broadcast if its maximum size is within the limit."""
        can_broadcast = max_track_bytes(self.records) <= get_broadcast_limit(
            self.records.sparkSession
        )
        return F.broadcast(self.tracks) if can_broadcast else self.tracks

    @cached_property
    def deliveries(self) -> DataFrame:
        return extract_play_events(self.events)

    @cached_property
    def users(self) -> DataFrame:
        return build_user_dimension(self.events)

    @cached_property
    def time(self) -> DataFrame:
        return build_time_dimension(self.deliveries)

    @cached_property
    def songplays(self) -> DataFrame:
        tracks = self.bounded_tracks
        return build_songplay_fact(
            deduplicate_plays(self.events, to_match=tracks), tracks, self.deliveries
        )

    def tables(self) -> list[tuple[TableSpec, DataFrame]]:
        """Return a (spec, DataFrame) pair for each of the five tables."""
        return list(
            zip(
                STAR_TABLES,
                (self.songs, self.artists, self.users, self.time, self.songplays),
            )
        )

    def plays(self, *attributes: str) -> DataFrame:
        """Return deduplicated plays with only the key, identity columns and requested `attributes`."""
        return deduplicate_plays(self.events, attributes)

    def identified_plays(self, *attributes: str) -> DataFrame:
        """Like `plays`, but with the logged track attributes and the matched song_id and artist_id."""
        plays = deduplicate_plays(
            self.events, (*TRACK_ATTRIBUTES, *attributes), to_match=self.bounded_tracks
        )
        return match_tracks(plays, self.bounded_tracks, demand=self.deliveries)

    def traced_plays(self, tracks: DataFrame, *extra_columns: str) -> DataFrame:
        """Return deduplicated plays joined to `tracks`, with fact and lineage columns plus the log's `extra_columns`."""
        plays = deduplicate_plays(
            self.events, (*ATTRIBUTES, *extra_columns), to_match=tracks
        )
        return with_fact_columns(plays, tracks, self.deliveries)

    def demand(self, *group_by: str) -> DataFrame:
        """Return play counts (`plays`) per logged track and any `group_by` columns, with catalog ids.

        Aggregating before the join avoids skew: a popular track contributes one row per group, not per play.
        """
        play_counts = (
            self.plays(*TRACK_ATTRIBUTES)
            .groupBy(*group_by, *TRACK_ATTRIBUTES)
            .agg(F.count("*").alias("plays"))
        )
        return lookup(with_match_keys(play_counts), self.tracks, MATCH_KEYS).drop(
            *MATCH_KEYS
        )
