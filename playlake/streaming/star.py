"""Streaming updates to the songplays fact table and the user dimension.

A play may be redelivered after an unbounded delay, which rules out watermark-based deduplication.
The stored tables serve as the state instead, using the same idempotent steps as the batch loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.keys import all_not_null
from playlake.model.plays import (
    deduplicate_plays,
    extract_play_events,
    select_user_rows,
)
from playlake.model.specs import SONGPLAYS_WITH_LINEAGE, USERS_WITH_LINEAGE
from playlake.plans.lake import Lake
from playlake.plans.loads import find_missing_plays
from playlake.plans.user_changes import add_user_changes
from playlake.sources.scratch import staging
from playlake.streaming.runner import start


def maintain_songplays(
    events: DataFrame,
    lake: Lake,
    tracks: DataFrame | None = None,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Append each play to `SONGPLAYS_WITH_LINEAGE` on first arrival and drop any redeliveries.

    Plays are matched to `tracks`, which defaults to the lake's tracks at query start.
    """
    fact_table = lake.table(SONGPLAYS_WITH_LINEAGE)
    fact_table.require_columns()
    tracks = lake.tracks() if tracks is None else tracks

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        plays = deduplicate_plays(batch_df, earliest_file_wins=True, to_match=tracks)
        with staging(lake.spark) as stage:
            fact_table.append(
                find_missing_plays(
                    fact_table, plays, tracks, stage, extract_play_events(batch_df)
                )
            )

    return start(
        events.writeStream.foreachBatch(process_batch),
        lake.root,
        SONGPLAYS_WITH_LINEAGE.name,
        every,
    )


def maintain_users(
    events: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Upsert into `USERS_WITH_LINEAGE`. Every delivery is considered, so arrival order does not matter.

    Each batch is stored as change records, which `read_current_users` merges on read and compaction
    applies to the base table.
    """
    lake.table(USERS_WITH_LINEAGE).require_columns()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_user_changes(
            lake,
            select_user_rows(extract_play_events(batch_df)).filter(
                all_not_null("user_id")
            ),
        )

    return start(
        events.writeStream.foreachBatch(process_batch),
        lake.root,
        USERS_WITH_LINEAGE.name,
        every,
    )
