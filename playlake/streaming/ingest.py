"""Streaming ingestion of raw log files into a typed table and the quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.instants import (
    MONTH_COLUMNS,
    epoch_ms_to_timestamp,
    month_parts,
)
from playlake.model.plays import is_well_formed
from playlake.plans.lake import Lake
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.schemas import EVENT_SCHEMA, INT, columns
from playlake.sources.tables import TableSpec
from playlake.streaming.runner import start

EVENTS = TableSpec(
    "events", columns(EVENT_SCHEMA, year=INT, month=INT), partition_by=MONTH_COLUMNS
)


def ingest_events(
    events: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Append the well-formed events of a parsed stream to `EVENTS` and quarantine the malformed lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = batch_df.persist()
        try:
            # Duplicate rows are retained, so a replayed batch is detected by its ID rather than its contents.
            valid_events = parsed.filter(is_well_formed()).withColumns(
                month_parts(epoch_ms_to_timestamp(F.col("ts")))
            )
            lake.table(EVENTS).append_once(valid_events, f"batch {batch_id}")
            lake.quarantine.add_part(
                extract_malformed_lines(parsed), f"batch-{batch_id}"
            )
        finally:
            parsed.unpersist()

    return start(
        events.writeStream.foreachBatch(process_batch), lake.root, EVENTS.name, every
    )
