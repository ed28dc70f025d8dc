"""Helpers for starting streaming jobs and replaying an archived log through them."""

from collections.abc import Callable
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlake.sources.archive import list_delivery_dates
from playlake.sources.files import join_path
from playlake.sources.scratch import COMPACT_PARQUET_OPTIONS, make_scratch_path


def start(
    writer: DataStreamWriter, root: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query checkpointed under `root`, resuming from the checkpoint if one exists.

    If `every` gives a trigger interval, such as '5 minutes', the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join_path(root, "_progress", name))
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate; if one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    events: DataFrame, run_job: Callable[[DataFrame], None], num_deliveries: int = 3
) -> None:
    """Replay an archived log through a streaming job, simulating a backfill.

    The log is written to a new landing directory in up to `num_deliveries` chunks of whole days, oldest first.
    After each write, `run_job` is called with a stream over that directory and must process all available data.
    """
    spark = events.sparkSession
    landing_dir = make_scratch_path(spark, "inbox")
    delivery_dates = list_delivery_dates(events)
    for chunk_dates in batched(
        delivery_dates, max(1, ceil(len(delivery_dates) / num_deliveries))
    ):
        delivery = events.filter(
            F.col("file_date").between(chunk_dates[0], chunk_dates[-1])
        )
        delivery.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            join_path(landing_dir, chunk_dates[0].isoformat())
        )
        run_job(
            spark.readStream.schema(events.schema).parquet(
                landing_dir, recursiveFileLookup=True
            )
        )
