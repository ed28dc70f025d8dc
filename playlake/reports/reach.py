"""Approximate distinct listeners per artist, using mergeable sketches to avoid rescanning the fact table for totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null
from playlake.sources.schemas import BINARY, INT, LONG, TEXT, columns
from playlake.sources.tables import TableSpec

ARTIST_SKETCHES = TableSpec(
    "artist_sketches",
    columns(artist_id=TEXT, year=INT, month=INT, plays=LONG, sketch=BINARY),
    key=("artist_id", *MONTH_COLUMNS),
    partition_by=MONTH_COLUMNS,
)


def build_monthly_sketches(songplays: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of listeners for each artist and month.

    A sketch has 2**`precision` registers. The default uses at most 8 KB and has a standard error of 1.1%.
    """
    return (
        songplays.filter(all_not_null("artist_id", "user_id", "start_time"))
        .groupBy("artist_id", *MONTH_COLUMNS)
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", precision).alias("sketch"),
        )
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Return play counts and estimated listeners per artist and `period` (a month such as '2026-09', or 'all')."""
    monthly_sketches = sketches.select(
        "artist_id",
        F.format_string("%04d-%02d", *MONTH_COLUMNS).alias("period"),
        "plays",
        "sketch",
    )
    all_time_sketches = sketches.groupBy("artist_id", F.lit("all").alias("period")).agg(
        F.sum("plays").alias("plays"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        monthly_sketches.unionByName(all_time_sketches)
        .withColumn("listeners", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
