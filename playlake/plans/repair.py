"""Recover plays from lines that were quarantined only because of quoted numeric values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from playlake.functions.keys import all_of
from playlake.model.plays import deduplicate_plays
from playlake.model.specs import PLAY_KEY
from playlake.operators.joins import prefilter_by_keys, without
from playlake.plans.lake import Lake
from playlake.sources.json_lines import CORRUPT_RECORD_COLUMN, read_json_objects
from playlake.sources.quarantine import Quarantine
from playlake.sources.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    EVENT_JSON_SCHEMA,
    LONG,
    TEXT,
    columns,
)
from playlake.sources.scratch import checkpoint, make_scratch_path
from playlake.sources.tables import TableSpec

RECOVERED_PLAYS = TableSpec("recovered_plays", EVENT_SCHEMA, PLAY_KEY)

_STRING_EVENT_SCHEMA = columns(**dict.fromkeys(EVENT_JSON_SCHEMA.names, TEXT))

# Patterns for integers and general numbers, following the JSON grammar.
_NUMBER_PATTERNS = {
    LONG: r"\A-?(0|[1-9][0-9]*)\z",
    DOUBLE: r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
}


def is_repairable(line: Column) -> Column:
    """Return true if the line is a single JSON object whose numeric fields are all valid, quoted or not."""
    parsed = F.from_json(
        line,
        columns(_STRING_EVENT_SCHEMA, **{CORRUPT_RECORD_COLUMN: TEXT}),
        {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )

    def is_valid(record: Column) -> Column:
        field_values = [
            (record[field.name], field.dataType) for field in EVENT_JSON_SCHEMA
        ]
        all_castable = all_of(
            value.isNull() | _try_cast_numeric(value, data_type).isNotNull()
            for value, data_type in field_values
        )
        return (
            record.isNotNull() & record[CORRUPT_RECORD_COLUMN].isNull() & all_castable
        )

    # Bind the struct to a lambda variable so the line is parsed once instead of once per field.
    return F.exists(F.array(parsed), is_valid)


def replay_quarantine(lake: Lake, events: DataFrame) -> Quarantine:
    """Write repairable plays that are missing from the well-formed `events` to `RECOVERED_PLAYS`.

    The original quarantine is not modified, so the replay can be rerun. Return a second quarantine,
    stored alongside it, containing only the lines that still need manual review.
    """
    lines = checkpoint(
        lake.quarantine.read().withColumn("repairable", is_repairable(F.col("line")))
    )
    repaired_events = checkpoint(
        _parse_repairable_lines(lines.filter("repairable").select("line"))
    )
    existing_plays = deduplicate_plays(
        prefilter_by_keys(events, repaired_events, PLAY_KEY), ()
    )
    lake.table(RECOVERED_PLAYS).overwrite(
        without(deduplicate_plays(repaired_events), existing_plays, PLAY_KEY)
    )
    unrepairable = Quarantine(lake.spark, f"{lake.quarantine.path}_unrepairable")
    unrepairable.replace(lines.filter(~F.col("repairable")))
    return unrepairable


def _parse_repairable_lines(lines: DataFrame) -> DataFrame:
    """Parse repairable lines into events via staging files, as only the file reader preserves strings verbatim."""
    staging_path = make_scratch_path(lines.sparkSession, "repairable")
    lines.write.text(staging_path)
    typed_columns = (
        _try_cast_numeric(F.col(field.name), field.dataType).alias(field.name.lower())
        for field in EVENT_JSON_SCHEMA
    )
    return read_json_objects(
        lines.sparkSession.read, staging_path, _STRING_EVENT_SCHEMA
    ).select(*typed_columns, F.col(CORRUPT_RECORD_COLUMN).alias("corrupt_record"))


def _try_cast_numeric(value: Column, data_type: DataType) -> Column:
    return (
        F.when(value.rlike(_NUMBER_PATTERNS[data_type]), value.try_cast(data_type))
        if data_type in _NUMBER_PATTERNS
        else value
    )
