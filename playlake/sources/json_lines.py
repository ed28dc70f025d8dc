"""Batch and streaming JSON Lines readers with explicit schemas.

Spark's JSON file reader preserves the raw text of a non-string value read into a string field. However, it only
parses the fields a query selects, so whether a line counts as malformed would depend on the query. Passing all
fields through a generator prevents column pruning without the cost of caching the log.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playlake.sources.schemas import (
    EVENT_SCHEMA,
    EVENT_JSON_SCHEMA,
    SONG_RECORD_SCHEMA,
    TEXT,
    columns,
)

Reader = DataFrameReader | DataStreamReader

CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Split on line feeds only, so a stray carriage return does not break a record in two.
LINE_READER_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_json_objects(
    reader: Reader, paths: str | list[str], schema: StructType, **metadata_cols: Column
) -> DataFrame:
    """Read one row per JSON object, validating every field in `schema` and appending `metadata_cols`.

    The raw text of a malformed line is returned in `CORRUPT_RECORD_COLUMN`.
    """
    read_schema = columns(schema, **{CORRUPT_RECORD_COLUMN: TEXT})
    parsed_df = (
        reader.schema(read_schema)
        .options(**LINE_READER_OPTIONS, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
        .json(paths)
    )
    fields = F.inline(F.array(F.struct(*read_schema.names)))
    records_df = parsed_df.select(
        fields, *(column.alias(name) for name, column in metadata_cols.items())
    )
    return records_df.filter(
        F.isnull(CORRUPT_RECORD_COLUMN) | F.col(CORRUPT_RECORD_COLUMN).rlike(r"\S")
    )


def read_songs(reader: Reader, paths: str | list[str]) -> DataFrame:
    """Read one song catalog record per JSON object in the files under `paths`.

    A type mismatch nulls only the affected field. An unparseable line yields an all-null record, which
    later fails the artists key check, so a corrupt catalog is never published.
    """
    return read_json_objects(reader, paths, SONG_RECORD_SCHEMA).drop(
        CORRUPT_RECORD_COLUMN
    )


def read_events(
    reader: Reader, paths: str | list[str], **metadata_cols: Column
) -> DataFrame:
    """Read one event per JSON object under `paths`, lowercasing field names and appending `metadata_cols`.

    A line with invalid syntax or a type mismatch yields a row with null event fields and the raw text
    in `corrupt_record`.
    """
    fields = (
        F.when(F.isnull(CORRUPT_RECORD_COLUMN), F.col(name))
        for name in EVENT_JSON_SCHEMA.names
    )
    events_df = read_json_objects(
        reader, paths, EVENT_JSON_SCHEMA, **metadata_cols
    ).select(*fields, CORRUPT_RECORD_COLUMN, *metadata_cols)
    return events_df.toDF(*EVENT_SCHEMA.names, "corrupt_record", *metadata_cols)
