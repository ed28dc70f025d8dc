"""Explicit input schemas. Schema inference is not used, so a bad file cannot change a column's type."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


# The fields of a song catalog record.
SONG_RECORD_SCHEMA = columns(
    num_songs=INT,
    artist_id=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

# The fields of a log event, named as in the source JSON.
EVENT_JSON_SCHEMA = columns(
    artist=TEXT,
    auth=TEXT,
    firstName=TEXT,
    gender=TEXT,
    itemInSession=LONG,
    lastName=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=DOUBLE,
    sessionId=LONG,
    song=TEXT,
    status=LONG,
    ts=LONG,
    userAgent=TEXT,
    userId=TEXT,
)

# The same fields with the lowercase names used in tables.
EVENT_SCHEMA = columns(
    **{field.name.lower(): field.dataType for field in EVENT_JSON_SCHEMA}
)

# An event as stored in the parsed log, with the raw text of a malformed line and the source file's date.
DELIVERED_EVENT_SCHEMA = columns(EVENT_SCHEMA, corrupt_record=TEXT, file_date=DATE)

# One line of a raw file, as stored in a Parquet archive.
ARCHIVED_LINE_SCHEMA = columns(file_path=TEXT, line_no=LONG, line=TEXT)
