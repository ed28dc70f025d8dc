"""Builders for small test inputs. All names, places and songs are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.model.star import Star
from playlake.sources.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_JSON_SCHEMA,
    SONG_RECORD_SCHEMA,
)


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO date or timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_song_record(**overrides) -> dict:
    return {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": 59.9,
        "artist_longitude": 10.7,
        "artist_location": "Northport",
        "artist_name": "The Tides",
        "song_id": "S1",
        "title": "Harbour Lights",
        "duration": 215.0,
        "year": 1998,
        **overrides,
    }


def make_event(**overrides) -> dict:
    return {
        "artist": "The Tides",
        "auth": "Logged In",
        "firstname": "Robin",
        "gender": "X",
        "iteminsession": 0,
        "lastname": "Marsh",
        "length": 215.0,
        "level": "free",
        "location": "Eastfield",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.7e12,
        "sessionid": 30,
        "song": "Harbour Lights",
        "status": 200,
        "ts": to_epoch_ms("2026-09-14T08:30"),
        "useragent": "Player/1.0",
        "userid": "12",
        "corrupt_record": None,
        "file_date": date(2026, 9, 14),
        **overrides,
    }


def make_event_json(**overrides) -> str:
    event = make_event(**overrides)
    return json.dumps({name: event[name.lower()] for name in EVENT_JSON_SCHEMA.names})


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows: list, schema: StructType | str):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_song_records_df(spark, *rows: dict):
    return make_df(spark, list(rows), SONG_RECORD_SCHEMA)


def make_tracks_df(spark, *rows: dict):
    return Star(make_song_records_df(spark, *rows), make_events_df(spark)).tracks


def make_events_df(spark, *rows: dict):
    return make_df(spark, list(rows), DELIVERED_EVENT_SCHEMA)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def list_parquet_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. File names are unique to each write."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
