"""Builders for small test archives and raw zones. All data, including the malformed lines, is synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from playlake.functions.instants import DAY_MS, MINUTE_MS
from playlake.sources.archive import ARCHIVE_TABLES
from tests.rows import (
    make_arrow_table,
    make_event,
    make_event_json,
    to_epoch_ms,
    make_song_record,
    write_lines,
)

# Low-cardinality columns, so that keys collide and every tie-break is exercised.
TITLES = [
    "Tide",
    "tide",
    " Tide ",
    "Tides",
    "Ride",
    "",
    " ",
    "Té ",
    "Ж🎵",
    "Harbour Lights",
    "Harbor Light",
    None,
]
NAMES = ["Ebb", "ebb ", "Flow", "Öde", "Reef", "Kelp", "Surf", "", None]
DURATIONS = [
    1.005,
    1.01,
    180.0,
    180.004,
    180.006,
    182.0,
    178.0,
    184.5,
    0.0,
    float("nan"),
    None,
]
USER_IDS = [
    "1",
    "01",
    " 1\t",
    "+2",
    "2",
    "3",
    "4",
    "5",
    "-6",
    "guest-7",
    "1.7",
    "3000000000",
    "",
    " ",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    7,
    2**63 - 1,
    -(2**63),
    to_epoch_ms("1500-03-01"),
    to_epoch_ms("2004-02-29T23:59:59.999"),
    to_epoch_ms("2039-01-01"),
]
TRUNCATED_LINE = '{"page": "NextSong", "ts": 17'
MALFORMED_LINES = [
    "",
    "  ",
    "404",
    "null",
    "{}",
    "[]",
    TRUNCATED_LINE,
    " WARN lost\t3 bytes ",
]


def write_raw_zone(root: Path) -> Path:
    songs = [
        make_song_record(),
        make_song_record(song_id="S2", title="Undertow", year=0),
    ]
    write_lines(root / "song_data/A/B/C/songs.json", *map(json.dumps, songs))
    september_lines = [
        make_event_json(),
        make_event_json(),
        make_event_json(page="Home"),
        TRUNCATED_LINE,
    ]
    write_lines(root / "log_data/2026/09/2026-09-14-events.json", *september_lines)
    october_lines = [
        make_event_json(ts=to_epoch_ms("2026-10-02"), level="paid"),
        make_event_json(ts=to_epoch_ms("2026-10-02"), userid="13", song="Hum"),
    ]
    write_lines(root / "log_data/2026/10/2026-10-02-events.json", *october_lines)
    return root


def write_archive(output_dir: Path, **tables: list) -> str:
    """Write every archive table as Parquet. Omitted tables are written empty."""
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_archive(output_dir: Path, seed: int) -> str:
    """Write an archive with many nulls, ties, duplicates, extreme values and plays on calendar boundaries."""
    rng = random.Random(seed)
    valid_songs = [
        make_song_record(
            song_id=f"K{n}",
            artist_id=f"B{n % 14}",
            artist_name=f"Act {n % 14}",
            title=f"Song {n % 20}",
            year=n,
        )
        for n in range(24)
    ]
    catalog = [*valid_songs, *(_make_edge_case_record(rng) for _ in range(90))]
    updates = [*valid_songs[:3], *(_make_edge_case_record(rng) for _ in range(50))]
    events = _make_log_events(
        rng,
        catalog + updates + valid_songs * 6,
        1500,
        ["2026-09-01", "2026-10-01", "2026-11-02", "2026-12-01"],
    )
    later_events = _make_log_events(
        rng, catalog + updates, 150, ["2026-12-01", "2027-01-01"]
    ) + rng.sample(events, 80)
    increment = [
        {**_make_redelivery(rng, row), "file_date": date(2027, 1, rng.randint(1, 2))}
        for row in later_events
    ]
    # IDs omit null key columns, so these two plays have the same ID in different partitions.
    events.append(make_event(userid="77", sessionid=None, ts=44))
    increment.append(
        make_event(userid="77", sessionid=44, ts=None, file_date=date(2027, 1, 1))
    )

    start_times = [to_epoch_ms("2026-11-29") + n * 200 * MINUTE_MS for n in range(30)]
    plays = [
        make_event_json(
            ts=ts, userid=rng.choice(["1", 2]), song=f"Song {n}", artist="Act 3"
        )
        for n, ts in enumerate(start_times)
    ]
    repairable = [
        make_event_json(
            status="200", ts=to_epoch_ms("2026-11-29"), userid=user, level=level
        )
        for user in "12"
        for level in ("b", "a")
    ]
    unrepairable = [
        make_event_json(status="OK"),
        make_event_json(ts="17.5"),
        make_event_json(iteminsession=1.5, status="200"),
    ]
    log_lines = [
        *plays,
        *plays[:4],
        f"[{plays[0]}, {make_event_json()}]",
        *MALFORMED_LINES * 2,
        *repairable,
        *unrepairable,
    ]
    song_lines = [
        *map(json.dumps, valid_songs),
        json.dumps(make_song_record(year="1999")),
        json.dumps(valid_songs[:2]),
        "",
    ]
    return write_archive(
        output_dir,
        song_records=catalog + catalog[::7],
        song_updates=updates,
        log_events=events,
        log_increment=increment,
        song_lines=_assign_lines_to_files(
            rng, song_lines, ["song_data/A/B/C/s.json", "song_data/top.json"]
        ),
        log_lines=_assign_lines_to_files(
            rng, log_lines, ["log_data/2026/11/a.json", "log_data/2026/12/b.json"]
        ),
        song_backfill=_assign_lines_to_files(
            rng, [json.dumps({**valid_songs[9], "year": 3})], ["song_data/Z/s.json"]
        ),
        log_backfill=_assign_lines_to_files(
            rng, [make_event_json(ts=5), "{"], ["log_data/2026/09/c.json"]
        ),
    )


def _make_edge_case_record(rng: random.Random) -> dict:
    return make_song_record(
        artist_id=rng.choice([*(f"A{n}" for n in range(12)), "", None]),
        artist_latitude=rng.choice([1.5, -2.0, None]),
        artist_longitude=rng.choice([3.0, None]),
        artist_location=rng.choice(["Cove", " Cove", "Bay", "", "  ", None]),
        artist_name=rng.choice(NAMES),
        song_id=rng.choice([*(f"S{n}" for n in range(60)), "", None]),
        title=rng.choice(TITLES),
        duration=rng.choice(DURATIONS),
        year=rng.choice([1989, 1990, 2001, 2**31 - 1, 0, -1, None]),
    )


def _make_log_events(
    rng: random.Random, catalog: list[dict], num_events: int, base_dates: list[str]
) -> list[dict]:
    rows = []
    for _ in range(num_events):
        track = rng.choice(catalog)
        base_date = rng.choice(base_dates)
        day_offset = rng.choice([0, 0, 0, 1, 2, 7, -30])
        ts = (
            to_epoch_ms(base_date)
            + day_offset * DAY_MS
            + rng.randint(-9, 9) * 15 * MINUTE_MS
            + rng.choice([0, 0, 0, 1])
        )
        rows.append(
            make_event(
                artist=rng.choice([track["artist_name"]] * 6 + [rng.choice(NAMES)]),
                song=rng.choice([track["title"]] * 6 + [rng.choice(TITLES)]),
                length=rng.choice([track["duration"]] * 6 + [rng.choice(DURATIONS)]),
                firstname=rng.choice(["Robin", "Sam", None]),
                iteminsession=rng.choice([0, 1, -1, None]),
                level=rng.choice(["free", "free", "paid", "paid", "Paid", None]),
                location=rng.choice(["Eastfield", " eastfield", "Westmoor", " ", None]),
                page=rng.choice(
                    ["NextSong"] * 12 + ["Upgrade", "ConfirmUpgrade", "nextsong", None]
                ),
                sessionid=rng.choice([ts // DAY_MS, ts // (45 * MINUTE_MS), 7, None]),
                ts=rng.choice([ts] * 12 + [rng.choice(EDGE_CASE_TIMESTAMPS)]),
                userid=rng.choice(
                    [*USER_IDS, str(rng.randint(10, 40)), str(rng.randint(10, 40))]
                ),
                corrupt_record=rng.choice([None] * 40 + ["{cut off", ""]),
                file_date=date.fromisoformat(base_date)
                + timedelta(day_offset + rng.choice([0, 0, 0, 3, 4, 40, -1])),
            )
        )
    return rows + [
        _make_redelivery(rng, row) for row in rng.choices(rows, k=num_events // 3)
    ]


def _make_redelivery(rng: random.Random, row: dict) -> dict:
    overrides = rng.choice(
        [
            {},
            {"level": "paid"},
            {"level": None},
            {"song": "Tide"},
            {"useragent": "A"},
            {"auth": ""},
        ]
    )
    return {
        **row,
        **overrides,
        "file_date": row["file_date"] + timedelta(rng.choice([0, 1, 60])),
    }


def _assign_lines_to_files(
    rng: random.Random, lines: list[str], paths: list[str]
) -> list[tuple]:
    return [
        (rng.choice(paths), line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]
