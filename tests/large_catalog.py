"""A synthetic archive, and a session whose broadcast limit allows short hash lists but not the archive's catalog."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

from playlake.model.specs import PLAY_KEY
from playlake.operators import ranking
from playlake.operators.joins import BROADCAST_LIMIT_KEY
from tests.archives import write_archive
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import make_event, to_epoch_ms, make_song_record


def make_constrained_session(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "2000")
    return session


def write_catalog_archive(output_dir: Path) -> str:
    """Write 600 plays across three months, ten redelivered with a different song, plus an increment for each feed."""

    def make_play(n: int, month: int, **overrides) -> dict:
        day = date(2026, month, 3)
        key = {
            "ts": to_epoch_ms(day.isoformat()) + n,
            "userid": str(n % 20),
            "sessionid": n % 40,
            "iteminsession": n,
        }
        return make_event(
            **{**key, "song": str(n * n % 71), "file_date": day, **overrides}
        )

    songs = [
        make_song_record(song_id=f"S{n}", title=str(n), artist_id=f"A{n % 5}")
        for n in range(70)
    ]
    events = [make_play(n, (8, 9, 12)[n % 3]) for n in range(600)]
    events += [
        make_play(n, 8, song="1", file_date=date(2026, 9, 3)) for n in range(0, 30, 3)
    ]
    events += [
        make_play(0, 8, ts=None, sessionid=7),
        make_play(0, 8, ts=7, sessionid=None),
        make_play(3, 8, iteminsession=None),
    ]
    increment = [
        *(make_play(n, 11) for n in range(60)),
        make_play(1, 9, level="paid"),
        make_play(4, 9),
    ]
    return write_archive(
        output_dir,
        song_records=songs[:56],
        song_updates=songs[56:],
        log_events=events,
        log_increment=increment,
    )


def measure_dedup_shuffle(spark, archive: str, query) -> tuple[int, list[tuple]]:
    """Run `query` and return the row count of its largest play deduplication shuffle, along with its result."""
    top_per_key, row_counts = ranking.top_per_key, []

    def top_per_key_spy(df, keys, *args):
        if keys == PLAY_KEY:
            row_counts.append(df.count())
        return top_per_key(df, keys, *args)

    with patch.object(ranking, "top_per_key", top_per_key_spy):
        result = to_sorted_tuples(query(make_constrained_session(spark), archive))
    return max(row_counts), result


def assert_only_redeliveries_are_ranked(spark, output_dir: Path, query) -> None:
    archive = write_catalog_archive(output_dir)
    ranked_count, result = measure_dedup_shuffle(spark, archive, query)
    assert result and ranked_count < 100
    assert_same_rows(result, to_sorted_tuples(query(spark, archive)))
