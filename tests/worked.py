"""A small synthetic song catalog and play event helpers for tests with hand-computed results."""

from hashlib import sha256

from tests.rows import make_event, to_epoch_ms, make_song_record

# Songs are named after their artist: x1 and x2 are by X.
CATALOG = [
    make_song_record(
        song_id=song,
        title=song,
        artist_id=song[0].upper(),
        artist_name=song[0],
        duration=100.0,
        year=year,
    )
    for song, year in (("x1", 1990), ("x2", 1999), ("y1", 2000), ("z1", 0))
]


def at(event_time: str) -> int:
    """Return epoch milliseconds for a date or time in 2026, such as '09-14' (a Monday) or '09-14T08:30'."""
    return to_epoch_ms(f"2026-{event_time}")


def make_play_event(
    user_id: object, song: str, event_time: str | None = "09-14", **overrides
) -> dict:
    """Build a play event, defaulting to session 1 and the free level. Songs not in the catalog stay unmatched."""
    fields = {
        "userid": str(user_id),
        "song": song,
        "artist": song[0],
        "length": 100.0,
        "ts": event_time and at(event_time),
    }
    return make_event(**{**fields, "sessionid": 1, **overrides})


def make_play_id(*parts: object) -> str:
    return sha256("|".join(map(str, parts)).encode()).hexdigest()
