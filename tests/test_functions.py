"""Test column expressions against plain Python reference results."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from playlake.functions.edits import pieces, probe_hashes
from playlake.functions.instants import (
    HOUR_MS,
    calendar_parts,
    epoch_ms_to_timestamp,
    week_start,
)
from playlake.functions.keys import integer_id, match_keys, all_not_null, stable_id
from playlake.functions.text import blank_to_null, lower_trim
from tests.rows import make_df, to_epoch_ms


def evaluate(spark, expression, data_type: str, values) -> dict:
    return dict(
        make_df(spark, [(value,) for value in values], f"value {data_type}")
        .select("value", expression)
        .collect()
    )


def test_integer_id_accepts_only_32_bit_integers(spark):
    expected = {
        "5": 5,
        "05": 5,
        " 5\t": 5,
        "+5": 5,
        "-2147483648": -(2**31),
        "0000000000007": 7,
    }
    expected |= dict.fromkeys(
        [
            "2147483648",
            "12.7",
            "1e2",
            "guest-7",
            "",
            "-",
            "5 5",
            "\u00a05",
            "\u0665",
            None,
        ]
    )
    assert evaluate(spark, integer_id(F.col("value")), "string", expected) == expected


def test_stable_id_skips_null_parts_with_their_separator(spark):
    ids = evaluate(
        spark, stable_id(F.lit(12), "value", F.lit(99)), "bigint", [30, None]
    )
    assert ids == {
        30: sha256(b"12|30|99").hexdigest(),
        None: sha256(b"12|99").hexdigest(),
    }


def test_duration_key_uses_decimal_half_up_rounding(spark):
    expected = {1.005: 1.01, 215.004: 215.0, 215.006: 215.01, -1.005: -1.01, None: None}
    assert (
        evaluate(
            spark,
            match_keys(F.lit(""), F.lit(""), "value")["duration_key"],
            "double",
            expected,
        )
        == expected
    )


def test_only_ascii_spaces_are_trimmed(spark):
    expected = {" Bay ": "Bay", "  ": None, "\t": "\t", "\u00a0": "\u00a0", None: None}
    assert evaluate(spark, blank_to_null("value"), "string", expected) == expected
    assert evaluate(spark, lower_trim("value"), "string", [" ÖDE\t "]) == {
        " ÖDE\t ": "öde\t"
    }


def test_all_not_null_treats_nan_as_non_null(spark):
    assert (
        make_df(spark, [(float("nan"),), (None,)], "value double")
        .filter(all_not_null("value"))
        .count()
        == 1
    )


def test_epoch_ms_to_timestamp_is_exact_and_null_when_out_of_range(spark):
    min_ms = to_epoch_ms("0001-01-01")
    max_ms = to_epoch_ms("9999-12-31T23:59:59") + 999
    expected = {
        value: value
        for value in (
            min_ms,
            -1,
            to_epoch_ms("2004-03-01") + 123,
            to_epoch_ms("2039-05-05") + 1,
            max_ms,
        )
    }
    expected |= dict.fromkeys([min_ms - 1, max_ms + 1, 2**63 - 1, None])
    assert (
        evaluate(
            spark,
            F.unix_millis(epoch_ms_to_timestamp(F.col("value"))),
            "bigint",
            expected,
        )
        == expected
    )


def test_calendar_parts_use_utc(spark):
    def get_expected_parts(epoch_ms: int) -> tuple:
        dt = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)
        monday = dt.date() - timedelta(dt.weekday())
        return (
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.weekday(),
            monday,
        )

    starts = [to_epoch_ms(day) for day in ("1969-12-25", "2024-02-22", "2026-12-24")]
    values = [
        start + hours * HOUR_MS - offset_ms
        for start, hours, offset_ms in product(starts, range(400), (0, 1))
    ]
    parts = F.struct(
        *calendar_parts(epoch_ms_to_timestamp(F.col("value"))).values(),
        week_start(epoch_ms_to_timestamp(F.col("value"))),
    )
    assert evaluate(spark, parts, "bigint", values) == {
        value: get_expected_parts(value) for value in values
    }


def test_probe_hashes_match_all_strings_within_edit_distance_two(spark):
    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), ("", "🎵"), (0, 1))
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    titles = ["harbouré lights"[:length] for length in range(15)]
    pairs = {
        (title, two_edits)
        for title in titles
        for one_edit in generate_single_edits(title)
        for two_edits in generate_single_edits(one_edit)
    }
    pairs_df = make_df(spark, list(pairs), "title string, heard string")
    assert (
        pairs_df.filter(
            ~F.arrays_overlap(pieces(F.col("title")), probe_hashes(F.col("heard")))
        ).collect()
        == []
    )
