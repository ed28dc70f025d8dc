"""Test that models outperform simple baselines on a holdout month without data leakage."""

import random
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from playlake.functions.instants import HOUR_MS, MINUTE_MS
from playlake.learning import queries
from playlake.learning.affinity import detect_artist_communities
from playlake.learning.holdout import Month, read_model_metrics
from playlake.learning.recommender import PRIOR_SONGS
from playlake.model.star import Star
from tests.archives import write_archive
from tests.comparing import assert_same_rows, select, to_sorted_tuples
from tests.rows import make_event, to_epoch_ms, make_song_record

CUTOFF = to_epoch_ms("2026-12-01")
BEFORE_CUTOFF_FILTER = "start_time < '2026-12-01'"
DECEMBER_FILTER = "(year = 2026 AND month = 12)"

PREDICTION_QUERIES = [
    queries.recommend_songs,
    queries.predict_churn,
    queries.predict_upgrade,
    queries.forecast_hourly_plays,
]


def area_under_curve(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def reported(spark, model: str) -> dict[str, float]:
    """Return the metrics stored by the latest run of `model`."""
    rows = (
        read_model_metrics(spark)
        .filter(f"model = '{model}' AND {DECEMBER_FILTER}")
        .orderBy("measured_at")
        .collect()
    )
    return {row.metric: row.value for row in rows}


def assert_reported_ranking_metrics(
    spark, model: str, probabilities, baseline_scores, labels
) -> None:
    auc_metrics = {
        "auc": area_under_curve(probabilities, labels),
        "baseline_auc": area_under_curve(baseline_scores, labels),
    }
    expected = {
        **auc_metrics,
        "mean_probability": np.mean(probabilities),
        "true_share": np.mean(labels),
    }
    assert reported(spark, model) == pytest.approx(expected, abs=0.001)


def get_songs_by_user(data_dir: str, period_filter: str) -> dict[int, set[str]]:
    rows = select(
        data_dir,
        f"""SELECT user_id, list(song_id) FROM ${{fact_songplays}}
            WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND {period_filter} GROUP BY user_id""",
    )
    return {user: set(songs) for user, songs in rows}


def get_validated_recommendations(
    spark, data_dir: str, history: dict[int, set[str]]
) -> dict[int, set[str]]:
    """Return recommended songs by user, asserting that each list is complete, ranked and excludes played songs."""
    catalog = set().union(*history.values())
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        to_sorted_tuples(queries.recommend_songs(spark, data_dir))
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() == {
        user for user, played_songs in history.items() if played_songs != catalog
    }
    for user, entries in recommendations.items():
        ranks, songs, scores = map(list, zip(*entries))
        unplayed_songs = catalog - history[user]
        assert ranks == list(range(1, min(10, len(unplayed_songs)) + 1))
        assert len(unplayed_songs.intersection(songs)) == len(songs)
        assert scores == sorted(scores, reverse=True)
    return {
        user: {song for _, song, _ in entries}
        for user, entries in recommendations.items()
    }


@pytest.fixture(scope="module")
def genre_archive(tmp_path_factory):
    """Write an archive whose sessions mostly stay within one of three genres, given by the first letter of each ID."""
    rng = random.Random(5)
    songs_by_genre = {
        genre: [f"{genre}{artist}{n}" for artist in range(6) for n in range(3)]
        for genre in "xyz"
    }
    records = [
        make_song_record(
            song_id=song, title=song, artist_id=song[:2], artist_name=song[:2]
        )
        for genre in songs_by_genre
        for song in songs_by_genre[genre]
    ]
    events = []
    for session in range(150):
        for item in range(8):
            song = rng.choice(
                songs_by_genre[
                    "xyz"[session % 3] if rng.random() < 0.95 else rng.choice("xyz")
                ]
            )
            events.append(
                make_event(
                    sessionid=session, ts=item * MINUTE_MS, song=song, artist=song[:2]
                )
            )
    return write_archive(
        tmp_path_factory.mktemp("genres"), song_records=records, log_events=events
    )


def test_month_arithmetic_crosses_year_boundaries():
    assert (Month(2026, 12).plus(1), Month(2026, 1).plus(-13)) == (
        Month(2027, 1),
        Month(2024, 12),
    )


def test_recommendations_outperform_popularity_baseline(spark, large_archive):
    history = get_songs_by_user(large_archive, BEFORE_CUTOFF_FILTER)
    holdout = get_songs_by_user(large_archive, DECEMBER_FILTER)
    listener_counts = Counter(
        song for played_songs in history.values() for song in played_songs
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: set(
            islice((song for song in ranked_songs if song not in played_songs), 10)
        )
        for user, played_songs in history.items()
    }

    def count_hits(recommendations: dict[int, set[str]]) -> int:
        return sum(
            len(songs & holdout.get(user, set()))
            for user, songs in recommendations.items()
        )

    model_hits = count_hits(
        get_validated_recommendations(spark, large_archive, history)
    )
    assert model_hits > 1.2 * count_hits(baseline)
    assert reported(spark, "recommend_songs") == {
        "hits": model_hits,
        "baseline_hits": count_hits(baseline),
    }


def test_recommendations_are_top_scoring_unplayed_songs(spark, sample_archive):
    plays = Star.from_archive(spark, sample_archive).identified_plays()
    plays = plays.filter(
        f"ts < {CUTOFF} AND user_id IS NOT NULL AND song_id IS NOT NULL AND start_time IS NOT NULL"
    )
    community_by_artist = dict(
        detect_artist_communities(plays).select("artist_id", "community_id").collect()
    )
    community_by_song = {
        song: community_by_artist.get(artist, artist)
        for song, artist in plays.select("song_id", "artist_id").collect()
    }
    history = get_songs_by_user(sample_archive, BEFORE_CUTOFF_FILTER)
    listener_counts = Counter(
        song for played_songs in history.values() for song in played_songs
    )
    community_totals = Counter(map(community_by_song.get, listener_counts.elements()))

    def get_top_scores(user: int, played_songs: set[str]) -> list[tuple]:
        user_community_counts = Counter(map(community_by_song.get, played_songs))
        prior = PRIOR_SONGS / listener_counts.total()
        weights = (
            listener_counts[song]
            * (
                user_community_counts[community_by_song[song]]
                / community_totals[community_by_song[song]]
                + prior
            )
            for song in community_by_song.keys() - played_songs
        )
        top_weights = sorted(weights, reverse=True)[:10]
        return [
            (user, rank, weight / (len(played_songs) + PRIOR_SONGS))
            for rank, weight in enumerate(top_weights, 1)
        ]

    expected = [
        row
        for user, played_songs in history.items()
        for row in get_top_scores(user, played_songs)
    ]
    assert_same_rows(
        to_sorted_tuples(
            queries.recommend_songs(spark, sample_archive).drop("song_id")
        ),
        expected,
    )


def test_recommendation_lists_are_full_unless_catalog_is_exhausted(
    spark, awkward_archive
):
    get_validated_recommendations(
        spark, awkward_archive, get_songs_by_user(awkward_archive, BEFORE_CUTOFF_FILTER)
    )


def test_churn_model_is_calibrated_and_outperforms_recency_baseline(
    spark, large_archive
):
    ground_truth = select(
        large_archive,
        f"""SELECT user_id, count(*) FILTER ({BEFORE_CUTOFF_FILTER}) AS plays, max(ts) FILTER ({BEFORE_CUTOFF_FILTER}), NOT bool_or({DECEMBER_FILTER})
            FROM ${{identified_plays}} WHERE user_id IS NOT NULL GROUP BY user_id HAVING plays > 0""",
    )
    predictions = to_sorted_tuples(queries.predict_churn(spark, large_archive))
    assert [row[:3] for row in predictions] == [row[:3] for row in ground_truth]
    probabilities = [row[3] for row in predictions]
    churned = [row[3] for row in ground_truth]
    assert area_under_curve(probabilities, churned) > area_under_curve(
        [-row[2] for row in ground_truth], churned
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.05)
    assert_reported_ranking_metrics(
        spark,
        "predict_churn",
        probabilities,
        [-row[2] for row in ground_truth],
        churned,
    )


def test_upgrade_model_is_calibrated_and_outperforms_offer_views_baseline(
    spark, large_archive
):
    ground_truth = select(
        large_archive,
        f"""WITH latest AS (
                SELECT DISTINCT ON (user_id) user_id, level FROM ${{identified_plays}} WHERE {BEFORE_CUTOFF_FILTER}
                ORDER BY ts DESC, sessionid DESC, iteminsession DESC, firstname, lastname, gender, level
            ), offers AS (
                SELECT user_id, count(DISTINCT ts) AS views FROM ${{identified_events}}
                WHERE page = 'Upgrade' AND corrupt_record IS NULL AND {BEFORE_CUTOFF_FILTER} GROUP BY user_id
            ), payers AS (SELECT DISTINCT user_id FROM ${{identified_plays}} WHERE level = 'paid' AND {DECEMBER_FILTER})
            SELECT user_id, coalesce(views, 0), payers.user_id IS NOT NULL
            FROM latest LEFT JOIN offers USING (user_id) LEFT JOIN payers USING (user_id)
            WHERE user_id IS NOT NULL AND level = 'free'""",
    )
    predictions = to_sorted_tuples(queries.predict_upgrade(spark, large_archive))
    assert [row[:2] for row in predictions] == [row[:2] for row in ground_truth]
    probabilities = [row[2] for row in predictions]
    upgraded = [row[2] for row in ground_truth]
    assert area_under_curve(probabilities, upgraded) > area_under_curve(
        [row[1] for row in ground_truth], upgraded
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(upgraded), abs=0.03)
    assert_reported_ranking_metrics(
        spark,
        "predict_upgrade",
        probabilities,
        [row[1] for row in ground_truth],
        upgraded,
    )


def test_forecast_outperforms_previous_month_mean(spark, large_archive):
    hourly_counts_sql = "SELECT date_trunc('hour', start_time), count(*) FROM ${clean_plays} GROUP BY ALL"
    counts = dict(select(large_archive, hourly_counts_sql))
    forecast = dict(
        to_sorted_tuples(queries.forecast_hourly_plays(spark, large_archive))
    )
    assert list(forecast) == list(range(CUTOFF, to_epoch_ms("2027-01-01"), HOUR_MS))
    actual = np.array([counts.get(hour, 0) for hour in forecast])
    november_mean = np.mean(
        [
            counts.get(hour, 0)
            for hour in range(to_epoch_ms("2026-11-01"), CUTOFF, HOUR_MS)
        ]
    )
    assert np.linalg.norm(actual - list(forecast.values())) < 0.9 * np.linalg.norm(
        actual - november_mean
    )
    rmse_values = [
        np.sqrt(np.mean((actual - predicted) ** 2))
        for predicted in (list(forecast.values()), november_mean)
    ]
    assert reported(spark, "forecast_hourly_plays") == pytest.approx(
        dict(zip(("rmse", "baseline_rmse"), rmse_values))
    )


def test_forecast_uses_full_play_history(spark, tmp_path):
    archive = write_archive(
        tmp_path, log_events=[make_event(ts=to_epoch_ms("2026-03-03T05:10"))]
    )
    hours = [
        hour
        for hour, plays in to_sorted_tuples(
            queries.forecast_hourly_plays(spark, archive)
        )
        if plays
    ]
    assert hours == [
        to_epoch_ms(f"2026-12-{day:02}T05:00") for day in (1, 8, 15, 22, 29)
    ]


@pytest.mark.parametrize("archive", ["large_archive", "awkward_archive"])
def test_segment_inertia_does_not_exceed_largest_share_baseline(
    request, spark, archive
):
    data_dir = request.getfixturevalue(archive)
    daypart_shares_sql = ", ".join(
        f"avg((hour(start_time) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    expected = np.array(
        select(
            data_dir,
            f"SELECT user_id, {daypart_shares_sql} FROM ${{listener_plays}} GROUP BY user_id",
        )
    )
    actual = np.array(to_sorted_tuples(queries.listener_segments(spark, data_dir)))
    assert actual[:, :5] == pytest.approx(expected)
    shares = expected[:, 1:]

    def compute_inertia(labels) -> float:
        return sum(
            shares[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assert set(actual[:, 5]) <= {0, 1, 2, 3}
    assert (
        compute_inertia(actual[:, 5]) <= compute_inertia(shares.argmax(axis=1)) + 1e-9
    )


def test_artist_communities_match_genres(spark, genre_archive):
    expected = [
        (f"{genre}{artist}", f"{genre}0", 6) for genre in "xyz" for artist in range(6)
    ]
    assert (
        to_sorted_tuples(queries.artist_communities(spark, genre_archive)) == expected
    )


def test_song_flow_rank_matches_exact_pagerank(spark, awkward_archive):
    transitions = select(
        awkward_archive,
        "SELECT from_song_id, to_song_id, probability FROM ${song_transitions}",
    )
    songs = sorted({song for transition in transitions for song in transition[:2]})
    coefficients = np.identity(len(songs))
    for source, target, probability in transitions:
        coefficients[songs.index(target), songs.index(source)] -= 0.85 * probability
    exact_scores = np.linalg.solve(coefficients, np.ones(len(songs)))
    scores = dict(queries.song_flow_rank(spark, awkward_archive).collect())
    assert scores == pytest.approx(
        dict(zip(songs, exact_scores / exact_scores.sum())), rel=0.01
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_predictions_ignore_events_at_or_after_cutoff(
    spark, awkward_archive, tmp_path, query
):
    table_paths = (
        Path(awkward_archive, f"{name}.parquet")
        for name in ("song_records", "log_events")
    )
    records, events = (pq.read_table(path).to_pylist() for path in table_paths)
    training_events = [row for row in events if (row["ts"] or 0) < CUTOFF]
    training_archive = write_archive(
        tmp_path, song_records=records, log_events=training_events
    )
    expected = to_sorted_tuples(query(spark, training_archive))
    assert expected
    assert_same_rows(to_sorted_tuples(query(spark, awkward_archive)), expected)
