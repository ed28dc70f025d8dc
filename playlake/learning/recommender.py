"""Recommend unplayed songs to each user with a mixture model over artist communities.

Artists are grouped into communities (the `scene` column) by shared sessions. A song's score is the probability that
the user's next new song is from its community, times its share of that community's listening. All history is used.

The exact top-k is found without scoring every user-song pair. Within a community, and across all communities a user
has never played, the order depends only on popularity, so only the top of each popularity ranking needs scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null
from playlake.learning.affinity import detect_artist_communities
from playlake.learning.holdout import Month, Prediction
from playlake.operators.joins import lookup, broadcast_or_salted_lookup, without
from playlake.operators.ranking import add_global_row_number, top_per_key
from playlake.sources.scratch import checkpoint, stage

_USER_SONG_KEY = ["user_id", "song_id"]

# Prior strength, as a pseudo-count of songs, for smoothing each user's preferences toward the global distribution.
PRIOR_SONGS = 5

_RANKS_PER_ROW = 10_000


def recommend(plays: DataFrame, month: Month, k: int = 10) -> Prediction:
    """Recommend `k` songs per user from plays before `month`, or fewer if not enough unplayed songs remain.

    Metrics are the hit counts in `month` for the recommendations and for a baseline of the most popular unplayed songs.
    """
    matched_df = plays.filter(all_not_null("user_id", "song_id", "start_time"))
    matched_df = stage(
        matched_df.select(
            *_USER_SONG_KEY,
            "artist_id",
            "session_id",
            "start_time",
            "ts",
            "iteminsession",
            "userid",
        )
    )
    user_songs_df = stage(
        _user_songs_with_communities(matched_df.filter(month.follows("start_time")))
    )
    ranked_songs_df = stage(_rank_songs_by_popularity(user_songs_df))
    preferences_df = stage(
        user_songs_df.groupBy("user_id", "scene").agg(F.count("*").alias("songs"))
    )
    user_totals_df = preferences_df.groupBy("user_id").agg(
        F.sum("songs").alias("songs")
    )
    community_stats_df = stage(
        ranked_songs_df.groupBy("scene").agg(
            F.sum("count").alias("volume"), F.min("scene_rank").alias("top")
        )
    )

    unplayed_df = without(
        _select_top_candidates(
            user_totals_df.withColumn("top", F.lit(1)), ranked_songs_df, ["rank"], k
        ),
        user_songs_df,
        _USER_SONG_KEY,
    )
    popular_df = stage(
        top_per_key(
            unplayed_df.select(*_USER_SONG_KEY, "rank", "count"),
            ["user_id"],
            ["rank"],
            k,
            "list_rank",
        )
    )
    user_communities_df = broadcast_or_salted_lookup(
        preferences_df, community_stats_df, ["scene"], by=["user_id"]
    )
    community_songs_df = without(
        _select_top_candidates(
            user_communities_df, ranked_songs_df, ["scene_rank", "scene"], k
        ),
        user_songs_df,
        _USER_SONG_KEY,
    )
    prior = PRIOR_SONGS / max(user_songs_df.count(), 1)
    by_weight = [F.desc("weight"), "rank"]
    community_songs_df = community_songs_df.withColumn(
        "weight", F.col("count") * (F.col("songs") / F.col("volume") + prior)
    )
    # Merging the two candidate lists never lowers a weight, so a song outside both cannot reach the final top-k.
    candidates_df = (
        top_per_key(community_songs_df, ["user_id"], by_weight, k, "list_rank")
        .unionByName(
            popular_df.withColumn("weight", F.col("count") * prior),
            allowMissingColumns=True,
        )
        .groupBy(*_USER_SONG_KEY, "rank")
        .agg(F.max("weight").alias("weight"))
    )
    top_k_df = top_per_key(candidates_df, ["user_id"], by_weight, k, "list_rank")
    score = (F.col("weight") / (F.col("songs") + PRIOR_SONGS)).alias("score")
    recommendations_df = checkpoint(
        lookup(top_k_df, user_totals_df, ["user_id"], "inner").select(
            "user_id", "list_rank", "song_id", score
        )
    )

    holdout_df = (
        matched_df.filter(month.contains("start_time"))
        .select(*_USER_SONG_KEY)
        .distinct()
    )
    metric_inputs = {"hits": recommendations_df, "baseline_hits": popular_df}
    return Prediction(
        recommendations_df,
        {
            name: lookup(df, holdout_df, _USER_SONG_KEY, "semi").count()
            for name, df in metric_inputs.items()
        },
    )


def _user_songs_with_communities(history_df: DataFrame) -> DataFrame:
    """Return each user's distinct songs with their community (`scene`). An isolated artist is its own community."""
    user_songs_df = history_df.select(*_USER_SONG_KEY, "artist_id").distinct()
    joined_df = broadcast_or_salted_lookup(
        user_songs_df,
        stage(detect_artist_communities(history_df)),
        ["artist_id"],
        by=["user_id"],
    )
    return joined_df.select(
        *_USER_SONG_KEY, F.coalesce("community_id", "artist_id").alias("scene")
    )


def _rank_songs_by_popularity(user_songs_df: DataFrame) -> DataFrame:
    """Rank songs by listener `count`. `rank` is overall; `scene_rank` is a global row number sorted by community first."""
    by_popularity = [F.desc("count"), "song_id"]
    ranked_songs_df = add_global_row_number(
        user_songs_df.groupBy("song_id", "scene").count(), by_popularity, "rank"
    )
    return add_global_row_number(
        ranked_songs_df, ["scene", *by_popularity], "scene_rank"
    )


def _select_top_candidates(
    users_df: DataFrame, ranked_songs_df: DataFrame, join_keys: list[str], k: int
) -> DataFrame:
    """Select `songs` + `k` candidates from rank `top` onward, enough to leave `k` after excluding played songs.

    `join_keys` lists the rank column first, followed by any other columns that identify the ranking.
    """
    last_rank = F.col("top") + F.col("songs") + k - 1
    chunk_start = F.col("first")
    ranks_df = (
        users_df.withColumn(
            "first", F.explode(F.sequence("top", last_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "first")
        .withColumn(
            join_keys[0],
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _RANKS_PER_ROW - 1, last_rank)
                )
            ),
        )
    )
    return broadcast_or_salted_lookup(
        ranks_df, ranked_songs_df, join_keys, "inner", by=["user_id"]
    )
