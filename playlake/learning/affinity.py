"""Artist, song and user affinity. The catalog has no genres, so affinity is inferred from sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null
from playlake.operators.communities import detect_communities
from playlake.operators.cooccurrence import find_top_similar_items
from playlake.operators.joins import lookup
from playlake.operators.pagerank import pagerank
from playlake.operators.similar_sets import find_similar_sets
from playlake.reports.sessions import SESSION, matched_sequence, transitions
from playlake.sources.scratch import checkpoint


def closest_artists(
    songplays: DataFrame, size: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top `size` related artists for each artist, ranked by Jaccard similarity of their sessions."""
    similar_df = find_top_similar_items(
        songplays.filter(all_not_null("artist_id", *SESSION)),
        SESSION,
        "artist_id",
        size,
        min_shared,
    )
    return similar_df.toDF(
        "artist_id",
        "related_rank",
        "related_artist_id",
        "shared_sessions",
        "similarity",
    )


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Return every artist played in a session, with its community's id (the lowest artist id) and size.

    The edge weight between two artists is the number of sessions in which they are played consecutively. Unlike
    all pairs within a session, these edges grow at most linearly with plays, and a looped playlist counts once.
    """
    pair_cols = ("artist_id", "next.artist_id")
    endpoints = F.least(*pair_cols).alias("first"), F.greatest(*pair_cols).alias(
        "second"
    )
    edges_df = checkpoint(
        matched_sequence(plays)
        .select(*SESSION, *endpoints)
        .distinct()
        .groupBy("first", "second")
        .count()
    )
    labels_df = detect_communities(
        edges_df.filter(F.col("first") != F.col("second"))
    ).withColumnRenamed("node", "artist_id")

    artists_df = edges_df.select(
        F.explode(F.array("first", "second")).alias("artist_id")
    ).distinct()
    members_df = lookup(artists_df, labels_df, ["artist_id"]).withColumn(
        "label", F.coalesce("label", "artist_id")
    )
    communities_df = members_df.groupBy("label").agg(
        F.min("artist_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup(members_df, communities_df, ["label"], nulls_match=True).drop("label")


def compute_song_pagerank(plays: DataFrame) -> DataFrame:
    """Compute each song's PageRank over the observed song-to-song transitions, accurate to within 1%."""
    return pagerank(transitions(plays).drop("transitions")).withColumnRenamed(
        "node", "song_id"
    )


def twin_listeners(
    songplays: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Find all user pairs whose song sets have a similarity of at least `threshold`, a sign of streaming fraud."""
    user_songs_df = songplays.filter(all_not_null("user_id", "song_id")).select(
        "user_id", "song_id"
    )
    return find_similar_sets(user_songs_df, threshold, min_songs).toDF(
        "user_a", "user_b", "shared_songs", "similarity"
    )
