"""Artist entity resolution: group artist ids that share credited names and so are probably the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null
from playlake.functions.text import lower_trim
from playlake.operators.components import find_connected_components
from playlake.operators.joins import lookup


def artist_credits(records: DataFrame) -> DataFrame:
    """Return the distinct pairs of `artist_id` and `credit`, the lowercased and trimmed artist name."""
    valid_records = records.filter(all_not_null("artist_id", "artist_name"))
    return valid_records.select(
        "artist_id", lower_trim("artist_name").alias("credit")
    ).distinct()


def resolve_artist_identities(records: DataFrame) -> DataFrame:
    """Group artist ids transitively by shared name, and return each id with its group's lowest id and size."""
    credits = artist_credits(records).filter(F.col("credit") != "")
    # Linking each id to the lowest id with that name is enough, and keeps the edge count linear for 'Various Artists'.
    min_id_by_credit = credits.groupBy("credit").agg(
        F.min("artist_id").alias("first_bearer")
    )
    edges = lookup(credits, min_id_by_credit, ["credit"], nulls_match=True).select(
        "artist_id", "first_bearer"
    )

    artist_ids = (
        records.filter(all_not_null("artist_id")).select("artist_id").distinct()
    )
    with_components = lookup(
        artist_ids,
        find_connected_components(edges).withColumnRenamed("node", "artist_id"),
        ["artist_id"],
    )
    members = with_components.select(
        "artist_id", F.coalesce("lowest", "artist_id").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_id"], nulls_match=True)
