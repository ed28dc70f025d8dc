"""Delete users from the curated tables, either on request or after prolonged inactivity.

The raw zone is not modified, so a later full build restores a user unless they are also deleted there.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import midnight_ms
from playlake.functions.keys import all_not_null
from playlake.operators.joins import broadcast_if_small, lookup
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import ParquetTable

log = logging.getLogger(__name__)


def find_dormant_users(songplays: DataFrame, since: date) -> DataFrame:
    """Return the `user_id` of each user with no play known to have started on or after `since`."""
    recent_play_count = F.count_if(
        F.unix_millis("start_time") >= midnight_ms(since)
    ).alias("recent")
    user_activity = (
        songplays.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(recent_play_count)
    )
    return user_activity.filter(F.col("recent") == 0).select("user_id")


def erase_users(user_ids: DataFrame, *tables: ParquetTable) -> None:
    """Delete all rows whose `user_id` is in `user_ids`, rewriting only the affected partitions."""
    user_ids = broadcast_if_small(checkpoint(user_ids.select("user_id").distinct()))
    for table in tables:
        table.recover()
        target = table.as_stored()
        affected_partitions = target.spec.rows_per_partition(
            lookup(target.read(), user_ids, ["user_id"], "semi")
        )
        if affected_partitions:
            target.rewrite(
                affected_partitions,
                lookup(target.read(affected_partitions), user_ids, ["user_id"], "anti"),
            )
        log.info(
            "erased %d rows from %s", sum(affected_partitions.values()), table.spec.name
        )
