"""Merge-on-read user updates: changes are appended to a change log and compacted once it justifies a rewrite.

The latest play takes precedence, so appending or compacting the same change twice is safe.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from playlake.model.plays import get_latest_user_rows
from playlake.model.specs import USERS_WITH_LINEAGE
from playlake.plans.lake import Lake
from playlake.sources.files import size_in_bytes

USER_CHANGES = replace(USERS_WITH_LINEAGE, name="users_changes")

# Compact only when the change log exceeds this fraction of the table size, to bound write amplification.
COMPACTION_RATIO = 0.5


def read_current_users(lake: Lake) -> DataFrame:
    """Return the users, including lineage columns, with all pending changes applied."""
    return get_latest_user_rows(
        lake.table(USERS_WITH_LINEAGE)
        .read()
        .unionByName(lake.table(USER_CHANGES).read())
    )


def add_user_changes(lake: Lake, updates: DataFrame) -> None:
    """Append each user's latest row from `updates`, which must include lineage. Only compaction reads the users table."""
    users = lake.table(USERS_WITH_LINEAGE)
    changes = lake.table(USER_CHANGES)
    users.recover()
    stored_bytes = size_in_bytes(lake.spark, users.path)
    (changes if stored_bytes else users).append(get_latest_user_rows(updates))
    if size_in_bytes(lake.spark, changes.path) > COMPACTION_RATIO * stored_bytes:
        compact_user_changes(lake)


def compact_user_changes(lake: Lake) -> None:
    """Merge pending changes into the users table so that consumers reading it directly see current data."""
    users = lake.table(USERS_WITH_LINEAGE)
    changes = lake.table(USER_CHANGES)
    users.recover()
    if not changes.read().isEmpty():
        users.rewrite([()], read_current_users(lake))
        changes.overwrite(changes.read([]))
