"""The checks that a table must pass before it is published: it has rows, and its key is one."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null

log = logging.getLogger(__name__)

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"

KeyedTables = Mapping[str, tuple[DataFrame, Sequence[str]]]


@dataclass(frozen=True)
class KeyCheck:
    """One table's result. `duplicate_keys` is its rows minus its distinct keys."""

    table_name: str
    row_count: int
    duplicate_keys: int
    null_keys: int
    status: str

    @property
    def problems(self) -> list[str]:
        findings = {
            "no rows": self.row_count == 0,
            f"{self.duplicate_keys} duplicate keys": self.duplicate_keys > 0,
            f"{self.null_keys} null keys": self.null_keys > 0,
        }
        return [finding for finding, applies in findings.items() if applies]


class QualityGateError(ValueError):
    """A table failed its check. `checks` holds the tables that passed before it, and itself last."""

    def __init__(self, checks: Sequence[KeyCheck]):
        super().__init__(
            f"{checks[-1].table_name} failed its key check: {', '.join(checks[-1].problems)}"
        )
        self.checks = list(checks)


def build_key_report(tables: KeyedTables) -> DataFrame:
    """One row per table with the fields of `KeyCheck`.

    Null counts as a key value, so the keys 1, 1, null, null hold two duplicates and two null keys.
    """
    return reduce(
        DataFrame.unionByName,
        (_check_table_key(name, rows, key) for name, (rows, key) in tables.items()),
    )


def enforce_keys(tables: KeyedTables) -> list[KeyCheck]:
    """Check all tables in one action, and raise `QualityGateError` at the first that fails."""
    by_name = {
        row.table_name: KeyCheck(**row.asDict())
        for row in build_key_report(tables).collect()
    }
    checks = []
    for name in tables:
        checks.append(check := by_name[name])
        log.info("key check of %s, %d rows: %s", name, check.row_count, check.status)
        if check.status == FAIL:
            raise QualityGateError(checks)
    return checks


def _check_table_key(name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    copies = F.col("count")
    counts = (
        rows.groupBy(*key)
        .count()
        .agg(
            F.zeroifnull(F.sum(copies)).alias("row_count"),
            F.zeroifnull(F.sum(copies - 1)).alias("duplicate_keys"),
            F.zeroifnull(F.sum(F.when(~all_not_null(*key), copies))).alias("null_keys"),
        )
    )
    sound = (
        (F.col("row_count") > 0)
        & (F.col("duplicate_keys") == 0)
        & (F.col("null_keys") == 0)
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        "*",
        F.when(sound, PASS).otherwise(FAIL).alias("status"),
    )
