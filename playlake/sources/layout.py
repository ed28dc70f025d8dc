"""Custom repartitioning that controls exactly which rows each task writes."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_key_position(keys: Sequence[str], key_values: Iterable[tuple]) -> Column:
    """Return the 1-based position of a row's integer or date `keys` in `key_values`, or 0 if not found."""
    encoded_keys = "".join("/".join(map(str, value)) + ". " for value in key_values)
    row_key = F.concat_ws(
        "/", *(F.nvl(F.col(name).cast("string"), F.lit(str(None))) for name in keys)
    )
    return F.array_position(
        F.split(F.lit(encoded_keys), " "), F.concat(row_key, F.lit("."))
    ).cast("int")


def deal(
    rows: DataFrame, keys: Sequence[str], tasks: Mapping[tuple, int], lot: Column
) -> DataFrame:
    """Repartition `rows` so that each value of the integer or date `keys` gets dedicated tasks.

    `tasks` maps each key value to its task count, and `lot` is the salt that spreads its rows across them.
    Hash partitioning would let a small group share tasks with a large one and be split along with it.
    """
    position = find_key_position(keys, tasks)
    *first_task_ids, num_tasks = accumulate(tasks.values(), initial=0)
    offset = F.pmod(lot, F.element_at(F.lit(list(tasks.values())), position))
    # Add the task ID as a column, so columns used only to compute it can be pruned before the shuffle.
    assigned_df = rows.withColumn(
        "_task", F.element_at(F.lit(first_task_ids), position) + offset
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")
