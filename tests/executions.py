"""Capture the plans Spark executed, including the writes and checkpoints inside a job."""

from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action run in the block."""

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    plans = []
    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield plans
    for execution in iter_executions():
        if execution.executionId() <= baseline_id:
            break
        plans.insert(0, execution.physicalPlanDescription())
