"""Helpers for inspecting Spark's executed physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def executed_nodes(df: DataFrame) -> list:
    """Run a query and return its executed plan nodes. A reused shuffle appears once."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        for inputs in (node.children(), node.subqueries()):
            stack += [inputs.apply(index) for index in range(inputs.size())]
    return nodes


def executed_plan(df: DataFrame) -> str:
    return "\n".join(node.simpleString(100) for node in executed_nodes(df))


def rows_scanned(df: DataFrame, column: str) -> int:
    """Run a query and return the total row count of the scans that read ``column``."""
    scans = [node for node in executed_nodes(df) if node.nodeName().startswith("Scan")]
    matching_scans = [scan for scan in scans if column in scan.schema().fieldNames()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of every query and write in the block."""

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList(
            max(status_store.executionsCount() - 1, 0), 1
        )
        return 0 if latest.isEmpty() else latest.head().executionId() + 1

    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    first_execution_id = get_next_execution_id()
    yield plans
    for execution in map(
        status_store.execution, range(first_execution_id, get_next_execution_id())
    ):
        if execution.isDefined():
            plans.append(
                re.split(
                    "== Initial Plan ==|\n\n", execution.get().physicalPlanDescription()
                )[0]
            )


def rows_shuffled(plans: list[str]) -> list[int]:
    """Return the row count of each shuffle in the recorded plans, to three significant digits."""
    return [
        int(float(count))
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", "\n".join(plans)
        )
    ]
