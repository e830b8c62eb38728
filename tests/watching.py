"""Capture executed query plans and their metrics from Spark's SQL status store."""

from collections import namedtuple
from contextlib import contextmanager

Node = namedtuple("Node", "name description rows")


@contextmanager
def watching(spark):
    """Yield a list that is filled on exit with each executed plan's nodes. No other queries may run concurrently."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in as_java(store.executionsList())
        }

    def to_plan_node(node, values):
        ids = [
            metric.accumulatorId()
            for metric in as_java(node.metrics())
            if metric.name() == "number of output rows"
        ]
        return Node(
            node.name(),
            node.desc(),
            sum(int(values.get(key, "0").replace(",", "")) for key in ids),
        )

    previous_ids = get_execution_ids()
    yield plans
    for exec_id in get_execution_ids() - previous_ids:
        values = {
            entry.getKey(): entry.getValue()
            for entry in as_java(store.executionMetrics(exec_id)).entrySet()
        }
        plans.append(
            [
                to_plan_node(node, values)
                for node in as_java(store.planGraph(exec_id).allNodes())
            ]
        )


def count_join_output_rows(plans):
    """Return the total number of output rows across all joins."""
    row_count = sum(node.rows for plan in plans for node in plan if "Join" in node.name)
    assert row_count > 0
    return row_count


def count_column_scans(column, plans):
    """Count the scans of a column. Range partitioning runs its input twice, once to sample its bounds."""
    return sum(
        1 + any("rangepartitioning" in other.description for other in plan)
        for plan in plans
        for node in plan
        if node.name.startswith("Scan") and column in node.description
    )
