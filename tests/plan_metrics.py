"""Read runtime metrics from the physical plan of an executed query."""

from pyspark.sql import DataFrame


def sum_plan_metric(
    executed_df: DataFrame, metric_name: str, node_name: str = ""
) -> int:
    """Sum a metric over plan nodes whose name contains ``node_name``. The query must have run with AQE disabled."""
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        plan = stack.pop()
        if node_name in plan.nodeName() and plan.metrics().contains(metric_name):
            total += plan.metrics().apply(metric_name).value()
        stack += [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
    return total
