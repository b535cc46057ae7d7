"""Inspect the optimized logical plan of a SQL query without executing it."""

import re

from pyspark.sql import DataFrame, SparkSession

_FILTER_NODE_PATTERN = re.compile(
    r"^[ :+-]*Filter (.*?)(?=^[ :]*[:+]- )", re.MULTILINE | re.DOTALL
)


class QueryPlan:
    """The optimized logical plan of a SQL query, given the session's current views, statistics and config."""

    def __init__(self, spark: SparkSession, request: str):
        state = spark._jsparkSession.sessionState()
        skip_execution = getattr(
            spark._jvm, "org.apache.spark.sql.execution.CommandExecutionMode"
        ).SKIP()
        self._spark = spark
        self._plan = state.executePlan(
            state.sqlParser().parsePlan(request), skip_execution
        ).optimizedPlan()
        # Spark indexes plan nodes, including those in subqueries, by their line in the tree string.
        self._drawing = self._plan.treeString()

    def filtered_columns(self) -> set[str]:
        """Return the lowercase names of all columns used in filter predicates, including derived columns."""
        predicates = " ".join(_FILTER_NODE_PATTERN.findall(self._drawing))
        return set(re.findall(r"(\w+)#\d", predicates.lower()))

    def broadcast_sides(self) -> list[DataFrame]:
        """Return the join inputs that have a broadcast hint, after filtering and column pruning."""
        plan_to_dataset = getattr(
            self._spark._jvm, "org.apache.spark.sql.classic.Dataset"
        ).ofRows
        return [
            DataFrame(plan_to_dataset(self._spark._jsparkSession, side), self._spark)
            for join in self._joins()
            for side, hint in [
                (join.left(), join.hint().leftHint()),
                (join.right(), join.hint().rightHint()),
            ]
            if "strategy=broadcast" in hint.toString()
        ]

    def estimated_join_rows(self) -> int | None:
        """Return the estimated row count of the outermost join, or None if there is no join or no statistics."""
        for join in self._joins()[:1]:
            if (row_count := join.stats().rowCount()).isDefined():
                return int(str(row_count.get()))
        return None

    def _joins(self) -> list:
        nodes = (self._plan.apply(index) for index in range(self._drawing.count("\n")))
        return [
            node for node in nodes if node is not None and node.nodeName() == "Join"
        ]
