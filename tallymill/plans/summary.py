"""Summarize a query's expensive operators from its ``explain`` output, without executing it."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.reporting import capture_stdout


@dataclass(frozen=True)
class PlanSummary:
    """The joins, exchanges, sorts and scans in a physical plan. Filters and columns have one entry per file scan."""

    joins: list[str]
    shuffles: int
    broadcasts: int
    sorts: int
    bucketed_scans: int
    pushed_filters: list[str]
    read_columns: list[str]


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query's initial plan in the given ``DataFrame.explain`` mode."""
    # Explain a fresh copy, because a query that has already run would also print its final adaptive plan.
    return capture_stdout(lambda: df.select("*").explain(mode=mode))


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the operators in the query's physical plan."""
    plan_text = get_plan_text(df)
    operators = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    return PlanSummary(
        joins=[
            operator
            for operator in operators
            if operator.endswith("Join") or operator == "CartesianProduct"
        ],
        shuffles=operators.count("Exchange"),
        broadcasts=operators.count("BroadcastExchange"),
        sorts=operators.count("Sort"),
        bucketed_scans=plan_text.count("\nBucketed: true"),
        pushed_filters=re.findall(r"^PushedFilters: \[(.*)\]", plan_text, re.MULTILINE),
        read_columns=re.findall(r"^ReadSchema: struct<(.*)>", plan_text, re.MULTILINE),
    )
