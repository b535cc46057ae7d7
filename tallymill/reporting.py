"""Logging helpers for jobs: row previews, schemas, query plans and counts.

Everything is logged at INFO level to the ``tallymill`` logger, which the CLI prints.
"""

import io
import logging
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

log = logging.getLogger("tallymill")


def show_rows(title: str, df: DataFrame, n_rows: int = 20) -> None:
    """Log the first ``n_rows`` rows without truncation. They are computed only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s", title, capture_stdout(lambda: df.show(n_rows, truncate=False))
        )


def show_schema(title: str, df: DataFrame) -> None:
    """Log the DataFrame's schema."""
    log.info("%s:\n%s", title, df.schema.treeString())


def show_plan(title: str, df: DataFrame, mode: str = "extended") -> None:
    """Log the DataFrame's query plan."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", title, capture_stdout(lambda: df.explain(mode=mode)))


def capture_stdout(action: Callable[[], None]) -> str:
    """Run the action and return what it prints to stdout."""
    with redirect_stdout(io.StringIO()) as buffer:
        action()
    return buffer.getvalue()
