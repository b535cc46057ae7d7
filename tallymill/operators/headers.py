"""Attach each file's header to its lines without grouping the lines by file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, regexp_count

from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize


@dataclass(frozen=True)
class Headers:
    """Header lines for a set of files: the most common header (``usual``) and any per-file ``exceptions``.

    Exported files almost always share a header, so only the exceptions need to be joined to the lines.
    This avoids shuffling the lines even when the full file list is too large to broadcast.
    """

    usual: str
    exceptions: DataFrame | None

    @classmethod
    def of(cls, lines_df: DataFrame, filtered_df: DataFrame | None = None) -> "Headers":
        """Detect headers in a DataFrame with ``file_name``, ``line`` and either ``line_no`` or ``place``.

        If ``filtered_df`` is provided and retains every file's first line, ``lines_df`` is not rescanned.
        """
        headers_df = _get_header_lines(lines_df if filtered_df is None else filtered_df)
        nulls_first_order = [col("header").isNotNull(), desc("count"), "header"]
        top_headers = [
            row.header
            for row in headers_df.groupBy("header")
            .count()
            .orderBy(*nulls_first_order)
            .take(2)
        ]
        if None in top_headers and filtered_df is not None:
            return cls.of(lines_df)
        default_header, *other_headers = top_headers or [""]
        if not other_headers:
            return cls(default_header, None)
        return cls(
            default_header,
            materialize(
                headers_df.filter(col("header") != default_header), "unusual-headers"
            ),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a ``header`` column to a DataFrame that has a ``file_name`` column."""
        if self.exceptions is None:
            return df.withColumn("header", lit(self.usual))
        return lookup_join(df, self.exceptions, ["file_name"], "left").fillna(
            self.usual, ["header"]
        )

    def most_commas(self) -> int:
        """Return the maximum number of commas in any header."""
        if self.exceptions is None:
            return self.usual.count(",")
        return max(
            self.usual.count(","),
            self.exceptions.agg(F.max(regexp_count("header", lit(",")))).first()[0],
        )


def _get_header_lines(lines_df: DataFrame) -> DataFrame:
    if "line_no" in lines_df.columns:
        return lines_df.groupBy("file_name").agg(
            min_by("line", "line_no").alias("header")
        )
    first_split_df = lines_df.filter(col("place.split_start") == 0)
    return first_split_df.groupBy("file_name").agg(
        min_by("line", "place").alias("header")
    )
