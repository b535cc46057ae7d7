"""Read and write directories of UTF-8 text files as one row per line.

Directories are read recursively, and each file is identified by its relative path. A very large file may be
delivered as numbered part files in a ``file_name=<name>`` subdirectory, which is treated as one logical file.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    when,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.layout import extract_row_index
from tallymill.session import settings
from tallymill.sources.columnar import (
    relative_file_path,
    write_and_reload,
    percent_decode,
)
from tallymill.workspace import materialize, require_safe_overwrite

_BYTE_ORDER_MARK = "\ufeff"
_FILE_PARTITION_PREFIX = "file_name="
# Spark's placeholder for an empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SPLIT_KEY = ["path", "split_start"]
# Sort by path length first, so that part 9 precedes part 10.
_SPLIT_ORDER = ["path_length", *_SPLIT_KEY]
_SPLIT_COLUMNS = ["file_name", *_SPLIT_ORDER]


def load_files(reader: DataFrameReader, folder: str) -> DataFrame:
    """Load all files under ``folder`` recursively, adding each row's source file as ``file_name``."""
    df = reader.load(folder, recursiveFileLookup=True)
    path = relative_file_path(df.sparkSession, folder)
    return df.withColumn("file_name", _logical_file_name(path))


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files into a ``line`` column, for jobs that need neither file names nor line order."""
    return spark.read.text(folder, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files as ``file_name``, ``place`` and ``line``. Lines are terminated by LF, CR or CRLF.

    Large files are read in parallel splits, so line numbers are unknown at scan time. Instead, ``place``
    is a sort key that restores the line order within a file.
    """
    raw_df = load_files(spark.read.format("text"), folder)
    position = struct(
        octet_length("_metadata.file_path").alias("path_length"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row"),
    )
    return raw_df.select(
        "file_name", position.alias("place"), col("value").alias("line")
    )


def filter_lines(lines: DataFrame, condition: Column) -> DataFrame:
    """Materialize the matching lines in a single scan, along with the counts needed to number them.

    Each split's non-matching lines are aggregated into one row at the position of the first, with their count
    as ``n_lines`` and a null ``line``.
    """
    matched_line = when(condition, struct("place.row", "line")).alias("kept")
    grouped = lines.select("file_name", "place.*", matched_line).groupBy(
        *_SPLIT_COLUMNS, "kept"
    )
    line_counts = grouped.agg(count("*").alias("n_lines"), F.min("row").alias("row"))
    position = struct(*_SPLIT_ORDER, "row").alias("place")
    return materialize(
        line_counts.select("file_name", position, "kept.line", "n_lines"),
        "sifted-lines",
    )


def number_lines(filtered_lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` (1-based per file) and ``line`` for the lines matched by `filter_lines`."""
    matched_lines = filtered_lines.filter(col("line").isNotNull()).select(
        "file_name", "place.*", "line"
    )
    return _apply_line_offsets(
        matched_lines.join(_compute_split_offsets(filtered_lines), _SPLIT_KEY)
    )


def archive_lines(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write all lines under ``folder`` to a table of ``file_name``, ``line_no`` and ``line``, and return it.

    The first scan counts the lines in each split, and the second numbers them in their input partitions.
    """
    # Both scans must produce the same splits, even if executors are added or removed between them.
    with settings(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    ):
        lines = read_lines(spark, folder)
        offsets = materialize(
            _compute_split_offsets(filter_lines(lines, lit(False))), "line-shifts"
        )
        return write_and_reload(
            _apply_line_offsets(
                lookup_join(
                    lines.select("file_name", "place.*", "line"), offsets, _SPLIT_KEY
                )
            ),
            output,
        )


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per input split, with its partition ID, size and row count."""
    splits = spark.read.text(folder, recursiveFileLookup=True).select(
        spark_partition_id().alias("partition_no"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_block_length").alias("n_bytes"),
    )
    return splits.groupBy(*splits.columns).agg(count("*").alias("n_rows"))


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Overwrite ``folder`` with text files containing one line per row."""
    require_safe_overwrite(df.sparkSession, folder)
    lines = df.select(
        line.alias("line"),
        extract_row_index(monotonically_increasing_id()).alias("row"),
    )
    # Readers strip a file's leading byte order mark (BOM), so prepend another if the first line starts with one.
    has_leading_bom = (col("row") == 0) & col("line").startswith(_BYTE_ORDER_MARK)
    escaped_line = when(
        has_leading_bom, concat(lit(_BYTE_ORDER_MARK), "line")
    ).otherwise(col("line"))
    lines.select(escaped_line.alias("value")).write.mode("overwrite").text(folder)


def _logical_file_name(path: Column) -> Column:
    """Return the logical file name for a percent-encoded path. Partition directory names are double-encoded."""
    last_two_segments = substring_index(path, "/", -2)
    parent_path = left(path, length(path) - length(last_two_segments))
    name = substr(
        substring_index(last_two_segments, "/", 1), lit(len(_FILE_PARTITION_PREFIX) + 1)
    )
    name = replace(name, lit(_HIVE_DEFAULT_PARTITION), lit(""))
    return (
        when(
            ~(
                last_two_segments.startswith(_FILE_PARTITION_PREFIX)
                & path.contains("/")
            ),
            percent_decode(path),
        )
        .when(~path.contains("%"), concat(parent_path, name))
        .otherwise(
            concat(percent_decode(parent_path), percent_decode(percent_decode(name)))
        )
    )


def _compute_split_offsets(filtered_lines: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from row IDs to line numbers.

    The per-file running sum covers only one row per split, so no task has to process a whole file.
    """
    splits = filtered_lines.select("file_name", "place.*", "n_lines").groupBy(
        *_SPLIT_COLUMNS
    )
    split_sizes = splits.agg(
        F.sum("n_lines").alias("n_lines"), F.min("row").alias("first_row")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*_SPLIT_ORDER)
    )
    return split_sizes.select(
        *_SPLIT_KEY,
        (cumulative_lines - col("n_lines") - col("first_row") + 1).alias("shift")
    )


def _apply_line_offsets(lines_with_offsets: DataFrame) -> DataFrame:
    return lines_with_offsets.select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line"
    )
