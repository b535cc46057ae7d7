"""Tokenization and word count jobs."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    posexplode,
    size,
    substring_index,
)

from tallymill.functions.text import has_content, split_at_spaces, split_normalized
from tallymill.operators.groups import (
    estimate_list_bytes,
    validate_list_sizes,
    collect_sorted_lists,
    collect_sorted_chunks,
)
from tallymill.operators.layout import get_planned_partition_count, ensure_parallelism
from tallymill.operators.ordering import top_n
from tallymill.reporting import log, show_rows
from tallymill.session import size_in_bytes
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import archive_lines, read_text, write_lines
from tallymill.workspace import materialize, new_scratch_path


def explode_words(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one ``word`` row per occurrence of a normalized word."""
    return df.select(explode(split_normalized(col(text_col))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``word`` as ``n``."""
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_count(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the space-separated words in text files without normalization, and write "word => n" lines.

    Returns the counts parsed from the written output.
    """
    output = output or new_scratch_path(spark, "word-count")
    words = read_text(spark, folder).select(
        explode(split_at_spaces(col("line"))).alias("word")
    )
    write_lines(count_words(words), concat_ws(" => ", "word", "n"), output)
    word_col = substring_index("line", " ", 1)
    count_col = substring_index("line", " ", -1)
    return read_text(spark, output).select(
        word_col.alias("word"), count_col.cast("bigint").alias("n")
    )


def words_by_frequency(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    spread_to: int = 4,
    reduce_to: int = 2,
    max_row_size: str = "1GB",
) -> DataFrame:
    """Count the normalized words in text files and collect them into one row per frequency.

    Writes ``counts`` and ``by_frequency``. The list of words that occur once grows with the corpus. The job fails
    if a list exceeds ``max_row_size``; use `word_frequency_parts` in that case. Also logs the planned partition
    counts after ``repartition(spread_to)`` and then ``coalesce(reduce_to)``, without executing either.
    """
    output = output or new_scratch_path(spark, "words-by-frequency")
    words = explode_words(read_text(spark, folder), "line")
    observation = Observation()
    counts = write_and_reload(
        count_words(words).observe(
            observation, estimate_list_bytes("word").alias("bytes")
        ),
        f"{output}/counts",
    )
    frequencies = counts.withColumnRenamed("n", "frequency")
    if (observation.get.get("bytes") or 0) > size_in_bytes(max_row_size):
        validate_list_sizes(
            frequencies, "frequency", "word", size_in_bytes(max_row_size)
        )
    word_lists = collect_sorted_lists(frequencies, ["frequency"], "word", "words")
    frequency_groups = write_and_reload(
        word_lists.withColumn("n_words", size("words").cast("bigint")),
        f"{output}/by_frequency",
    )

    show_rows("Some words", words, 10)
    show_rows("Some word counts", counts, 10)
    show_rows(
        "The highest frequencies", frequency_groups.orderBy(desc("frequency")), 10
    )
    repartitioned = words.repartition(spread_to)
    coalesced = repartitioned.coalesce(reduce_to)
    log.info(
        "Word partitions: %d spread, %d reduced",
        get_planned_partition_count(repartitioned),
        get_planned_partition_count(coalesced),
    )
    return frequency_groups


def word_frequency_parts(
    spark: SparkSession, folder: str, *, words_per_part: int = 1000
) -> DataFrame:
    """Group the normalized words in text files by frequency into numbered chunks of bounded size, sorted bytewise."""
    counts = materialize(
        count_words(explode_words(read_text(spark, folder), "line")), "counts"
    )
    return collect_sorted_chunks(
        counts.withColumnRenamed("n", "frequency"),
        "frequency",
        "word",
        "words",
        words_per_part,
    )


def text_files_copy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy the lines of text files to another folder losslessly and return the reloaded lines."""
    output = output or new_scratch_path(spark, "text-copy")
    write_lines(read_text(spark, folder), col("line"), output)
    return read_text(spark, output)


def text_files_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store text or CSV files as a table of numbered lines, the input format for jobs that read archived files."""
    return archive_lines(spark, folder, output or new_scratch_path(spark, "archive"))


def non_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines containing only spaces and control characters. The remaining lines are not trimmed."""
    return read_table(spark, data_dir, "text_lines").filter(has_content(col("line")))


def spaced_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each space-separated word, without normalization, with its line number and position in the line."""
    return _explode_words_with_position(
        read_table(spark, data_dir, "text_lines"), split_at_spaces(col("line"))
    )


def normalized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized word with its line number and position in the line."""
    return _explode_words_with_position(
        read_table(spark, data_dir, "text_lines"), split_normalized(col("line"))
    )


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the normalized words in whole, multi-line documents."""
    return count_words(
        explode_words(
            ensure_parallelism(read_table(spark, data_dir, "documents", "text")), "text"
        )
    )


def top_words(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Rank the most frequent normalized words, breaking ties by bytewise word order."""
    counts = count_words(
        explode_words(read_table(spark, data_dir, "text_lines"), "line")
    )
    return top_n(counts, [desc("n"), "word"], count)


def _explode_words_with_position(lines: DataFrame, words_col: Column) -> DataFrame:
    exploded = lines.select(
        "file_name", "line_no", posexplode(words_col).alias("index", "word")
    )
    return exploded.select(
        "file_name", "line_no", (col("index") + 1).alias("word_no"), "word"
    )


NON_BLANK_LINES_SQL = r"""
SELECT file_name, line_no, line FROM text_lines WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
"""

SPACED_WORDS_SQL = """
SELECT file_name, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (
    SELECT *, regexp_split_to_array(rtrim(line, ' '), ' +') AS words
    FROM text_lines WHERE NOT regexp_full_match(line, ' +')
)
"""

_NORMALIZED_LIST_SQL = r"""
list_filter(
    list_transform(
        regexp_split_to_array({text}, '[ \t\n\x0B\f\r]+'),
        lambda piece: regexp_replace(lower(piece), '[^a-z0-9]', '', 'g')
    ),
    lambda word: word <> ''
)
"""

NORMALIZED_WORDS_SQL = f"""
SELECT file_name, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT *, {_NORMALIZED_LIST_SQL.format(text="line")} AS words FROM text_lines)
"""

LINE_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS n FROM ({NORMALIZED_WORDS_SQL}) GROUP BY word"
)

NORMALIZED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_NORMALIZED_LIST_SQL.format(text="text")}) AS word FROM documents)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS position, word, n
FROM ({LINE_WORD_COUNTS_SQL}) ORDER BY position LIMIT 10
"""
