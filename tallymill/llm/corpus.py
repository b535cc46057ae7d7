"""Corpus table schemas, bounded sampling, and document helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from tallymill.sources.tables import read_parquet_with_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_UNIFORM_HASH_BITS = 53


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a corpus table, optionally selecting only the given columns."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, name), SCHEMAS[name], *columns
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    Several copies of each batch are held outside the executor heap, and Spark's default limit is 64 MB.
    """
    spark.conf.set(ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, "8MB"))


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Only duplicate rows share one."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def hash_to_uniform(seed: int | str, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _UNIFORM_HASH_BITS)
        / 2**_UNIFORM_HASH_BITS
    )


def bounded_sample(
    documents: DataFrame, max_rows: int, fraction: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, in an order independent of partitioning.

    Sampling is uniform unless ``fraction`` gives a per-row sampling probability.
    """
    probability = (
        lit(max_rows / max(documents.count(), 1)) if fraction is None else fraction
    )
    sample_hash = hash_to_uniform("sample", "doc_id")
    return (
        documents.filter(sample_hash < probability)
        .orderBy(sample_hash / probability, *documents.columns)
        .limit(max_rows)
    )


def cumulative_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Appending one sum at a time would copy the array once per element. Instead, each pass doubles the
    stride, so the number of passes is logarithmic in the array length.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values.cast("array<bigint>"), scan_step)
