"""Size checks that guard every join with an in-memory build side.

Sizes are measured rather than estimated, because compressed file size is a poor proxy for uncompressed size.
Spark's estimate is used only to reject a clearly oversized table without scanning it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NullType,
    StringType,
    StructField,
    VariantType,
)

from tallymill.operators.layout import compute_bucket_id
from tallymill.session import get_shuffle_partitions, size_in_bytes

BROADCAST_LIMIT = "spark.tallymill.broadcastLimit"
HASH_PARTITION_LIMIT = "spark.tallymill.hashPartitionLimit"

_DEFAULT_LIMITS = {BROADCAST_LIMIT: "32MB", HASH_PARTITION_LIMIT: "128MB"}
_SLOT_BYTES = 8
_OVERSIZE_FACTOR = 100


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for each row's uncompressed size in bytes. Only variable-width columns are read."""
    widths = [_variable_width_bytes(rows, field) for field in rows.schema]
    return sum(widths, lit(_SLOT_BYTES * (len(widths) + 1)).cast("bigint"))


def measured_bytes(rows: DataFrame) -> int:
    """Measure the total uncompressed size in bytes in a single pass."""
    return rows.agg(F.sum(row_bytes(rows))).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    limit = _get_size_limit(rows, BROADCAST_LIMIT)
    return (
        estimate_size_bytes(rows) <= _OVERSIZE_FACTOR * limit
        and measured_bytes(rows) <= limit
    )


def fits_hash_partitions(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the largest partition after a shuffle on ``keys`` is within the hash table size limit."""
    partitions = rows.groupBy(
        compute_bucket_id(keys, get_shuffle_partitions(rows.sparkSession))
    )
    max_partition_bytes = (
        partitions.agg(F.sum(row_bytes(rows)).alias("n_bytes"))
        .agg(F.max("n_bytes"))
        .first()[0]
    )
    return (max_partition_bytes or 0) <= _get_size_limit(rows, HASH_PARTITION_LIMIT)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-based table is its size on disk."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_size_limit(rows: DataFrame, conf_key: str) -> int:
    return size_in_bytes(
        rows.sparkSession.conf.get(conf_key, _DEFAULT_LIMITS[conf_key])
    )


def _variable_width_bytes(rows: DataFrame, field: StructField) -> Column:
    column = rows[field.name]
    if isinstance(field.dataType, VariantType) or not isinstance(
        field.dataType, AtomicType | NullType
    ):
        column = to_json(column)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(0)
    return coalesce(octet_length(column), lit(0))
