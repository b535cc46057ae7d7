"""Running a caller's Python code inside tasks, on whole batches of rows.

These are for rules that built-in functions cannot express. None of them holds a whole partition or an
unbounded group in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def map_partitions(
    rows: DataFrame, set_up: Callable[[], BatchTransform], schema: StructType | str
) -> DataFrame:
    """Call ``set_up`` once in each partition that has rows, and pass its batches to the routine it gives.

    A routine may return more or fewer rows than it gets, so it can map, filter and expand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routine = None
        for batch in batches:
            routine = routine or set_up()
            yield routine(batch)

    return rows.mapInArrow(run, schema)


def map_daily_series(
    rows: DataFrame,
    key: str,
    day: str,
    total: Column,
    rule: Callable[[pd.Series], tuple],
    schema: StructType,
) -> DataFrame:
    """Each key with the values that the rule computes from the key's whole history.

    The history is first reduced to one aggregate ``total`` per day, so the calendar bounds what a task
    holds however many rows the key has. The rule gets a series indexed by day, in calendar order, and
    returns one value per field of the schema. Rows without a day are no part of any history.
    """

    def run(history: pa.Table) -> pa.Table:
        series = pd.Series(
            history["_total"].to_numpy(), pd.DatetimeIndex(history[day].to_numpy())
        ).sort_index()
        values = [
            pa.array([value], field.type)
            for value, field in zip(rule(series), fields, strict=True)
        ]
        return pa.table([history[key].slice(0, 1), *values], names=[key, *fields.names])

    fields = to_arrow_schema(schema)
    daily = (
        rows.where(col(day).isNotNull()).groupBy(key, day).agg(total.alias("_total"))
    )
    return daily.groupBy(key).applyInArrow(run, StructType([rows.schema[key], *schema]))


def reduce_by_key(
    rows: DataFrame, key: str, value: str, combine: Combiner
) -> DataFrame:
    """Each key with its non-null values reduced to one by a rule that combines two.

    The rule gets two arrays and combines them place by place, as ``numpy.gcd`` does. It must be
    associative and commutative. Every task reduces its own rows first and sends on one row per key.
    """

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            reduced = _reduce_runs(pa.concat_batches([*unfinished, batch]), combine)
            unfinished = [reduced.slice(reduced.num_rows - 1)]
            yield reduced.slice(0, reduced.num_rows - 1)
        yield from unfinished

    pairs = rows.select(key, value).where(col(value).isNotNull())
    partial = pairs.sortWithinPartitions(key).mapInArrow(reduce_sorted, pairs.schema)
    return (
        partial.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(reduce_sorted, pairs.schema)
    )


def _reduce_runs(pairs: pa.RecordBatch, combine: Combiner) -> pa.RecordBatch:
    """Halve every run of equal keys, by combining neighbours, until one value is left of each."""
    keys = pairs.column(0).dictionary_encode(null_encoding="encode")
    lengths = np.bincount(keys.indices)
    values = pairs.column(1).to_numpy(zero_copy_only=False, writable=True)
    while len(values) > len(lengths):
        place_in_run = np.arange(len(values)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        second = np.flatnonzero(place_in_run % 2)
        values[second - 1] = combine(values[second - 1], values[second])
        values = np.delete(values, second)
        lengths = (lengths + 1) // 2
    return pa.record_batch(
        [keys.dictionary, pa.array(values, pairs.column(1).type)], schema=pairs.schema
    )
