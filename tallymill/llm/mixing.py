"""Resample a corpus to meet token targets using entropy balancing (Hainmueller, Political Analysis 2012).

Entropy balancing finds the capped sampling rates that meet the targets with the smallest change to the token
distribution. Each target has one Lagrange multiplier, and a document's rate is the exponential of the sum of its
groups' multipliers, clipped at the cap. Newton's method solves the convex dual for the multipliers, with one
Spark aggregation per step. Rates are then rounded to integer copy counts using token quotas.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from tallymill.llm.batches import iter_chunk_slices
from tallymill.llm.corpus import hash_to_uniform, read_corpus, use_small_batches
from tallymill.llm.words import NON_SPACE, Words
from tallymill.operators.joins import lookup_join
from tallymill.reporting import log
from tallymill.sources.records import table_from_list
from tallymill.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_COPIES = 2
MAX_GROUPS = 200_000

_TOLERANCE = 1e-7
_MAX_PASSES = 200
_RIDGE = 1e-9
_MAX_FACTOR = 1e6
_STRATA = 4096

Group = str | None


def allocate_token_budget(
    sizes: Mapping[Group, int],
    weights: Mapping[Group, float],
    budget: float,
    max_copies: int,
) -> dict[Group, float]:
    """Allocate ``budget`` times the total token count by weight, redistributing any excess over a group's capacity."""
    tokens_left = Fraction(budget) * sum(sizes.values())
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        group: Fraction(weights[group]) for group in sizes if weights.get(group, 0) > 0
    }
    weight_left = sum(active_weights.values())
    for group in sorted(
        active_weights, key=lambda group: sizes[group] / active_weights[group]
    ):
        target = min(
            tokens_left * active_weights[group] / weight_left, max_copies * sizes[group]
        )
        targets[group], tokens_left, weight_left = (
            float(target),
            tokens_left - target,
            weight_left - active_weights[group],
        )
    return targets


class Mixer:
    """Resamples documents by group, where groups are the values of the ``facets`` columns.

    Tokens are split on ASCII whitespace; null and empty texts have none. Group values are cast to strings, and
    null is treated as its own group. Rows with the same id and groups get the same number of copies. Other
    columns do not affect sampling. The result is deterministic for a given ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        facets: Sequence[str] = ("source",),
        max_copies: int = MAX_COPIES,
        seed: int = 0,
    ):
        use_small_batches(documents.sparkSession)
        self._documents = documents
        self._facets = list(facets)
        self._max_copies = max_copies
        groups = [
            col(facet).cast("string").alias(f"group_{index}")
            for index, facet in enumerate(facets)
        ]
        self._placing = [
            struct(*groups).alias("cell"),
            hash_to_uniform(seed, "doc_id").alias("lot"),
        ]
        self._sizes = materialize(
            documents.select(
                "doc_id", _token_count("text").alias("size"), *self._placing
            ),
            "sizes",
        )
        self._cells = materialize(
            self._sizes.groupBy("cell").agg(F.sum("size").alias("tokens")), "cells"
        )

    def group_sizes(self, facet: str) -> dict[Group, int]:
        """Return a facet's token count per group, ordered by code point with nulls last.

        Raises a ValueError if there are more than `MAX_GROUPS` groups.
        """
        totals = self._cells.groupBy(self._group(facet).alias("group")).agg(
            F.sum("tokens")
        )
        sizes = dict(
            totals.orderBy(asc_nulls_last("group")).limit(MAX_GROUPS + 1).collect()
        )
        if len(sizes) > MAX_GROUPS:
            raise ValueError(
                f"{facet} has more than {MAX_GROUPS} values; mix by a coarser column"
            )
        return sizes

    def plan(self, targets: Mapping[str, Mapping[Group, float]]) -> DataFrame:
        """Compute the sampling ``rate`` of each cell (combination of groups) from token targets per facet and group.

        Groups without a target are unconstrained. Targets above a group's capacity are clipped to it, and
        conflicting targets raise a ValueError.
        """
        cells = self._cells.withColumn("constraints", array().cast("array<int>"))
        target_values = []
        for facet, requested in targets.items():
            sizes = self.group_sizes(facet)
            capped = {
                group: min(requested[group], self._max_copies * sizes[group])
                for group in sizes
                if group in requested
            }
            constraint_rows = list(enumerate(capped, len(target_values)))
            constraints = broadcast(
                table_from_list(
                    cells.sparkSession, constraint_rows, "number int, group string"
                )
            )
            cells = cells.join(
                constraints, self._group(facet).eqNullSafe(col("group")), "left"
            ).select(
                "cell",
                "tokens",
                array_compact(array_append("constraints", col("number"))).alias(
                    "constraints"
                ),
            )
            target_values += capped.values()

        dual = _DualProblem(cells, np.array(target_values, float), self._max_copies)
        rates = dual.rates(dual.minimise()).select(
            "cell", "tokens", F.round("rate", 7).alias("rate")
        )
        return materialize(self._with_cutoffs(rates), "plan")

    def copies(self, plan: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``groups``, ``size``, ``rate`` and ``copies`` for each input row."""
        groups = struct(
            *(self._group(facet).alias(facet) for facet in self._facets)
        ).alias("groups")
        return lookup_join(self._sizes, plan, ["cell"]).select(
            "doc_id", groups, "size", "rate", _copy_count().alias("copies")
        )

    def mix(self, plan: DataFrame) -> DataFrame:
        """Return each document repeated by its planned copy count, preserving all columns."""
        joined = lookup_join(
            self._documents.select(struct("*").alias("document"), *self._placing),
            plan,
            ["cell"],
        )
        return joined.select(
            "document", explode(array_repeat(lit(0), _copy_count()))
        ).select("document.*")

    def _group(self, facet: str) -> Column:
        return col(f"cell.group_{self._facets.index(facet)}")

    def _with_cutoffs(self, rates: DataFrame) -> DataFrame:
        """Add a per-cell ``cutoff``: documents whose sampling hash (``lot``) is below it get floor(rate) + 1 copies.

        Extra copies are assigned in hash order until the cell's token count is as close as possible to the count
        its rate implies, which is within half a document. Only the stratum containing the cutoff is sorted.
        """
        doc_sizes = self._sizes.withColumn("stratum", floor(col("lot") * _STRATA))
        strata = doc_sizes.groupBy("cell", "stratum").agg(F.sum("size").alias("held"))
        quotas = rates.select("cell", (col("rate") % 1 * col("tokens")).alias("quota"))
        preceding_tokens = F.sum("held").over(
            Window.partitionBy("cell").orderBy("stratum")
        ) - col("held")
        cutoff_strata = strata.join(quotas, "cell").withColumn(
            "quota", col("quota") - preceding_tokens
        )
        cutoff_strata = cutoff_strata.filter(
            (col("quota") > 0) & (col("quota") <= col("held"))
        ).drop("held")

        candidates = doc_sizes.join(cutoff_strata, ["cell", "stratum"]).groupBy(
            "cell", "stratum", "quota", "lot"
        )
        candidates = candidates.agg(F.sum("size").alias("size"))
        midpoint = (
            F.sum("size").over(Window.partitionBy("cell").orderBy("lot"))
            - col("size") / 2
        )
        cutoff = when(midpoint >= col("quota"), col("lot")).otherwise(
            (col("stratum") + 1) / _STRATA
        )
        cutoffs = (
            candidates.withColumn("cutoff", cutoff)
            .groupBy("cell")
            .agg(F.min("cutoff").alias("cutoff"))
        )
        return rates.join(cutoffs, "cell", "left").select(
            "cell", "rate", zeroifnull("cutoff").alias("cutoff")
        )


def compute_source_targets(sizes: Mapping[Group, int]) -> dict[Group, float]:
    """Return the default targets: `BUDGET` times the total tokens, split by cycling through `SOURCE_WEIGHTS`."""
    return allocate_token_budget(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), BUDGET, MAX_COPIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and the tokens it contributes to the default mix."""
    mixer = Mixer(read_corpus(spark, data_dir, "documents", "doc_id", "text", "source"))
    sizes = mixer.group_sizes("source")
    targets = compute_source_targets(sizes)
    source_rows = [(source, sizes[source], targets[source]) for source in sizes]
    sources = table_from_list(
        spark, source_rows, "source string, source_size long, target double"
    )
    sampled_tokens = (col("copies") * col("size")).alias("taken")
    return (
        mixer.copies(mixer.plan({"source": targets}))
        .join(broadcast(sources), col("groups.source").eqNullSafe(col("source")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "source",
            "rate",
            "copies",
        )
    )


@dataclass(frozen=True)
class _DualEvaluation:
    """The dual objective, gradient and Hessian at one point. The Hessian is in COO format: rows, columns, entries."""

    value: float
    gradient: np.ndarray
    hessian: tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _DualProblem:
    """The dual problem over cells, each with a ``tokens`` count and the indices of the ``constraints`` that apply."""

    cells: DataFrame
    targets: np.ndarray
    cap: int

    def rates(self, multipliers: np.ndarray) -> DataFrame:
        """Return the cells with the sum of their multipliers (``tilt``) and the resulting sampling ``rate``."""
        serialised = ",".join(
            map(repr, np.where(self.targets > 0, multipliers, -np.inf).tolist())
        )
        multiplier_array = split(lit(serialised or None), ",").cast("array<double>")
        tilt = aggregate(
            "constraints",
            lit(0.0),
            lambda acc, index: acc + get(multiplier_array, index),
        )
        return self.cells.withColumn("tilt", tilt).withColumn(
            "rate", least(exp("tilt"), lit(float(self.cap)))
        )

    def minimise(self) -> np.ndarray:
        """Find the multipliers by damped Newton steps, applied to rates rather than log rates to reduce overshoot."""
        multipliers = np.zeros(len(self.targets))
        damping = 1.0
        current = self._at(multipliers)
        for iteration in range(1, _MAX_PASSES):
            if np.all(np.abs(current.gradient) <= _TOLERANCE * self.targets):
                log.info(
                    "Balanced %d token targets in %d passes",
                    len(self.targets),
                    iteration,
                )
                return multipliers
            if current.value < self.targets.sum() * min(0.0, 1 - math.log(self.cap)):
                break  # By duality, an objective below this bound means the targets are infeasible.
            step = np.log(
                np.clip(
                    1 + damping * self._newton_step(current),
                    1 / _MAX_FACTOR,
                    _MAX_FACTOR,
                )
            )
            candidate = self._at(multipliers + step)
            if candidate.value <= current.value + 1e-12 * self.targets.sum():
                multipliers = multipliers + step
                current = candidate
                damping = 1.0
            else:
                damping /= max(2, np.abs(np.expm1(step)).max())
        raise ValueError("the token targets contradict each other")

    def _at(self, multipliers: np.ndarray) -> _DualEvaluation:
        """Evaluate the dual in one distributed pass, collecting one row per pair of constraints that share a cell."""
        excess_tilt = greatest(col("tilt") - math.log(self.cap), lit(0.0))
        sampled_tokens = col("tokens") * col("rate")
        sums = (
            self.rates(multipliers)
            .withColumn("row", explode("constraints"))
            .withColumn("column", explode("constraints"))
            .groupBy("row", "column")
            .agg(
                F.sum(sampled_tokens * (1 + excess_tilt) / size("constraints") ** 2),
                F.sum(sampled_tokens),
                F.sum(when(excess_tilt <= _TOLERANCE, sampled_tokens).otherwise(0.0)),
            )
            .orderBy("row", "column")
            .limit(MAX_GROUPS * 10)
            .toArrow()
        )
        if len(sums) == MAX_GROUPS * 10:
            raise ValueError(
                "the groups with targets combine in too many ways; mix by fewer or coarser columns"
            )
        rows, columns, values, tokens, curvatures = (
            column.to_numpy() for column in sums.columns
        )
        totals = np.bincount(rows, tokens * (rows == columns), len(self.targets))
        return _DualEvaluation(
            values.sum() - self.targets @ multipliers,
            totals - self.targets,
            (rows, columns, curvatures),
        )

    def _newton_step(self, evaluation: _DualEvaluation) -> np.ndarray:
        """Solve the sparse Newton system by conjugate gradients with a Jacobi (diagonal) preconditioner."""
        (rows, columns, entries), n_targets = evaluation.hessian, len(self.targets)
        ridge = _RIDGE * (self.targets + 1)
        diagonal = np.bincount(rows, entries * (rows == columns), n_targets) + ridge
        step = np.zeros(n_targets)
        residual = -evaluation.gradient
        direction = residual / diagonal
        norm_sq = initial_norm_sq = residual @ direction
        for _ in range(2 * n_targets):
            if norm_sq <= 1e-16 * initial_norm_sq:
                break
            hessian_product = (
                np.bincount(rows, entries * direction[columns], n_targets)
                + ridge * direction
            )
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            prev_norm_sq = norm_sq
            norm_sq = residual @ (residual / diagonal)
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        return step


def _copy_count() -> Column:
    return floor("rate").cast("int") + (col("lot") < col("cutoff")).cast("int")


def _token_count(text_col: str) -> Column:
    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(Words.of(texts[chunk], NON_SPACE).bounds)
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    return word_count(text_col)
