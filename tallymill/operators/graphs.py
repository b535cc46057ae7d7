"""Connected components and PageRank for bipartite graphs, using joins and aggregations on an edge table.

The edge table has non-null ``left`` and ``right`` columns and is scanned multiple times. Each side has its
own vertex ID space, so a vertex is identified by the composite key (``is_left``, ``vertex``).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.layout import choose_partition_count
from tallymill.operators.skew import HotKeys, salted_join
from tallymill.plans.sizes import fits_broadcast
from tallymill.session import run_concurrently
from tallymill.workspace import drop_scratch_table, materialize

_VERTEX = ["is_left", "vertex"]
_SCORES = ["score", "next_score"]
_CHECKPOINT_INTERVAL = 5
_STEPS_PER_ORDER = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each vertex with its ``component_id`` (the lowest reachable left vertex) and ``component_size``.

    Duplicate edges do not affect the result.
    """
    # Contract each right vertex into its lowest neighbour, leaving a graph of left vertices only.
    min_neighbours_df = materialize(
        edges_df.groupBy("right").agg(F.min("left").alias("anchor")), "anchors"
    )
    label_mapping = _contract_components(
        materialize(
            _normalize_edges(
                lookup_join(edges_df, min_neighbours_df, ["right"]), "left", "anchor"
            ),
            "links",
        )
    )

    left_vertices_df = edges_df.select(lit(True), "left", "left").distinct()
    vertices_df = left_vertices_df.union(
        min_neighbours_df.select(lit(False), "right", "anchor")
    ).toDF(*_VERTEX, "label")
    members_df = materialize(label_mapping.apply(vertices_df, "label"), "members")
    components_df = members_df.groupBy("label").agg(
        F.min(when(col("is_left"), col("vertex"))).alias("component_id"),
        count("*").alias("component_size"),
    )
    return lookup_join(
        members_df, materialize(components_df, "components"), ["label"]
    ).drop("label")


def label_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``vertex`` of an arbitrary edge list with its component ``label``.

    The label is one of the component's vertex IDs. Duplicate edges and self-loops are ignored.
    """
    return _contract_components(
        materialize(_normalize_edges(links, src_col, dst_col), "links", like=links)
    ).names.toDF("vertex", "label")


def page_rank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each vertex's PageRank ``score`` after the given iterations, starting from 1. Edges must be unique.

    Each side's scores depend only on the other side's scores from the previous iteration. Each pass over
    the edges therefore runs in one direction and propagates two iterations at once, ``score`` and
    ``next_score``, which is about half the work of propagating one score in both directions.
    """
    directed_edge_dfs = [
        edges_df.select("left", "right"),
        edges_df.select("right", "left"),
    ]
    partitions = choose_partition_count(edges_df)
    left_to_right, right_to_left = run_concurrently(
        edges_df.sparkSession, lambda df: _Arcs.of(df, partitions), directed_edge_dfs
    )
    try:
        # Initialize the left side with iterations 0 and 1. Each pass advances both by one.
        previous_df = right_to_left.starting_scores()
        current_df = right_to_left.carry(previous_df, damping).withColumn(
            "score", lit(1.0)
        )
        for iteration in range(iterations):
            if (iterations - iteration) % _CHECKPOINT_INTERVAL == 1:
                current_df = materialize(current_df, "scores")
            previous_df, current_df = current_df, (
                right_to_left if iteration % 2 else left_to_right
            ).carry(current_df, damping)
        ends_on_left = lit(iterations % 2 == 0)
        scores_df = current_df.select(ends_on_left, "vertex", "score").union(
            previous_df.select(~ends_on_left, "vertex", "next_score")
        )
        return materialize(scores_df.toDF(*_VERTEX, "score"), "ranks")
    finally:
        left_to_right.rows.unpersist()
        right_to_left.rows.unpersist()


@dataclass(frozen=True)
class _Arcs:
    """Directed edges from ``vertex`` to ``neighbour``.

    Edges are partitioned once, with high-degree vertices salted, and cached. Each pass shuffles only
    the scores, after map-side aggregation.
    """

    rows: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, edges_df: DataFrame, partitions: int) -> "_Arcs":
        arcs_df = edges_df.toDF("vertex", "neighbour")
        hubs = HotKeys.of(arcs_df, ["vertex"])
        salted_df = hubs.scatter(arcs_df, "_salt")
        keys = salted_df.drop("neighbour").columns
        partitioned_df = salted_df.repartition(partitions, *keys).sortWithinPartitions(
            *keys
        )
        return cls(partitioned_df.persist(StorageLevel.MEMORY_AND_DISK), hubs)

    def starting_scores(self) -> DataFrame:
        degrees_df = self.rows.groupBy("vertex").agg(count("*").alias("degree"))
        return degrees_df.withColumns(dict.fromkeys(_SCORES, lit(1.0)))

    def carry(self, scores_df: DataFrame, damping: float) -> DataFrame:
        contributions_df = scores_df.select(
            "vertex",
            *(
                (col(score_col) / col("degree")).alias(score_col)
                for score_col in _SCORES
            )
        )
        messages_df = self.rows.join(
            self.hubs.replicate(contributions_df, "_salt"),
            self.rows.drop("neighbour").columns,
        )
        score_aggs = [
            (1 - damping + damping * F.sum(score_col)).alias(score_col)
            for score_col in _SCORES
        ]
        return messages_df.groupBy(col("neighbour").alias("vertex")).agg(
            count("*").alias("degree"), *score_aggs
        )


@dataclass(frozen=True)
class _Renaming:
    """A mapping from ``old`` to ``new`` vertex IDs, and whether it is known to be small enough to broadcast."""

    names: DataFrame
    is_small: bool

    def apply(self, df: DataFrame, vertex_col: str) -> DataFrame:
        mapping_df = self.names.select(
            col("old").alias(vertex_col), col("new").alias("_new")
        )
        if self.is_small:
            joined_df = df.join(broadcast(mapping_df), vertex_col, "left")
        else:
            joined_df = salted_join(df, mapping_df, [vertex_col], "left")
        return joined_df.withColumn(vertex_col, coalesce("_new", vertex_col)).select(
            *df.columns
        )

    def then(self, next_mapping: "_Renaming") -> "_Renaming":
        composed_df = next_mapping.apply(self.names, "new")
        return _Renaming(
            composed_df if self.is_small else materialize(composed_df, "renaming"),
            self.is_small,
        )


def _contract_components(links: DataFrame) -> _Renaming:
    """Map each vertex in ``links`` to its component's representative. Drops the ``links`` scratch table.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each vertex is mapped to whichever
    of itself and its neighbours has the lowest hash. On average, each new hash order removes a constant
    fraction of the vertices regardless of topology, so even long chains converge in O(log n) steps.
    Reusing an order for a few steps lets a large component absorb all of its neighbours at once.
    """
    mappings: list[_Renaming] = []
    while not mappings or not links.isEmpty():
        mapping_df = materialize(
            _first_neighbours(links, len(mappings) // _STEPS_PER_ORDER),
            "renaming",
            like=links,
        )
        # The vertex count never grows, so once a mapping can be broadcast, so can all later ones.
        mapping = _Renaming(
            mapping_df,
            any(previous.is_small for previous in mappings)
            or fits_broadcast(mapping_df),
        )
        remapped_df = mapping.apply(mapping.apply(links, "low"), "high")
        previous_links = links
        links = materialize(
            _normalize_edges(remapped_df, "low", "high"), "links", like=links
        )
        drop_scratch_table(previous_links)
        mappings.append(mapping)
    return reduce(lambda acc, previous: previous.then(acc), reversed(mappings))


def _first_neighbours(links: DataFrame, order: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return xxhash64(lit(order), vertex_col)

    min_hash_vertex = when(
        hash_vertex("low") < hash_vertex("high"), col("low")
    ).otherwise(col("high"))
    candidates_df = links.select(
        explode(array("low", "high")).alias("old"), min_hash_vertex.alias("new")
    )
    return candidates_df.groupBy("old").agg(
        min_by("new", hash_vertex("new")).alias("new")
    )


def _normalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges_df = df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return edges_df.filter(col("low") != col("high")).distinct()
