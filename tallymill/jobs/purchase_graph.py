"""Bipartite purchase graph with an edge between each customer and every product they ordered.

Vertices are keyed by ``kind`` and id, so a customer and a product with the same id are distinct.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallymill.operators.graphs import connected_components, page_rank
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import drop_null_keys
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.tables import read_table
from tallymill.workspace import materialize, new_scratch_path

_EDGE_COLUMNS = ["customer_id", "product_id"]


def build_purchase_edges(orders: DataFrame) -> DataFrame:
    """Return one edge per customer-product pair with its order count."""
    return (
        drop_null_keys(orders, _EDGE_COLUMNS)
        .groupBy(*_EDGE_COLUMNS)
        .agg(count("*").alias("n_orders"))
    )


def purchase_graph_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph as ``edges`` and ``vertices``, and return the vertices with their degrees."""
    output = output or new_scratch_path(spark, "purchase-graph")
    edges = write_and_reload(
        build_purchase_edges(read_table(spark, data_dir, "shop_orders")),
        f"{output}/edges",
    )
    vertices = union_by_name(
        edges.groupBy(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("vertex_id")
        ).agg(count("*").alias("degree"), F.sum("n_orders").alias("n_orders"))
        for kind in ("customer", "product")
    )
    return write_and_reload(vertices, f"{output}/vertices")


def purchase_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the purchase graph, each labeled with its lowest customer id."""
    return _with_vertex_kind(connected_components(_read_purchases(spark, data_dir)))


def purchase_graph_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for customers and products; the scores sum to the number of vertices."""
    edges = materialize(_read_purchases(spark, data_dir).distinct(), "edges")
    return _with_vertex_kind(page_rank(edges, iterations, damping))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_keys(
        read_table(spark, data_dir, "shop_orders", *_EDGE_COLUMNS), _EDGE_COLUMNS
    ).toDF("left", "right")


def _with_vertex_kind(vertices: DataFrame) -> DataFrame:
    kind = when(col("is_left"), "customer").otherwise("product")
    return vertices.select(
        kind.alias("kind"), col("vertex").alias("vertex_id"), "*"
    ).drop("is_left", "vertex")


_ARCS_SQL = """
edges AS (
    SELECT customer_id, product_id, count(*) AS n_orders FROM shop_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), arcs(kind, vertex_id, other_kind, other_id, n_orders) AS (
    SELECT 'customer', customer_id, 'product', product_id, n_orders FROM edges
    UNION ALL
    SELECT 'product', product_id, 'customer', customer_id, n_orders FROM edges
), vertices AS (
    SELECT kind, vertex_id, count(*) AS degree, sum(n_orders)::BIGINT AS n_orders FROM arcs GROUP BY ALL
)
"""

VERTEX_DEGREES_SQL = f"WITH {_ARCS_SQL} SELECT * FROM vertices"

COMPONENTS_SQL = f"""
WITH RECURSIVE {_ARCS_SQL}, lowest(kind, vertex_id, component_id) USING KEY (kind, vertex_id) AS (
    SELECT kind, vertex_id, min(if(kind = 'customer', vertex_id, other_id)) FROM arcs GROUP BY kind, vertex_id
    UNION ALL
    SELECT known.kind, known.vertex_id, min(changed.component_id)
    FROM lowest changed
    JOIN arcs ON (arcs.kind, arcs.vertex_id) = (changed.kind, changed.vertex_id)
    JOIN recurring.lowest known ON (known.kind, known.vertex_id) = (arcs.other_kind, arcs.other_id)
    WHERE changed.component_id < known.component_id GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
"""

PAGE_RANK_SQL = f"""
WITH RECURSIVE {_ARCS_SQL}, scores(iteration, kind, vertex_id, score) AS (
    SELECT 0, kind, vertex_id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT iteration + 1, other_kind, other_id, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN vertices USING (kind, vertex_id) JOIN arcs USING (kind, vertex_id)
    WHERE iteration < 10 GROUP BY iteration, other_kind, other_id
)
SELECT kind, vertex_id, score FROM scores WHERE iteration = 10
"""
