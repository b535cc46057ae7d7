"""Jobs that join reviews to orders, customers and products, and export reviews to sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.joins import JoinStrategy, join
from tallymill.operators.schemas import as_struct, conform_to_schema
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.delivery import (
    FolderReceiver,
    ReceiverFactory,
    RecordingReceiver,
    send_rows,
)
from tallymill.sources.tables import read_table
from tallymill.workspace import qualify_path, new_scratch_path

# Minimum star rating for a review to count as positive.
GOOD_RATING_THRESHOLD = 4.0

RATING_SCHEMA = "review_id bigint, product_id bigint, star_rating double"


def well_rated_reviews_with_category(
    spark: SparkSession,
    data_dir: str,
    *,
    min_stars: float = GOOD_RATING_THRESHOLD,
    strategy: JoinStrategy = JoinStrategy.BROADCAST
) -> DataFrame:
    """Filter to reviews rated at least ``min_stars``, then join them to products to add the category."""
    reviews = read_table(spark, data_dir, "product_reviews", keep_nan=True)
    well_rated = reviews.filter(col("star_rating") >= min_stars).select(
        "product_id", "product_title", "star_rating"
    )
    products = read_table(spark, data_dir, "products", "product_id", "category_id")
    return join(well_rated, products, ["product_id"], strategy=strategy)


def review_order_join(
    spark: SparkSession, data_dir: str, *, strategy: JoinStrategy = JoinStrategy.MERGE
) -> DataFrame:
    """Join each review to its order. Defaults to a sort-merge join because both tables are large."""
    reviews = read_table(
        spark, data_dir, "product_reviews", "order_id", "review_id", "star_rating"
    )
    orders = read_table(spark, data_dir, "shop_orders", "order_id", "amount", "dt")
    return join(reviews, orders, ["order_id"], strategy=strategy)


def review_customer_join(
    spark: SparkSession,
    data_dir: str,
    *,
    strategy: JoinStrategy = JoinStrategy.SHUFFLE_HASH
) -> DataFrame:
    """Add each reviewer's country. Defaults to a shuffle hash join because the customer table is large but narrow."""
    reviews = read_table(
        spark,
        data_dir,
        "product_reviews",
        "customer_id",
        "review_id",
        "product_title",
        "star_rating",
    )
    return join(
        reviews,
        read_table(spark, data_dir, "shop_customers"),
        ["customer_id"],
        strategy=strategy,
    )


def composite_key_join(
    spark: SparkSession, data_dir: str, *, strategy: JoinStrategy = JoinStrategy.SALTED
) -> DataFrame:
    """Join orders to reviews on customer and product, a composite key far less skewed than either column.

    The many-to-many join is salted by default because Spark only sees input sizes, not the output fan-out.
    """
    join_keys = ["customer_id", "product_id"]
    orders = read_table(
        spark, data_dir, "shop_orders", *join_keys, "order_id", "amount"
    )
    reviews = read_table(
        spark, data_dir, "product_reviews", *join_keys, "review_id", "star_rating"
    )
    return join(orders, reviews, join_keys, strategy=strategy)


def reviews_to_orc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the reviews to ORC losslessly and return the reloaded DataFrame."""
    return write_and_reload(
        read_table(spark, data_dir, "product_reviews"),
        output or new_scratch_path(spark, "reviews"),
        "orc",
    )


def deliver_ratings(
    spark: SparkSession, data_dir: str, receiver: ReceiverFactory
) -> None:
    """Send each review's rating to the receiver as a row conforming to `RATING_SCHEMA`."""
    send_rows(
        conform_to_schema(
            read_table(spark, data_dir, "product_reviews"), RATING_SCHEMA
        ),
        receiver,
    )


def row_delivery_to_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    receiver: RecordingReceiver | None = None
) -> DataFrame:
    """Send the ratings to a receiver row by row and return all rows it has stored.

    The default receiver writes to the output folder without clearing ratings from earlier runs.
    """
    if receiver is None:
        output_dir = qualify_path(spark, output or new_scratch_path(spark, "ratings"))
        receiver = FolderReceiver(
            output_dir, as_struct(RATING_SCHEMA), keys=["review_id"]
        )
    deliver_ratings(spark, data_dir, receiver)
    return receiver.held_rows(spark)


WELL_RATED_REVIEWS_SQL = """
SELECT product_id, product_title, star_rating, category_id
FROM product_reviews JOIN products USING (product_id) WHERE star_rating >= 4
"""

REVIEWS_WITH_ORDER_SQL = """
SELECT order_id, review_id, star_rating, amount, dt FROM product_reviews JOIN shop_orders USING (order_id)
"""

REVIEWS_WITH_COUNTRY_SQL = """
SELECT customer_id, review_id, product_title, star_rating, country
FROM product_reviews JOIN shop_customers USING (customer_id)
"""

ORDERS_WITH_OWN_REVIEWS_SQL = """
SELECT customer_id, product_id, o.order_id, amount, review_id, star_rating
FROM shop_orders o JOIN product_reviews USING (customer_id, product_id)
"""

ALL_REVIEWS_SQL = """
SELECT review_id, product_id, customer_id, order_id, product_title, star_rating, review_body, reviewed_at
FROM product_reviews
"""

RATINGS_SQL = "SELECT review_id, product_id, star_rating FROM product_reviews"
