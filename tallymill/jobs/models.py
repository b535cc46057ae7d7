"""Classification jobs for review ratings, order returns and embeddings.

The rating and return models are trained on data before a cut-off date, leaving the rest as a holdout
set. If ``output`` is given, a job writes ``model`` and ``scores`` under it.
"""

from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnan,
    lit,
    size,
    when,
)

from tallymill.functions.dates import to_utc_date
from tallymill.functions.numbers import is_finite
from tallymill.jobs.reviews import GOOD_RATING_THRESHOLD
from tallymill.operators import classifiers
from tallymill.operators.joins import lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table
from tallymill.workspace import materialize

TRAINING_CUTOFF_DATE = date(2024, 10, 1)

# Features of the return model, as name -> (SQL expression, bin width on the log scale).
_RETURN_FEATURES = {
    "_amount": ("amount", 0.05),
    "_quantity": ("double(quantity)", 0.05),
    "_price": ("price", 0.05),
    "_share_of_price_paid": ("try_divide(amount, quantity * price)", 0.02),
}
_MIN_ORDERS_PER_LEAF = 5


def fit_rating_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on binary bag-of-words features of ``review_body``.

    Words are hashed into a fixed number of features, so the model does not grow with the vocabulary.
    """
    feature_stages = [
        SQLTransformer(
            statement="SELECT *, coalesce(review_body, '') AS _text FROM __THIS__"
        ),
        RegexTokenizer(
            inputCol="_text", outputCol="_words", pattern=r"[\p{L}\p{N}]+", gaps=False
        ),
        HashingTF(
            inputCol="_words", outputCol="features", numFeatures=2**16, binary=True
        ),
    ]
    return classifiers.fit(
        feature_stages,
        LogisticRegression(regParam=0.01, standardization=False, maxIter=20),
        train_df,
    )


def aggregate_order_features(orders: DataFrame, exact: bool = False) -> DataFrame:
    """Group orders by return features, ``label`` and ``is_training``, with the order count as ``weight``.

    The features are binned, so the result size levels off as the orders grow. Fitting and evaluating
    models on these weighted rows accounts for every order while scanning the orders only once.
    With ``exact``, the features are not binned and each order remains a separate row.
    """
    features = (
        _build_return_feature_transformer(exact)
        .transform(orders)
        .select(*_RETURN_FEATURES, "label", "is_training")
    )
    feature_counts = (
        features.withColumn("count", lit(1))
        if exact
        else features.groupBy(features.columns).count()
    )
    return materialize(
        feature_counts.withColumnRenamed("count", "weight"), "order-tally"
    )


def fit_return_model(
    weighted_features: DataFrame, classifier: Estimator
) -> PipelineModel:
    """Fit the classifier on the training split. The model expects rows that already have the return features."""
    assembler = VectorAssembler(inputCols=list(_RETURN_FEATURES), outputCol="features")
    return classifiers.fit(
        [assembler], classifier, weighted_features.filter("is_training")
    )


def review_rating_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut_off: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Train a text classifier to predict whether a review gives four stars or more, and score every review."""
    stars = col("star_rating")
    label = when(~isnan(stars), (stars >= GOOD_RATING_THRESHOLD).cast("int"))
    reviews = read_table(spark, data_dir, "product_reviews").select(
        "review_id",
        "review_body",
        label.alias("label"),
        _is_training(label, to_utc_date(col("reviewed_at")), cut_off),
    )
    model = fit_rating_model(reviews.filter("is_training"))
    return _save_model_and_scores(
        model,
        classifiers.score(model, reviews, ["review_id", "label", "is_training"]),
        output,
    )


def order_return_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut_off: date = TRAINING_CUTOFF_DATE,
    exact: bool = False,
) -> DataFrame:
    """Train a random forest to predict whether an order is returned, and score every order.

    For speed, features are binned in steps of 2 to 5% and identical rows are aggregated, which rules out bagging.
    With ``exact``, features are not binned and each tree is trained on its own bootstrap sample of the orders.
    """
    orders = _read_labelled_orders(spark, data_dir, cut_off)
    weighted_features = aggregate_order_features(orders.filter("is_training"), exact)
    forest = fit_return_model(
        weighted_features,
        _build_random_forest(_count_training_orders(weighted_features), bagging=exact),
    )
    model = PipelineModel([_build_return_feature_transformer(exact), *forest.stages])
    return _save_model_and_scores(
        model,
        classifiers.score(model, orders, ["order_id", "returned", "is_training"]),
        output,
    )


def return_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = TRAINING_CUTOFF_DATE,
    exact: bool = False,
) -> DataFrame:
    """Fit a logistic regression and a random forest on the same orders and compare them on the holdout set.

    ``exact`` disables feature binning and enables bagging, as in `order_return_forest`.
    """
    weighted_features = aggregate_order_features(
        _read_labelled_orders(spark, data_dir, cut_off).filter(
            col("label").isNotNull()
        ),
        exact,
    )
    n_train = _count_training_orders(weighted_features)
    candidates = {
        "logistic_regression": LogisticRegression(),
        "random_forest": _build_random_forest(n_train, bagging=exact),
    }

    def fit_and_evaluate(name: str) -> tuple:
        model = fit_return_model(weighted_features, candidates[name])
        scored = classifiers.score(
            model, weighted_features.filter(~col("is_training")), ["label", "weight"]
        )
        return name, n_train, *classifiers.evaluate(scored)

    metrics = run_concurrently(spark, fit_and_evaluate, candidates)
    schema = "model string, n_train bigint, n_test bigint, n_returned bigint, accuracy double, auc double"
    return table_from_list(spark, metrics, schema)


def embedding_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    dimensions: int = 64,
) -> DataFrame:
    """Fit an unregularised multinomial logistic regression on embeddings and predict a class for each.

    Only vectors of length ``dimensions`` with all values finite are used. ``label_probability`` is the predicted
    probability of a row's true label. If no vector is labelled, no model is fitted and the predictions are null.
    """
    is_complete = size(F.filter("embedding", is_finite)) == dimensions
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_complete & (size("embedding") == dimensions)
    )
    vectors = valid_embeddings.select(
        "vec_id", "label", array_to_vector(col("embedding")).alias("features")
    )
    train_df = vectors.filter(col("label").isNotNull())
    if train_df.isEmpty():
        return valid_embeddings.selectExpr(
            "vec_id",
            "label",
            "int(null) AS prediction",
            "double(null) AS label_probability",
        )

    # Labels may be arbitrary integers, but the regression requires zero-based class indices.
    indexer = StringIndexer(inputCol="label", outputCol="_class").fit(train_df)
    regression = LogisticRegression(
        family="multinomial", labelCol="_class", predictionCol="_best", maxIter=500
    )
    labels = f"array({', '.join(indexer.labels)})"
    label_decoder = SQLTransformer(
        statement=f"SELECT *, {labels} AS labels, {labels}[int(_best)] AS prediction FROM __THIS__"
    )
    model = classifiers.strip_training_summaries(
        PipelineModel([regression.fit(indexer.transform(train_df)), label_decoder])
    )

    label_probability = get(
        vector_to_array(col("probability")),
        (array_position("labels", col("label")) - 1).cast("int"),
    )
    scores = model.transform(vectors).select(
        "vec_id", "label", "prediction", label_probability.alias("label_probability")
    )
    return _save_model_and_scores(model, scores, output)


def _build_return_feature_transformer(exact: bool) -> SQLTransformer:
    """Build a signed log transform that limits the influence of bulk orders; null or non-finite features become 0."""
    rounding_fn = "double" if exact else "rint"
    feature_exprs = (
        f"if(abs({expr}) < double('inf'), sign({expr}) * {rounding_fn}(log1p(abs({expr})) / {bin_width}), 0) AS {name}"
        for name, (expr, bin_width) in _RETURN_FEATURES.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )


def _count_training_orders(weighted_features: DataFrame) -> int:
    return weighted_features.filter("is_training").agg(F.sum("weight")).first()[0] or 0


def _build_random_forest(n_train: int, bagging: bool) -> RandomForestClassifier:
    """Build the random forest classifier for order returns.

    Bagging aggregated rows would drop many orders at once. Without it, trees differ only by feature subsampling.
    """
    # Spark requires this fraction to be below 0.5, even for very small training sets.
    min_leaf_fraction = _MIN_ORDERS_PER_LEAF / max(
        n_train, 2 * _MIN_ORDERS_PER_LEAF + 1
    )
    return RandomForestClassifier(
        numTrees=16,
        maxDepth=6,
        minWeightFractionPerNode=min_leaf_fraction,
        bootstrap=bagging,
        seed=0,
    )


def _read_labelled_orders(
    spark: SparkSession, data_dir: str, cut_off: date
) -> DataFrame:
    label = when(col("returned").isin(0, 1), col("returned"))
    orders = read_table(spark, data_dir, "shop_orders").drop("customer_id", "ship_date")
    labelled = orders.select(
        "*", label.alias("label"), _is_training(label, col("dt"), cut_off)
    )
    prices = read_table(spark, data_dir, "products", "product_id", "price")
    return lookup_join(labelled, prices, ["product_id"], "left").drop(
        "product_id", "dt"
    )


def _is_training(label: Column, event_date: Column, cut_off: date) -> Column:
    is_before_cutoff = event_date < lit(cut_off.isoformat()).cast("date")
    return coalesce(label.isNotNull() & is_before_cutoff, lit(False)).alias(
        "is_training"
    )


def _save_model_and_scores(
    model: PipelineModel, scores: DataFrame, output: str | None
) -> DataFrame:
    if output is None:
        return scores
    model.write().overwrite().save(f"{output}/model")
    return write_and_reload(scores, f"{output}/scores")
