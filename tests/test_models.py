"""Tests for classifier performance on held-out data and handling of edge-case rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallymill.jobs import models, revenue
from tallymill.operators import classifiers
from tallymill.sources.records import table_from_list
from tests.awkward import write_tables
from tests.support import query_duckdb, assert_matches_sql, assert_rows, rows_of

REVIEW_LABELS_SQL = """
    SELECT review_id, CASE WHEN NOT isnan(star_rating) THEN (star_rating >= 4)::INT END AS label,
           coalesce(label IS NOT NULL AND reviewed_at < TIMESTAMPTZ '2024-10-01 00:00:00+00', false) AS is_training
    FROM product_reviews
"""
ORDER_LABELS_SQL = """
    SELECT order_id, returned, coalesce(returned IN (0, 1) AND dt < DATE '2024-10-01', false) AS is_training
    FROM shop_orders
"""


def area_under_roc(labels_and_scores):
    """Compute ROC AUC as the probability that a positive example outscores a negative one, over all pairs."""
    positive_scores, negative_scores = (
        np.array([score for label, score in labels_and_scores if label == target])
        for target in (1, 0)
    )
    return float(
        np.mean((np.sign(positive_scores[:, None] - negative_scores[None, :]) + 1) / 2)
    )


def optimal_log_loss(vectors, labels):
    """Compute the minimum log loss of a multinomial logistic regression using Newton's method."""
    features = np.hstack([vectors, np.ones((len(vectors), 1))])
    one_hot_labels = (labels[:, None] == np.unique(labels)[None, :]).astype(float)
    weights = np.zeros((features.shape[1], one_hot_labels.shape[1]))
    for _ in range(10):
        exp_logits = np.exp(features @ weights)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        jacobian = probabilities[:, :, None] * (
            np.eye(one_hot_labels.shape[1]) - probabilities[:, None, :]
        )
        hessian = np.einsum(
            "ni,nab,nj->iajb", features, jacobian, features, optimize=True
        ).reshape(weights.size, -1)
        gradient = (features.T @ (probabilities - one_hot_labels)).ravel()
        weights -= np.linalg.solve(
            hessian + 1e-6 * np.eye(weights.size), gradient
        ).reshape(weights.shape)
    return -np.log((probabilities * one_hot_labels).sum(axis=1)).mean()


def assert_sound_probabilities(scores_df):
    for probability, prediction in rows_of(
        scores_df.select("probability", "prediction")
    ):
        assert 0 <= probability <= 1 and prediction == (probability > 0.5)


def test_rating_classifier_meets_holdout_auc_and_saved_model_matches(
    spark, shop_dir, tmp_path
):
    scores_df = models.review_rating_classifier(spark, shop_dir, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("probability", "prediction"), shop_dir, REVIEW_LABELS_SQL
    )
    assert_sound_probabilities(scores_df)
    assert (
        area_under_roc(
            rows_of(scores_df.filter("NOT is_training").select("label", "probability"))
        )
        >= 0.9
    )

    reviews_df = spark.read.parquet(f"{shop_dir}/product_reviews.parquet").select(
        "review_id", "review_body"
    )
    rescored_df = classifiers.score(
        PipelineModel.load(str(tmp_path / "model")), reviews_df, ["review_id"]
    )
    assert_rows(rescored_df, rows_of(scores_df.drop("label", "is_training")))


def test_rating_classifier_scores_edge_cases_after_job_with_observed_metrics(
    spark, awkward_dir
):
    revenue.job_counters(spark, awkward_dir)
    scores_df = models.review_rating_classifier(spark, awkward_dir)
    assert_matches_sql(
        scores_df.drop("probability", "prediction"), awkward_dir, REVIEW_LABELS_SQL
    )
    assert_sound_probabilities(scores_df)
    case_variants_df = scores_df.filter("review_id IN (1, 2)").select("probability")
    assert case_variants_df.distinct().count() == 1


def test_return_forest_meets_holdout_auc_and_scores_new_orders(
    spark, shop_dir, tmp_path
):
    scores_df = models.order_return_forest(spark, shop_dir, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("probability", "prediction"), shop_dir, ORDER_LABELS_SQL
    )
    assert (
        area_under_roc(
            rows_of(
                scores_df.filter("NOT is_training").select("returned", "probability")
            )
        )
        >= 0.82
    )

    new_orders_df = table_from_list(
        spark,
        [(90.0, 3, 50.0), (None,) * 3],
        "amount double, quantity int, price double",
    )
    assert_sound_probabilities(
        classifiers.score(
            PipelineModel.load(str(tmp_path / "model")), new_orders_df, []
        )
    )


def test_exact_forest_uses_bagging_and_unrounded_features(spark, tmp_path):
    distinct_orders = [
        (1, 1, 1, 1, amount, date(2024, 1, 1), None, int(amount > 100))
        for amount in (100.0, 100.001)
    ]
    data_dir = write_tables(
        tmp_path / "data", shop_orders=distinct_orders * 50, products=[(1, 1, 90.0)]
    )
    scores_df = models.order_return_forest(
        spark, data_dir, str(tmp_path / "out"), exact=True
    )
    assert_rows(scores_df.select("returned", "prediction").distinct(), [(0, 0), (1, 1)])
    assert PipelineModel.load(str(tmp_path / "out/model")).stages[-1].getBootstrap()
    assert_rows(
        models.order_return_forest(spark, data_dir).select("probability").distinct(),
        [(0.5,)],
    )


def test_return_forest_scores_all_edge_case_orders(spark, awkward_dir):
    scores_df = models.order_return_forest(spark, awkward_dir)
    assert_matches_sql(
        scores_df.drop("probability", "prediction"), awkward_dir, ORDER_LABELS_SQL
    )
    assert_sound_probabilities(scores_df)


@pytest.mark.parametrize(("seen", "expected"), [(0, 0.0), (1, 1.0), (None, 0.5)])
def test_holdout_does_not_leak_and_single_class_gives_constant_probability(
    spark, tmp_path, seen, expected
):
    dates_and_labels = [(date(2024, 9, 30), seen), (date(2024, 10, 1), 0), (None, 1)]
    orders = [
        (1, 1, 1, 1, 9.0, order_date, None, label)
        for order_date, label in dates_and_labels
    ]
    scores_df = models.order_return_forest(
        spark, write_tables(tmp_path, shop_orders=orders, products=[])
    )
    assert_rows(scores_df.select("probability"), [(expected,)] * 3)


def test_random_forest_outperforms_logistic_regression_on_holdout(spark, shop_dir):
    regression, forest = (
        models.return_model_comparison(spark, shop_dir).orderBy("model").collect()
    )
    split_counts_sql = f"""
        SELECT count(*) FILTER (is_training), count(*) FILTER (NOT is_training),
               count(*) FILTER (NOT is_training AND returned = 1)
        FROM ({ORDER_LABELS_SQL}) WHERE returned IN (0, 1)
    """
    assert (regression.model, forest.model) == ("logistic_regression", "random_forest")
    assert (
        regression[1:4]
        == forest[1:4]
        == rows_of(query_duckdb(shop_dir, split_counts_sql))[0]
    )
    assert forest.auc >= 0.82 > regression.auc > 0.5
    assert forest.accuracy > 1 - forest.n_returned / forest.n_test


def test_duplicate_orders_are_weighted_by_count(spark, tmp_path):
    labels = [1] * 90 + [0] * 10
    orders = [
        (1, 1, 1, 1, 9.0, order_date, None, label)
        for order_date in (date(2024, 1, 1), None)
        for label in labels
    ]
    data_dir = write_tables(tmp_path, shop_orders=orders, products=[])
    assert_rows(
        models.return_model_comparison(spark, data_dir).drop("model"),
        [(100, 100, 90, 0.9, 0.5)] * 2,
    )
    assert_rows(
        models.order_return_forest(spark, data_dir).select("probability").distinct(),
        [(0.9,)],
    )


def test_return_forest_separates_classes_with_one_weighted_row_each(spark, tmp_path):
    distinct_orders = [
        (1, 1, 1, quantity, 9.0 * quantity, date(2024, 1, 1), None, int(quantity > 1))
        for quantity in (1, 5)
    ]
    scores_df = models.order_return_forest(
        spark, write_tables(tmp_path, shop_orders=distinct_orders * 20, products=[])
    )
    assert_rows(scores_df.select("returned", "prediction").distinct(), [(0, 0), (1, 1)])


def test_model_comparison_handles_empty_input(spark, empty_dir):
    assert_rows(
        models.return_model_comparison(spark, empty_dir).drop("model"),
        [(0, 0, 0, None, None)] * 2,
    )


def test_evaluation_is_exact_with_tied_scores(spark):
    df = spark.range(3000).selectExpr(
        "int(id % 7 < 2 OR id > 2500) AS label", "(id div 2) / 1500 AS probability"
    )
    scores_df = df.selectExpr("*", "int(probability > 0.5) AS prediction")
    labels_and_scores = rows_of(df)
    accuracy = np.mean([label == (score > 0.5) for label, score in labels_and_scores])
    expected = (
        3000,
        sum(label for label, _ in labels_and_scores),
        accuracy,
        area_under_roc(labels_and_scores),
    )
    assert classifiers.evaluate(scores_df) == pytest.approx(expected)
    weighted_df = (
        scores_df.groupBy(*scores_df.columns)
        .count()
        .withColumnRenamed("count", "weight")
    )
    assert classifiers.evaluate(weighted_df) == pytest.approx(expected)
    assert classifiers.evaluate(scores_df.filter("label = 1"))[3] is None


def test_embedding_classifier_log_loss_is_near_optimal(spark, shop_dir):
    scores = models.embedding_classifier(spark, shop_dir).collect()
    vectors, labels = zip(
        *rows_of(query_duckdb(shop_dir, "SELECT embedding, label FROM embeddings"))
    )
    loss = -np.mean(np.log([row.label_probability for row in scores]))
    assert len(scores) == len(labels)
    assert loss == pytest.approx(
        optimal_log_loss(np.array(vectors), np.array(labels)), abs=0.005
    )


def test_embedding_classifier_skips_incomplete_vectors_and_accepts_any_integer_label(
    spark, awkward_dir, tmp_path
):
    scores = (
        models.embedding_classifier(spark, awkward_dir, str(tmp_path))
        .orderBy("vec_id")
        .collect()
    )
    assert [row[:3] for row in scores] == [
        (1, -5, -5),
        (2, None, -5),
        (3, 1_000_000, 1_000_000),
        (4, 1_000_000, 1_000_000),
        (5, 3, 1_000_000),
    ]
    assert [row.label_probability for row in scores] == pytest.approx(
        [1, None, 2 / 3, 2 / 3, 1 / 3], abs=0.001
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(4, (1, 4, 4, 1.0)), (None, (1, None, None, None))]
)
def test_embedding_classifier_handles_single_class_or_unlabeled_input(
    spark, tmp_path, label, expected
):
    data_dir = write_tables(tmp_path, embeddings=[(1, [0.5] * 64, label)])
    assert_rows(models.embedding_classifier(spark, data_dir), [expected])
