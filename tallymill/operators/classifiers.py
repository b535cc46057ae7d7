"""Train, apply and evaluate binary classifiers with Spark ML.

Each model is a single `PipelineModel` containing the preprocessing stages and the classifier, so it can be
saved, loaded and applied to raw data. The ``label`` column holds the class, 0 or 1. The optional ``weight``
column holds the number of identical records that a row represents.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when


def fit(
    feature_stages: Sequence[Transformer], classifier: Estimator, training_df: DataFrame
) -> PipelineModel:
    """Fit the classifier on the ``features`` produced by ``feature_stages`` and return the combined pipeline.

    If either class is missing from the training data, return a constant model that predicts the observed
    positive rate, or 0.5 if the data is empty.
    """
    # Cache the features because training makes multiple passes over the data.
    features_df = (
        PipelineModel(list(feature_stages))
        .transform(_with_default_weight(training_df))
        .select("label", "weight", "features")
    )
    features_df.persist()
    try:
        positive_rate = features_df.agg(avg("label")).first()[0]
        if positive_rate is not None and 0 < positive_rate < 1:
            classifier_model = classifier.fit(
                features_df, {classifier.getParam("weightCol"): "weight"}
            )
            return strip_training_summaries(
                PipelineModel([*feature_stages, classifier_model])
            )
    finally:
        features_df.unpersist()
    probability = 0.5 if positive_rate is None else positive_rate
    constant_stage = SQLTransformer(
        statement=f"SELECT *, {1 - probability}D AS _no, {probability}D AS _yes FROM __THIS__"
    )
    return PipelineModel(
        [
            constant_stage,
            VectorAssembler(inputCols=["_no", "_yes"], outputCol="probability"),
        ]
    )


def strip_training_summaries(model: PipelineModel) -> PipelineModel:
    """Remove training summaries in place and return the model, as if it had been saved and reloaded.

    A summary references the session and would be serialized with every scoring task. In Spark 4.1,
    that fails once the session has used an `Observation`.
    """
    for stage in model.stages:
        if isinstance(stage, HasTrainingSummary):
            stage._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def score(
    model: PipelineModel, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, the positive-class ``probability`` and a ``prediction`` (1 if above 0.5)."""
    scored_df = model.transform(df).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("probability")
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def evaluate(scored_df: DataFrame) -> tuple[int, int, float | None, float | None]:
    """Return the weighted row count, positive count, accuracy and exact ROC AUC of scored rows with a ``label``.

    The input is scanned twice. AUC is None unless both classes are present.
    """

    def weighted_count_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("weight"))), lit(0))

    scored_df = _with_default_weight(scored_df)
    conditions = [lit(True), col("label") == 1, col("prediction") == col("label")]
    n_rows, n_positive, n_correct = scored_df.agg(
        *map(weighted_count_if, conditions)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight", numBins=0
    )
    accuracy = n_correct / n_rows if n_rows else None
    return (
        n_rows,
        n_positive,
        accuracy,
        evaluator.evaluate(scored_df) if 0 < n_positive < n_rows else None,
    )


def _with_default_weight(df: DataFrame) -> DataFrame:
    return df if "weight" in df.columns else df.withColumn("weight", lit(1))
