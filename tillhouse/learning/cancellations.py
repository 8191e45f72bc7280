"""Predict whether an order will be cancelled from its initial attributes."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, min_by, struct, when

from tillhouse.entities import ORDERS
from tillhouse.functions.text import normalise_text
from tillhouse.functions.times import timestamp_literal
from tillhouse.learning.evaluation import report_evaluation
from tillhouse.learning.fits import save_model
from tillhouse.operators.changes import is_delete
from tillhouse.operators.joins import lookup
from tillhouse.session import run_concurrently, materialize, new_scratch_path
from tillhouse.sources.feeds import Feeds

FEATURES = (
    "customer_id",
    "store_id",
    "order_timestamp",
    "payment_method",
    "total_amount",
)

# Saved with the model so that training and scoring use identical preprocessing.
_FEATURE_SQL = """
SELECT *,
       coalesce(lower(trim(payment_method)), '') AS payment,
       coalesce(string(store_id), '') AS store,
       coalesce(string(customer_id), '') AS customer,
       ln(1 + greatest(total_amount, 0)) AS log_amount,
       int(total_amount IS NULL) AS no_amount
FROM __THIS__
"""
# Feature vector size. Hashing bounds the model size without dropping any feature.
_NUM_HASH_FEATURES = 1 << 16
# L2 penalty on the weights. It is fixed, so regularisation weakens as the training set grows.
_PRIOR_PRECISION = 4.0


def first_looks(changes: DataFrame) -> DataFrame:
    """Return each non-deleted order's initial features and its current ``cancelled`` label."""
    initial_features = min_by(struct(*FEATURES), when(~is_delete(), col("change_seq")))
    is_cancelled = normalise_text("order_status").eqNullSafe("cancelled")
    label = max_by(when(~is_delete(), is_cancelled), "change_seq")
    orders = changes.groupBy("order_id").agg(
        initial_features.alias("first"), label.alias("cancelled")
    )
    return orders.dropna(subset="cancelled").select("order_id", "first.*", "cancelled")


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``cancelled`` on payment method, store, customer and amount."""
    feature_cols = ["payment", "store", "customer", "log_amount", "no_amount"]
    return Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURE_SQL),
            FeatureHasher(
                inputCols=feature_cols,
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            LogisticRegression(
                family="binomial",
                regParam=_PRIOR_PRECISION / train_df.count(),
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ),
        ]
    ).fit(train_df.withColumn("label", col("cancelled").cast("double")))


def predict_risk(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``risk`` column with each order's predicted cancellation probability."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(orders).select(*orders.columns, risk.alias("risk"))


def score_orders(feeds: Feeds, model: PipelineModel) -> DataFrame:
    """Score the cancellation risk of every non-deleted order with a previously fitted model."""
    return predict_risk(first_looks(feeds.changes(ORDERS)), model).select(
        "order_id", "risk"
    )


def cancellation_risk(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2026, 8, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on orders placed before ``cutoff`` and score those placed on or after it.

    Writes the ``model`` and an ``evaluation`` table to ``target``. The evaluation compares holdout
    ROC AUC with a baseline that predicts the historical cancellation rate per payment method.
    If there is no training data, no model is fitted and every risk defaults to 0.5.
    """
    orders = materialize(
        first_looks(Feeds(spark, source).changes(ORDERS)), "first-looks"
    )
    is_before_cutoff = col("order_timestamp") < timestamp_literal(cutoff)
    train_df = orders.filter(is_before_cutoff)
    holdout_df = orders.filter(~is_before_cutoff)
    if train_df.isEmpty():
        return holdout_df.select("order_id", "cancelled", lit(0.5).alias("risk"))

    target = target or new_scratch_path(spark, "cancellations")
    model = fit_risk_model(train_df)
    predictions = predict_risk(holdout_df, model)
    _, model_auc, baseline_auc = run_concurrently(
        spark,
        [
            lambda: save_model(spark, model, f"{target}/model"),
            lambda: _compute_roc_auc(predictions),
            lambda: _compute_roc_auc(_predict_baseline_risk(holdout_df, train_df)),
        ],
    )
    report_evaluation(spark, target, "area_under_roc", model_auc, baseline_auc)
    return predictions.select("order_id", "cancelled", "risk")


def _predict_baseline_risk(orders: DataFrame, train_df: DataFrame) -> DataFrame:
    cancellation_rate = avg(col("cancelled").cast("double"))
    rates_by_method = train_df.groupBy("payment_method").agg(
        cancellation_rate.alias("risk")
    )
    predictions = lookup(
        orders, rates_by_method, "payment_method", spread_by="order_id"
    )
    return predictions.withColumn(
        "risk", coalesce("risk", train_df.select(cancellation_rate).scalar())
    )


def _compute_roc_auc(predictions: DataFrame) -> float:
    labelled = predictions.select(
        "risk", col("cancelled").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
