"""Customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from tillhouse.entities import ORDERS
from tillhouse.functions.money import sum_or_zero
from tillhouse.learning.fits import save_model
from tillhouse.session import materialize, new_scratch_path
from tillhouse.sources.feeds import Feeds

RFM_FEATURES = ("recency_days", "order_count", "spend")


def buying_habits(orders: DataFrame) -> DataFrame:
    """Compute RFM features per customer. Recency is relative to the latest date in ``orders``."""
    customers = (
        orders.dropna(subset=["customer_id", "order_timestamp"])
        .groupBy("customer_id")
        .agg(
            F.max("order_timestamp").cast("date").alias("last_day"),
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("spend"),
        )
    )
    customers = materialize(customers, "buying-habits")
    (latest_order_date,) = customers.select(F.max("last_day")).first()
    recency = datediff(lit(latest_order_date), "last_day")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )


def fit_segments(rfm_df: DataFrame, num_segments: int = 5) -> PipelineModel:
    """Fit k-means on log-scaled, standardised RFM features. The model adds a ``segment`` column."""
    log_exprs = ", ".join(
        f"ln(1 + greatest({name}, 0)) AS log_{name}" for name in RFM_FEATURES
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in RFM_FEATURES], outputCol="logs"
            ),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(
                k=num_segments, seed=1, maxIter=30, tol=0.01, predictionCol="segment"
            ),
        ]
    ).fit(rfm_df)


def predict_segment(rfm_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``segment`` whose centroid is nearest to each customer's RFM features."""
    return model.transform(rfm_df).select(*rfm_df.columns, "segment")


def assign_segments(feeds: Feeds, model: PipelineModel) -> DataFrame:
    """Segment all customers with orders, including new ones, using a previously fitted model."""
    return predict_segment(buying_habits(feeds.current(ORDERS)), model)


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster customers with orders into five segments and save the model in ``target/model``."""
    rfm_df = buying_habits(Feeds(spark, source).current(ORDERS))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))
    model = fit_segments(rfm_df)
    save_model(spark, model, f"{target or new_scratch_path(spark, 'segments')}/model")
    return predict_segment(rfm_df, model)
