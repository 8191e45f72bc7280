"""Record a model's holdout score alongside its baseline score."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tillhouse.frames import create_literal_df
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)


def report_evaluation(
    spark: SparkSession,
    target: str,
    metric: str,
    model_score: float,
    baseline_score: float,
) -> None:
    """Log the model and baseline scores and write them to the ``target/evaluation`` table."""
    log.info(
        "held-out %s: %s for the model, %s for the baseline",
        metric,
        model_score,
        baseline_score,
    )
    scores = [(metric, float(model_score), float(baseline_score))]
    Table(spark, f"{target}/evaluation").replace(
        create_literal_df(spark, scores, "metric string, model double, baseline double")
    )
