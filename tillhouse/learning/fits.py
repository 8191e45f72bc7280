"""Versioned model storage, so that jobs can be rerun and scoring can load the latest model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillhouse.sources import files


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model to the next version subdirectory, then write a completion marker."""
    versions = [
        int(name) for name in files.list_names(spark, model_dir) if name.isdigit()
    ]
    version_path = f"{model_dir}/{max(versions, default=0) + 1}"
    model.save(version_path)
    files.write_text_atomic(spark, f"{version_path}.saved", "")


def load_latest_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version in ``model_dir`` that has a completion marker."""
    markers = [
        name for name in files.list_names(spark, model_dir) if name.endswith(".saved")
    ]
    if not markers:
        raise FileNotFoundError(f"{model_dir} has no saved model")
    return PipelineModel.load(
        f"{model_dir}/{max(int(m.removesuffix('.saved')) for m in markers)}"
    )
