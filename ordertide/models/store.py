"""Model storage. Each save creates a new version, so scoring jobs never read a partially written model."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ordertide.sources import files


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a model as the next version in `folder`."""
    with files.staging(spark, folder) as staging_path:
        model.save(staging_path)
        files.publish_next(spark, staging_path, folder, "version=")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from `folder`."""
    return PipelineModel.load(files.get_latest_published(spark, folder, "version="))
