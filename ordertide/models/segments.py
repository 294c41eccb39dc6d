"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, log, log1p

from ordertide.models.store import save_model
from ordertide.reports.customers import build_customer_profiles

NUM_SEGMENTS = 5
_PROFILE_COLUMNS = ["customer_id", "order_count", "total_sales", "recency_days"]


def train(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> PipelineModel:
    """Fit the scaler and k-means pipeline. Requires at least one customer profile."""
    scaler = StandardScaler(inputCol="_point", outputCol="_scaled", withMean=True)
    kmeans = KMeans(
        featuresCol="_scaled",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    # The default solver fails when there are fewer distinct points than segments.
    return Pipeline(stages=[scaler, kmeans.setSolver("row")]).fit(
        _with_feature_vector(profiles)
    )


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid, including for customers not seen in training."""
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "segment"
    )


def segment_customers(silver: DataFrame, model_folder: str) -> DataFrame:
    """Train on all customers, save the model, and return each customer's profile and segment."""
    profiles = build_customer_profiles(silver).select(*_PROFILE_COLUMNS)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    model = train(profiles)
    save_model(silver.sparkSession, model, model_folder)
    return assign_segments(model, profiles)


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    # Log-transform so that a few outlier customers do not dominate the clustering.
    log_features = {
        "_frequency": log("order_count"),
        "_spend": log1p(greatest("total_sales", lit(0.0))),
    }
    return VectorAssembler(
        inputCols=["recency_days", *log_features], outputCol="_point"
    ).transform(profiles.withColumns(log_features))
