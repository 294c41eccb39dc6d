"""Predict the risk of cancellation or return using logistic regression on features available at order time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log10,
    when,
)

from ordertide.functions.numbers import is_finite
from ordertide.functions.text import normalize_text, matches_any_label
from ordertide.models.holdout import hold_out_last_week
from ordertide.models.store import load_model, save_model
from ordertide.operators.joins import lookup
from ordertide.operators.silver import filter_timestamped_orders
from ordertide.operators.totals import global_aggregate
from ordertide.schemas import ENGLISH_STATUSES, StatusLabels
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import Table

# Minimum training orders for the baseline to use a payment method's failure rate instead of the overall rate.
BASELINE_MIN_ORDERS = 100

_FEATURES = ["_method", "_category", "_region", "_amount_known", "_log_amount"]
_NUM_HASHED_FEATURES = 2**14


def settled_orders(
    silver: DataFrame, statuses: StatusLabels = ENGLISH_STATUSES
) -> DataFrame:
    """Return the timestamped orders with a known outcome, adding the `failed` label."""
    settled = filter_timestamped_orders(silver).filter(
        matches_any_label("delivery_status", statuses.settled)
    )
    return settled.withColumn(
        "failed", matches_any_label("delivery_status", statuses.failed)
    )


def train(labelled_orders: DataFrame) -> PipelineModel:
    """Fit the model on order counts grouped by features and label, so solver iterations never rescan the orders."""
    counts = materialize(
        _with_features(labelled_orders)
        .groupBy(*_FEATURES, col("failed").cast("int").alias("label"))
        .count()
    )
    n_orders, n_failures = counts.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()
    if not n_orders or n_failures in (0, n_orders):
        failure_rate = n_failures / n_orders if n_orders else 0.5
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double({failure_rate}) AS risk FROM __THIS__"
                )
            ]
        )

    # Feature hashing needs no vocabulary, so unseen and misspelt values need no special handling.
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    # The L2 penalty is equivalent to a standard normal prior on each weight, which shrinks the weights of rare values.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / n_orders, standardization=False, tol=1e-5
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(counts))])


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add each order's `risk`, between 0 and 1. Supports both batch and streaming DataFrames."""
    scored = model.transform(_with_features(orders))
    risk = (
        col("risk")
        if "risk" in scored.columns
        else vector_to_array(col("probability"))[1]
    )
    return scored.select(*orders.columns, risk.alias("risk"))


def score_open_orders(
    silver: DataFrame, model_folder: str, statuses: StatusLabels = ENGLISH_STATUSES
) -> DataFrame:
    """Train on all settled orders, save the model, and return the `risk` of each open order."""
    model = train(settled_orders(silver, statuses))
    save_model(silver.sparkSession, model, model_folder)
    is_settled = coalesce(
        matches_any_label("delivery_status", statuses.settled), lit(False)
    )
    return score(model, silver.filter(~is_settled)).select(
        "ingest_seq", "order_id", "risk"
    )


def backtest_failure_risk(
    silver: DataFrame,
    model_folder: str,
    risks: Table,
    scores: Table,
    statuses: StatusLabels = ENGLISH_STATUSES,
) -> None:
    """Train on all but the latest week, save the model, and write the holdout week's predicted risks and log loss."""
    split = hold_out_last_week(settled_orders(silver, statuses))
    save_model(silver.sparkSession, train(split.training), model_folder)
    scored = score(load_model(silver.sparkSession, model_folder), split.held_out)
    risks.replace(
        scored.select("ingest_seq", "order_id", "failed", "risk", "payment_method")
    )
    scores.replace(_compute_log_losses(risks.read(), split.training))


def _with_features(orders: DataFrame) -> DataFrame:
    has_valid_amount = coalesce(
        is_finite("total_amount") & (col("total_amount") > 0), lit(False)
    )
    # Log10 of the amount relative to a typical order of one million, rounded to one decimal place.
    log_amount = when(
        has_valid_amount, F.round(log10("total_amount") - 6, 1)
    ).otherwise(0.0)
    features = [
        normalize_text("payment_method"),
        col("category"),
        col("region"),
        has_valid_amount,
        log_amount,
    ]
    return orders.withColumns(dict(zip(_FEATURES, features, strict=True)))


def _compute_log_losses(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model and of the baseline (training failure rate per payment method)."""
    failed = col("failed").cast("double")
    by_method = training.groupBy("payment_method")
    method_stats = materialize(
        by_method.agg(count("*").alias("orders"), avg(failed).alias("rate"))
    )
    overall_rate = global_aggregate(
        method_stats, F.sum(col("orders") * col("rate")) / F.sum("orders")
    )
    frequent_methods = method_stats.filter(col("orders") >= BASELINE_MIN_ORDERS)
    with_rates = lookup(
        scored.select("payment_method", "failed", "risk"),
        frequent_methods,
        ["payment_method"],
    )

    def log_loss(risk_col: str) -> Column:
        likelihood = when(col("failed"), col(risk_col)).otherwise(1 - col(risk_col))
        return avg(-log(greatest(likelihood, lit(1e-15))))

    return with_rates.withColumn(
        "baseline", coalesce("rate", overall_rate, lit(0.5))
    ).agg(
        count("*").alias("order_count"),
        log_loss("risk").alias("model_log_loss"),
        log_loss("baseline").alias("baseline_log_loss"),
    )
