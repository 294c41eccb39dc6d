"""Tests for the models, evaluated on holdout weeks."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from ordertide.functions.times import DAY
from ordertide.models import failure_risk, recommendations, sales_forecast, segments
from ordertide.models.holdout import hold_out_last_week
from ordertide.models.minute_forecast import (
    forecast_errors,
    forecast_minutes,
    update_minute_profile,
    with_actual_sales,
)
from ordertide.models.store import load_model
from ordertide.operators.gold import windowed_sales
from ordertide.schemas import SILVER_SCHEMA
from ordertide.sources.scratch import materialize
from ordertide.sources.shop import Shop
from ordertide.streaming.forecast import forecast_live
from tests.builders import (
    FailAfterWriteTable,
    at,
    make_df,
    collect_dicts,
    make_silver_row,
    unreadable,
    values,
)


@pytest.fixture(scope="module")
def history(spark, data_root):
    return Shop(spark, str(data_root / "sf0.1")).silver.read()


def test_holdout_covers_seven_days_ending_on_latest_date(spark):
    event_seconds = [3 * DAY - 0.000001, 3 * DAY, 9 * DAY + 1]
    split = hold_out_last_week(
        make_df(
            spark,
            SILVER_SCHEMA,
            [make_silver_row(*args) for args in enumerate(event_seconds)],
        )
    )
    assert (
        values(split.training, "ingest_seq"),
        values(split.held_out, "ingest_seq"),
    ) == ([0], [1, 2])


def test_weekly_forecast_beats_baselines_without_holdout_leakage(history, lake):
    forecasts = lake.table("forecasts")
    scores = lake.table("scores")
    sales_forecast.backtest_sales_forecast(history, forecasts, scores)
    (errors,), original_forecasts = collect_dicts(scores.read()), values(
        forecasts.read(), "forecast_sales"
    )
    assert errors["model_error"] < min(
        errors["same_hour_error"], errors["mean_hour_error"]
    )

    is_holdout = col("timestamp") >= hold_out_last_week(history).start
    modified_df = history.withColumn(
        "total_amount", when(is_holdout, 1.0).otherwise(col("total_amount"))
    )
    sales_forecast.backtest_sales_forecast(modified_df, forecasts, scores)
    assert values(forecasts.read(), "forecast_sales") == pytest.approx(
        original_forecasts
    )


def test_day_factors_fit_growth_and_weekday_seasonality_despite_outlier():
    sales = {
        day: 1000 * 1.01**day * (2 if day % 7 == 5 else 1) for day in range(-42, 0)
    } | {-10: 1e9}
    factors = sales_forecast.DayFactors.fit(sales)
    assert factors.daily_growth == pytest.approx(1.01)
    assert factors.weekday == pytest.approx([1, 1, 1, 1, 1, 2, 1])


def test_minute_forecast_predicts_daily_peak_and_province_shares(spark):
    def get_sales(minute):
        return 1000 if 720 <= minute % 1440 < 780 else 100

    origin = 3 * 1440 + 715
    orders = [
        make_silver_row(
            minute,
            minute * 60,
            city_province=province,
            total_amount=get_sales(minute) * share,
        )
        for minute in range(origin)
        for province, share in {"large": 0.75, "small": 0.25}.items()
    ]
    gold_df = windowed_sales(make_df(spark, SILVER_SCHEMA, orders))
    profile = update_minute_profile(
        gold_df,
        update_minute_profile(gold_df.where(col("window_start") < at(days=1.5))),
    )
    forecasts = values(
        forecast_minutes(profile, int(at(minutes=origin).timestamp()), 15),
        "window_start",
        "forecast_sales",
    )
    by_horizon = [
        (start - at(minutes=origin), round(forecast)) for start, forecast in forecasts
    ]
    assert by_horizon[:2] == [(timedelta(0), 25), (timedelta(0), 75)]
    assert by_horizon[-2:] == [
        (timedelta(minutes=14), 250),
        (timedelta(minutes=14), 750),
    ]


def test_weekly_forecast_trains_on_old_history(spark, lake):
    old_orders = [make_silver_row(hour, hour * 3600) for hour in range(28 * 24)]
    silver_df = make_df(
        spark, SILVER_SCHEMA, [*old_orders, make_silver_row(9999, 140 * DAY)]
    )
    sales_forecast.backtest_sales_forecast(
        silver_df, lake.table("forecasts"), lake.table("scores")
    )
    assert values(lake.table("forecasts").read(), "forecast_sales") == pytest.approx(
        [100] * 168
    )


def test_live_forecast_retains_sales_history_without_rereading_it(spark, lake):
    forecasts = lake.table("forecasts")

    def append_and_forecast(day, province, table=forecasts):
        lake.gold.append(
            windowed_sales(
                make_df(
                    spark,
                    SILVER_SCHEMA,
                    [make_silver_row(0, day * DAY, city_province=province)],
                )
            )
        )
        forecast_live(
            lake.gold.read_stream(), lake.table("profile"), table
        ).awaitTermination()

    append_and_forecast(0, "old")
    with unreadable(lake.gold.path):
        with pytest.raises(StreamingQueryException, match="the job was lost"):
            append_and_forecast(
                60, "middle", FailAfterWriteTable(spark, forecasts.path)
            )
        append_and_forecast(100, "new")
    latest = dict(
        values(
            forecasts.read().where(col("window_start") == at(60, days=100)),
            "city_province",
            "forecast_sales",
        )
    )
    assert latest["new"] > 0
    assert [
        latest[name] / latest["new"] for name in ("middle", "old")
    ] == pytest.approx([0.95**40, 0.95**100])


def test_live_forecast_is_scored_against_last_hour_mean_baseline(spark):
    gold_df = windowed_sales(
        make_df(
            spark,
            SILVER_SCHEMA,
            [
                make_silver_row(0, 0, total_amount=120),
                make_silver_row(1, 120, total_amount=100),
            ],
        )
    )
    forecasts_df = forecast_minutes(
        update_minute_profile(gold_df.where(col("window_end") <= at(60))),
        int(at(60).timestamp()),
        15,
    )
    assert values(forecast_errors(with_actual_sales(forecasts_df, gold_df))) == [
        (2, 120 + 20, 2 + 98)
    ]


def test_failure_risk_beats_payment_method_baseline(history, lake):
    risks = lake.table("risks")
    scores = lake.table("scores")
    failure_risk.backtest_failure_risk(history, lake.folder("model"), risks, scores)
    (losses,), predictions = collect_dicts(scores.read()), values(
        risks.read(), "failed", "risk"
    )
    log_loss = -np.mean(
        [math.log(risk if failed else 1 - risk) for failed, risk in predictions]
    )
    assert losses["model_log_loss"] == pytest.approx(log_loss)
    assert losses["model_log_loss"] < losses["baseline_log_loss"]


def test_failure_risk_falls_back_to_observed_rate_for_single_class(spark, lake):
    orders = [
        make_silver_row(1, 0, delivery_status=" Returned"),
        make_silver_row(2, 30 * DAY, delivery_status="delivered"),
    ]
    risks = lake.table("risks")
    failure_risk.backtest_failure_risk(
        make_df(spark, SILVER_SCHEMA, orders),
        lake.folder("model"),
        risks,
        lake.table("loss"),
    )
    assert values(risks.read(), "ingest_seq", "failed", "risk") == [(2, False, 1.0)]


def test_segments_are_compact_and_reproducible_from_saved_model(spark, history, lake):
    segments_df = segments.segment_customers(history, lake.folder("model"))
    customers = segments_df.toArrow().to_pandas()
    features = np.c_[
        customers.recency_days,
        np.log(customers.order_count),
        np.log1p(customers.total_sales.clip(0)),
    ]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[customers.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == customers.segment).mean() >= 0.97
    assert (
        distances[customers.index, customers.segment].sum() <= 0.6 * (features**2).sum()
    )

    reassigned_df = segments.assign_segments(
        load_model(spark, lake.folder("model")), segments_df.drop("segment")
    )
    assert values(reassigned_df, "customer_id", "segment") == values(
        segments_df, "customer_id", "segment"
    )


def test_recommendation_hit_rate_beats_best_sellers(history, lake):
    recommendations.backtest_recommendations(
        history, lake.table("recommendations"), lake.table("hits")
    )
    hits = dict(values(lake.table("hits").read()))
    assert hits["model"] > 1.2 * hits["best_sellers"] > 0


def test_recommendation_list_is_short_only_when_candidates_are_exhausted(spark):
    purchases = {"has_all": "abcdefg", "has_most": "abcde", "has_one": "a"}
    orders = [
        make_silver_row(1, 0, customer_id=customer, product_id=item)
        for customer, items in purchases.items()
        for item in items
    ]
    best_sellers = values(
        recommendations.Recommender(
            make_df(spark, SILVER_SCHEMA, orders)
        ).recommend_best_sellers()
    )
    expected = {"has_most": "fg", "has_one": "bcdef"}
    assert best_sellers == [
        (customer, rank, item)
        for customer, items in expected.items()
        for rank, item in enumerate(items, 1)
    ]


def test_recommender_does_not_materialize_string_ids_per_purchase(spark, monkeypatch):
    materialized_id_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_id_counts.extend(
            materialized_df.count()
            for _, dtype in materialized_df.dtypes
            if dtype == "string"
        )
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    purchases = [
        (f"c{customer}", f"p{(customer + offset) % 120}")
        for customer in range(40)
        for offset in range(100)
    ]
    model = recommendations.Recommender(
        make_df(spark, "customer_id string, product_id string", purchases)
    )
    assert model.recommend().count() == 40 * 5
    assert 0 < sum(materialized_id_counts) < len(purchases) / 4


def test_top_recommendations_are_exact_with_hot_keys_and_chunked_lists(
    big_data_spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_LIST_PIECE", 7)
    monkeypatch.setattr(recommendations, "MIN_HOT_ROWS", 1)
    rng = np.random.default_rng(0)
    purchases = [
        (f"c{customer}", f"p{customer % 3 * 10 + item}")
        for customer in range(30)
        for item in rng.integers(10, size=4)
    ]
    purchases += [("reseller", f"p{item}") for item in range(27)] + [
        (f"c{customer}", "staple") for customer in range(25)
    ]
    model = recommendations.Recommender(
        make_df(big_data_spark, "customer_id string, product_id string", purchases)
    )

    purchased_items = defaultdict(set)
    sales = Counter(item for _, item in purchases)
    for customer, item in purchases:
        purchased_items[customer].add(item)
    assignments = values(model.tastes(), "customer_id", "taste", "purchases")
    assert [(customer, count) for customer, _, count in assignments] == [
        (customer, len(purchased_items[customer]))
        for customer in sorted(purchased_items)
    ]

    buyer_counts = Counter(
        (cluster, item)
        for customer, cluster, _ in assignments
        for item in purchased_items[customer]
    )
    expected = []
    priors = {
        item: recommendations.PRIOR_PURCHASES * count / len(purchases)
        for item, count in sales.items()
    }
    for customer, cluster, _ in assignments:
        candidates = sorted(
            sales.keys() - purchased_items[customer],
            key=lambda item: (-buyer_counts[cluster, item] - priors[item], item),
        )
        expected += [
            (customer, rank, item) for rank, item in enumerate(candidates[:5], 1)
        ]
    assert values(model.recommend()) == expected
