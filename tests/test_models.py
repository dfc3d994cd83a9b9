"""Tests for persisted model artifacts and holdout leakage, using synthetic traffic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cellmeter.functions.times import WEEK, shifted
from cellmeter.models import anomalies, categories, load_forecast, segments, silence
from cellmeter.models.periods import get_holdout_start, received_since
from cellmeter.sources.tables import flow_records
from tests.support import assert_same_rows, timestamp_at, flows


def test_saved_centroids_assign_new_phones_to_segments(spark, tmp_path):
    def make_phone_flows(names):
        rows = [
            {"phone": name, "category": name[0] if i else "x"}
            for name in names
            for i in range(10)
        ]
        return flows(spark, *rows)

    train_phones = [f"{category}{i}" for category in "abcdef" for i in range(4)]
    fitted = {
        row.phone: row.segment
        for row in segments.segment_phones(
            make_phone_flows(train_phones), f"{tmp_path}/centres"
        ).collect()
    }
    assert (
        len({(phone[0], segment) for phone, segment in fitted.items()})
        == len(set(fitted.values()))
        == 6
    )
    (assignment,) = segments.assign_phones(
        make_phone_flows(["c-new"]), f"{tmp_path}/centres"
    ).collect()
    assert assignment.segment == fitted["c0"]
    assert assignment.centre_distance == pytest.approx(0, abs=1e-7)


def test_segmentation_handles_300_categories(spark, tmp_path):
    broad_rows = [
        {"phone": f"broad{i}", "category": f"c{category_id}"}
        for i in range(60)
        for category_id in range(295)
    ]
    niche_rows = [
        {"phone": f"{category}{i}", "category": category}
        for category in "vwxyz"
        for i in range(9)
        for _ in range(10)
    ]
    records = flows(spark, *broad_rows, *niche_rows)
    fitted = segments.segment_phones(records, f"{tmp_path}/centres")
    assert (
        fitted.selectExpr("left(phone, 1)", "segment").distinct().count()
        == fitted.select("segment").distinct().count()
        == 6
    )
    assert_same_rows(
        fitted.drop("centre_distance"),
        segments.assign_phones(records, f"{tmp_path}/centres").drop("centre_distance"),
    )


def make_flow_record(day: int, category: str | None, down_flow: int) -> dict:
    counters = {
        "up_packets": 5,
        "down_packets": 10,
        "up_flow": 500,
        "down_flow": down_flow,
    }
    return {"received_at": timestamp_at(days=day), "category": category} | counters


def test_classifier_excludes_holdout_from_training_and_reports_accuracy(
    spark, tmp_path
):
    flow_sizes = {"chat": 900, "video": 14_000}
    train_rows = [
        make_flow_record(0, category, size + i)
        for category, size in flow_sizes.items()
        for i in range(5)
    ]
    holdout_rows = [
        make_flow_record(9, "chat", 950),
        make_flow_record(9, "new", 13_000),
        make_flow_record(9, "", 13_000),
    ]
    predictions = categories.classify_held_out(
        flows(spark, *train_rows, *holdout_rows), f"{tmp_path}/out"
    )
    assert_same_rows(
        predictions, [(10, "chat", "chat"), (11, "new", "video"), (12, None, "video")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{categories.ACCURACY}"), [(2, 0.5)]
    )


@pytest.mark.parametrize("per_pass", [2, 3, 100])
def test_classifier_scores_all_categories_regardless_of_pass_count(
    spark, tmp_path, monkeypatch, per_pass
):
    monkeypatch.setattr(categories, "CATEGORIES_PER_PASS", per_pass)
    rows = [
        make_flow_record(day, category, 2**i)
        for day in (0, 9)
        for i, category in enumerate("fbdace")
    ]
    predictions = categories.classify_held_out(flows(spark, *rows), f"{tmp_path}/out")
    assert_same_rows(
        predictions,
        [(flow_id, category, category) for flow_id, category in enumerate("fbdace", 6)],
    )


def test_classifier_predicts_null_without_training_data(spark, tmp_path):
    predictions = categories.classify_held_out(
        flows(spark, make_flow_record(0, "chat", 900)), f"{tmp_path}/out"
    )
    assert_same_rows(predictions, [(0, "chat", None)])


def test_forecast_captures_daily_seasonality_and_ignores_holdout_week(spark, tmp_path):
    history = [
        {"ip": "a", "received_at": timestamp_at(days=day, hours=12)}
        for day in range(21)
        for _ in range(40)
    ]
    holdout_spike = [
        {"ip": ip, "received_at": timestamp_at(days=27, hours=3)} for ip in "ab" * 50
    ]
    forecast_df = load_forecast.forecast_held_out(
        flows(spark, *history, *holdout_spike), f"{tmp_path}/errors"
    )
    forecasts = [
        row.forecast_records for row in forecast_df.orderBy("hour_start").collect()
    ]
    assert forecasts == pytest.approx(
        [40 * (hour % 24 == 12) for hour in range(168)], rel=0.2, abs=0.5
    )
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert (errors.zero_error, errors.last_week_error) == (50**2, 50**2 + 7 * 40**2)
    assert_same_rows(
        load_forecast.forecast_coming_week(flows(spark, *history)),
        forecast_df.drop("actual_records"),
    )


def test_forecast_is_robust_to_spike_of_duplicates(spark, tmp_path):
    steady_rows = [
        {"ip": "a", "received_at": timestamp_at(hours=hour)} for hour in range(4 * 168)
    ]
    forecast_df = load_forecast.forecast_held_out(
        flows(spark, *steady_rows, *steady_rows[:1] * 1000), f"{tmp_path}/errors"
    )
    assert [row.forecast_records for row in forecast_df.collect()] == pytest.approx(
        [1] * 168, rel=0.25
    )


def test_forecast_beats_naive_baselines_after_long_gap(spark, samples, tmp_path):
    records = flow_records(spark, f"{samples}/sf0.01")
    is_last_week = received_since(get_holdout_start(records, 7))
    shifted_received_at = F.when(
        is_last_week, shifted("received_at", 8 * WEEK)
    ).otherwise(F.col("received_at"))
    load_forecast.forecast_held_out(
        records.withColumn("received_at", shifted_received_at), f"{tmp_path}/errors"
    )
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.forecast_error < 0.9 * min(errors.zero_error, errors.last_week_error)


@pytest.mark.parametrize("days", [28, 30, 36])
def test_silence_model_meets_auc_threshold_with_short_history(
    spark, samples, tmp_path, days
):
    records = flow_records(spark, f"{samples}/sf0.1")
    silence.predict_held_out(
        records.filter(received_since(get_holdout_start(records, days))),
        f"{tmp_path}/out",
    )
    assert (
        json.loads((tmp_path / "out" / silence.QUALITY).read_text())["area_under_roc"]
        >= 0.65
    )


def test_phone_features_use_full_history(spark):
    active_days = {"old": [-300, 0], "new": [0]}
    activity = silence.compute_daily_activity(
        flows(
            spark,
            *[
                {"phone": phone, "received_at": timestamp_at(days=day)}
                for phone in active_days
                for day in active_days[phone]
            ],
        )
    )
    features = silence.build_phone_features(
        activity, int(timestamp_at(days=1).timestamp()) // 86_400
    )
    assert_same_rows(features.select("phone", "known_days"), [("old", 301), ("new", 1)])


def test_silence_risk_scores_do_not_leak_future_data(spark, tmp_path):
    rng = random.Random(5)
    end_days = {str(i): min(rng.randrange(10, 70), 56) for i in range(150)}
    rows = [
        {"phone": phone, "received_at": timestamp_at(days=day)}
        for phone, end_day in end_days.items()
        for day in range(end_day)
    ]
    predictions = silence.predict_held_out(flows(spark, *rows), f"{tmp_path}/out")
    masked_rows = [
        row for row in rows if row["received_at"] < timestamp_at(days=42)
    ] + [{"received_at": timestamp_at(days=55)}]
    masked_predictions = silence.predict_held_out(
        flows(spark, *masked_rows), f"{tmp_path}/blind"
    )
    assert_same_rows(
        predictions.drop("went_silent"),
        masked_predictions.drop("went_silent"),
        tolerance=1e-6,
    )
    assert (
        json.loads((tmp_path / "out" / silence.QUALITY).read_text())["area_under_roc"]
        > 0.7
    )

    loaded_model = silence.SilenceModel.load(spark, f"{tmp_path}/out/{silence.MODEL}")
    cutoff_day = int(timestamp_at(days=42).timestamp()) // 86_400
    features = silence.build_phone_features(
        silence.compute_daily_activity(flows(spark, *rows)), cutoff_day
    )
    assert_same_rows(
        features.select("phone", loaded_model.risk()), predictions.drop("went_silent")
    )
    future_predictions = silence.predict_coming_weeks(
        flows(spark, *masked_rows[:-1]), f"{tmp_path}/out"
    )
    assert_same_rows(future_predictions, predictions.drop("went_silent"))


def test_anomalies_report_dominant_signal(spark):
    def make_phone_rows(phone, **overrides):
        defaults = {
            "phone": phone,
            "host": "s",
            "access_point": "p",
            "up_flow": 10,
            "down_flow": 900,
            "status": 200,
        }
        daily_rows = [
            defaults | {"started_at": timestamp_at(days=day)} for day in range(20)
        ]
        return [
            row | {column: value_fn(day) for column, value_fn in overrides.items()}
            for day, row in enumerate(daily_rows)
        ]

    rows = [row for i in range(60) for row in make_phone_rows(str(i))]
    rows += make_phone_rows("roamer", access_point=str) + make_phone_rows(
        "prober", status=lambda _: 404
    )
    rows += make_phone_rows("tether", down_flow=lambda _: 10**9)
    flagged = (
        anomalies.score_phones(flows(spark, *rows))
        .filter("is_anomalous")
        .select("phone", "main_signal")
    )
    assert_same_rows(
        flagged,
        [
            ("roamer", "access_point_count"),
            ("prober", "error_percent"),
            ("tether", "daily_flow"),
        ],
    )
