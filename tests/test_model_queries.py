"""Tests for model accuracy on held-out days and for output row coverage."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd

from cellmeter.queries import models
from tests.odd_tables import SKEWED_PHONE
from tests.support import assert_same_rows, query_with_shared_views, collect_rows

DAYS_AGO_SQL = "(SELECT max(received_at)::DATE FROM flows) - received_at::DATE"


def test_usage_segments(spark, data_dir, duck):
    records = duck.sql(
        "SELECT phone, category FROM flow_records WHERE phone IS NOT NULL AND category <> ''"
    ).df()
    counts = pd.crosstab(records.phone, records.category)
    counts = counts[counts.sum(axis=1) >= 10]
    result = (
        models.usage_segments(spark, data_dir)
        .toPandas()
        .set_index("phone")
        .sort_index()
    )
    assert list(result.record_count.items()) == list(counts.sum(axis=1).items())
    if result.empty:
        return
    features = counts.div(counts.sum(axis=1), axis=0)
    centroids = features.groupby(result.segment).mean()
    assigned_distance = np.linalg.norm(
        features.to_numpy() - centroids.loc[result.segment].to_numpy(), axis=1
    )
    nearest_distance = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert set(result.segment) <= set(range(6))
    np.testing.assert_allclose(result.centre_distance, assigned_distance, atol=1e-7)
    assert np.mean(assigned_distance <= nearest_distance + 1e-12) >= 0.95
    if len(result) >= 100:
        assert (assigned_distance**2).sum() <= 0.6 * (
            (features - features.mean()) ** 2
        ).to_numpy().sum()


def test_classify_flow_category(spark, data_dir, duck):
    eligible_sql = "FROM latest_versions WHERE up_packets > 0 AND down_packets > 0 AND up_flow > 0 AND down_flow > 0"
    expected = query_with_shared_views(
        duck,
        f"SELECT flow_id, nullif(category, '') {eligible_sql} AND {DAYS_AGO_SQL} < 7",
    )
    train_labels = query_with_shared_views(
        duck,
        f"SELECT DISTINCT category {eligible_sql} AND {DAYS_AGO_SQL} >= 7 AND category <> ''",
    )
    rows = collect_rows(models.classify_flow_category(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2:] for row in rows} <= set(train_labels)
    is_correct = [
        actual == predicted for _, actual, predicted in rows if actual is not None
    ]
    if len(is_correct) >= 500:
        assert np.mean(is_correct) >= 0.7


def test_forecast_gateway_load(spark, data_dir, duck):
    hour = "date_trunc('hour', received_at)::TIMESTAMPTZ"
    arrivals = query_with_shared_views(
        duck, f"SELECT ip, {hour}, {DAYS_AGO_SQL} FROM flows WHERE ip IS NOT NULL"
    )
    counts = Counter(row[:2] for row in arrivals)
    train_ips = [ip for ip, _, days_ago in arrivals if days_ago >= 7]
    ((week_start,),) = query_with_shared_views(
        duck, "SELECT (max(received_at)::DATE - 6)::TIMESTAMPTZ FROM flows"
    )
    gateway_hours = [
        (ip, week_start + timedelta(hours=i))
        for ip in set(train_ips)
        for i in range(168)
    ]
    rows = collect_rows(models.forecast_gateway_load(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts[key]) for key in gateway_hours]
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    if len(train_ips) >= 10_000:
        squared_error = sum((actual - forecast) ** 2 for *_, actual, forecast in rows)
        assert squared_error < sum(counts[key] ** 2 for key in gateway_hours)
        assert squared_error < sum(
            (counts[ip, hour] - counts[ip, hour - timedelta(7)]) ** 2
            for ip, hour in gateway_hours
        )


def test_predict_silent_phones(spark, data_dir, duck):
    expected = query_with_shared_views(
        duck,
        f"""SELECT phone, min(days_back) >= 14 FROM (SELECT phone, {DAYS_AGO_SQL} AS days_back FROM flows)
            WHERE phone IS NOT NULL GROUP BY phone HAVING bool_or(days_back BETWEEN 14 AND 27)""",
    )
    rows = collect_rows(models.predict_silent_phones(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= risk <= 1 for *_, risk in rows)
    active, inactive = (
        np.array([risk for _, label, risk in rows if label == outcome])
        for outcome in (False, True)
    )
    if min(len(active), len(inactive)) >= 50:
        assert np.mean((np.sign(inactive[:, None] - active) + 1) / 2) >= 0.65


def test_anomalous_phones(spark, data_dir, duck):
    rows = models.anomalous_phones(spark, data_dir).collect()
    expected = duck.sql(
        "SELECT phone, count(*) FROM flow_records WHERE phone IS NOT NULL GROUP BY 1"
    )
    assert_same_rows([(row.phone, row.record_count) for row in rows], expected)
    assert all(0 <= row.anomaly_score < math.inf for row in rows)
    if rows:
        top_anomaly = max(rows, key=lambda row: row.anomaly_score)
        assert top_anomaly.phone == SKEWED_PHONE and top_anomaly.is_anomalous
        assert np.mean([row.is_anomalous for row in rows]) < 0.1
