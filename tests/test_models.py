"""Evaluate the models on holdout data and test that they handle dirty and empty tables."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limitwatch.models import clusters, forecast
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table, read_tables
from tests.support import assert_matches, table

RESPONDED_SQL = (
    "EXISTS (SELECT 1 FROM call_record c WHERE c.acct_num = base.acct_num) AS responded"
)
APPROVED_SQL = """(SELECT bool_or(decision_status = 'AP') FROM decision
               WHERE acct_decision_id = acct_num AND decision_status IN ('AP', 'DL')) AS approved"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_scores = scores[labels].to_numpy()
    negative_scores = scores[~labels].to_numpy()
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_each_account_with_complete_features_gets_one_cluster(spark, any_dir):
    clustered = clusters.run_account_clusters(spark, any_dir)
    sql = f"""SELECT DISTINCT acct_num, credit_limit, balance, risk_score, {RESPONDED_SQL} FROM base
              WHERE credit_limit > 0 AND acct_num + balance + risk_score IS NOT NULL"""
    assert_matches(clustered.drop("cluster_id"), sql, any_dir)
    points = clustered.drop("acct_num", "responded").distinct().collect()
    assert len({row[:3] for row in points}) == len(points)
    assert {row.cluster_id for row in points} <= set(range(6))


def test_clusters_are_compact_and_profiles_are_saved(spark, sample_dir, tmp_path):
    accounts = clusters.run_account_clusters(spark, sample_dir, tmp_path).toPandas()
    credit_limit = accounts.credit_limit.astype(float)
    cluster_ids = accounts.cluster_id.to_numpy()
    utilization = accounts.balance.astype(float) / credit_limit
    features = np.column_stack([np.log(credit_limit), utilization, accounts.risk_score])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[cluster_ids == k].mean(axis=0) for k in range(6)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert ((scaled - centroids[cluster_ids]) ** 2).sum() <= 0.36 * (scaled**2).sum()
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98

    profiles = StoredTable(spark, tmp_path / "cluster_profiles").read().collect()
    assert len(profiles) == 6
    for profile in profiles:
        in_cluster = cluster_ids == profile.cluster_id
        expected = (
            *features[in_cluster].mean(axis=0),
            in_cluster.sum(),
            accounts.responded[in_cluster].mean(),
        )
        assert profile[1:] == pytest.approx(expected)


def test_accounts_with_identical_features_form_one_cluster(spark):
    offers = [
        (n, Decimal(900), None, None, None, None, Decimal(7), 700) for n in range(9)
    ]
    base = table(spark, "base", offers)
    calls = table(spark, "call_record", [])
    clustered = clusters.cluster_accounts(base, calls)
    assert [row.cluster_id for row in clustered.collect()] == [0] * 9


def test_forecast_beats_trailing_average_without_data_leakage(spark, sample_dir):
    base, calls = read_tables(spark, sample_dir, "base", "call_record")
    volumes = dict(calls.groupBy("call_date").count().collect())
    start = date(2024, 9, 1)
    predictions = (
        forecast.run_call_volume_forecast(spark, sample_dir)
        .orderBy("call_date")
        .toPandas()
    )
    assert list(predictions.call_date) == [start + timedelta(n) for n in range(28)]
    assert list(predictions.actual_calls) == [
        volumes.get(day, 0) for day in predictions.call_date
    ]
    baseline = np.mean([volumes.get(start - timedelta(n), 0) for n in range(1, 29)])
    mae = (predictions.forecast_calls - predictions.actual_calls).abs().mean()
    assert mae <= 0.4 * (baseline - predictions.actual_calls).abs().mean()

    history_only_forecast = forecast.forecast_call_volume(
        base, calls.where(F.col("call_date") < start), str(start)
    )
    history_only_predictions = (
        history_only_forecast.orderBy("call_date").toPandas().forecast_calls
    )
    assert list(history_only_predictions) == pytest.approx(
        list(predictions.forecast_calls)
    )


def test_forecast_trains_on_full_history_excluding_sentinel_dates(spark):
    # Synthetic calls: three per day in the first year and one per day in the second.
    start = date(2024, 9, 1)
    day_offsets = [*range(1, 729), *range(365, 729), *range(365, 729)]
    calls = [
        (1, date(1970, 1, 1)),
        *((1, start - timedelta(offset)) for offset in day_offsets),
    ]
    tables = table(spark, "base", []), table(spark, "call_record", calls)
    predictions = forecast.forecast_call_volume(*tables, str(start)).collect()
    assert [row.forecast_calls for row in predictions] == pytest.approx([2] * 28)


@pytest.mark.parametrize("start", ["2023-12-21", "2024-01-10", "2024-09-01"])
def test_forecast_returns_28_finite_non_negative_values(spark, any_dir, start):
    predictions = forecast.run_call_volume_forecast(spark, any_dir, start).collect()
    assert len(predictions) == 28
    assert all(0 <= row.forecast_calls < math.inf for row in predictions)
