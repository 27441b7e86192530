"""Test that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from limitwatch.operators import estimates
from limitwatch.plans.caller_sketches import run_approx_responders_rollup
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table
from tests.support import assert_same_rows, to_multiset, query


def test_responders_rollup_is_within_error_bounds(spark, any_dir, tmp_path):
    exact_rows = query(
        """
        SELECT unnest(['day', 'month', 'all']) AS grain,
               unnest([call_date::VARCHAR, strftime(call_date, '%Y-%m'), 'all']), acct_num
        FROM call_record
        WHERE acct_num IS NOT NULL AND call_date IS NOT NULL
        """,
        any_dir,
    )
    call_counts = Counter(row[:2] for row in exact_rows)
    caller_counts = Counter(row[:2] for row in set(exact_rows))
    rollup = run_approx_responders_rollup(spark, any_dir, tmp_path)
    rows = rollup.collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*period, n) for period, n in call_counts.items()]
    )
    for row in rows:
        assert row.responders == pytest.approx(caller_counts[row[:2]], rel=0.03, abs=1)
    (sketch_dir,) = StoredTable(spark, tmp_path / "caller_sketches").folders
    assert all(sketch_dir in file for file in rollup.inputFiles())


def test_limit_quantiles_are_within_error_bounds(spark, any_dir):
    values_by_group = defaultdict(list)
    sql = "SELECT segment, credit_limit, offer_amount, credit_limit + offer_amount FROM base"
    for segment, *amounts in query(sql, any_dir):
        for measure, amount in zip(
            ("credit_limit", "offer_amount", "should_up_to"), amounts
        ):
            if amount is not None:
                values_by_group[segment, measure].append(amount)

    quantiles = estimates.run_approx_limit_quantiles(spark, any_dir)
    assert dict(quantiles.dtypes)["amount"] == "decimal(13,2)"
    rows = quantiles.orderBy("percent").collect()
    expected = [
        (*key, p, len(values))
        for key, values in values_by_group.items()
        for p in estimates.PERCENTS
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    previous_quantiles = {}
    for segment, measure, percent, count, amount in rows:
        values = values_by_group[segment, measure]
        assert amount in values and amount >= previous_quantiles.get(
            (segment, measure), amount
        )
        assert (
            sum(value < amount for value in values) <= (percent + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= amount for value in values)
            >= (percent - 0.5) / 100 * count - 1
        )
        previous_quantiles[segment, measure] = amount


def assert_frequent_callers(call_record):
    call_counts = dict(
        call_record.dropna(subset="acct_num").groupBy("acct_num").count().collect()
    )
    total = sum(call_counts.values())
    reported = estimates.approx_frequent_callers(call_record).collect()
    heavy_hitters = {account for account, n in call_counts.items() if n * 1000 >= total}
    assert heavy_hitters <= {row.acct_num for row in reported}
    for account, estimate, total_calls in reported:
        assert total_calls == total
        assert call_counts[account] * 2000 >= total
        assert abs(estimate - call_counts[account]) * 2000 <= total


def test_frequent_callers_are_within_error_bounds(spark, any_dir):
    assert_frequent_callers(read_table(spark, any_dir, "call_record"))


def test_frequent_callers_when_cardinality_exceeds_sketch_capacity(spark):
    # One account has a third of the calls, 20 are exactly at the threshold, 100 just below half of it.
    row_id = F.col("id")
    account = (
        F.when(row_id < 100_000, -1)
        .when(row_id < 106_000, row_id % 20)
        .when(row_id < 120_900, 100 + row_id % 100)
        .otherwise(row_id)
    )
    calls = (
        spark.range(300_000)
        .repartition(7, F.xxhash64("id"))
        .select(account.alias("acct_num"))
    )
    assert_frequent_callers(calls)


def test_stratified_sample_sizes_and_weights(spark, any_dir):
    strata = defaultdict(set)
    sql = "SELECT decision_status, strftime(decision_date, '%Y-%m'), acct_decision_id FROM decision"
    for status, month, account in query(sql, any_dir):
        if account is not None:
            strata[status, month].add(account)
    samples_by_stratum = defaultdict(list)
    for row in estimates.run_audit_sample(spark, any_dir).collect():
        samples_by_stratum[row.decision_status, row.decision_month].append(row)

    assert samples_by_stratum.keys() == strata.keys()
    for stratum, rows in samples_by_stratum.items():
        accounts = {row.acct_decision_id for row in rows}
        size = len(strata[stratum])
        assert accounts <= strata[stratum] and len(accounts) == min(size, 25)
        assert sorted(row.draw_no for row in rows) == list(range(1, len(accounts) + 1))
        assert {(row.stratum_size, row.weight) for row in rows} == {
            (size, size / len(rows))
        }


def test_sample_depends_on_seed_not_duplicates_or_partitioning(spark, sample_dir):
    decision = read_table(spark, sample_dir, "decision")
    sample = to_multiset(estimates.audit_sample(decision, seed=1))
    with_duplicates = decision.union(
        decision.where("acct_decision_id % 2 = 0")
    ).repartition(5)
    assert to_multiset(estimates.audit_sample(with_duplicates, seed=1)) == sample
    assert to_multiset(estimates.audit_sample(decision, seed=2)) != sample


def test_accounts_are_sampled_uniformly(spark):
    # 400 strata contain the same 50 accounts, so each account should be sampled about 200 times.
    decision = spark.range(400 * 50).select(
        (F.col("id") % 50).alias("acct_decision_id"),
        F.floor(F.col("id") / 50).cast("string").alias("decision_status"),
        F.lit(None).cast("date").alias("decision_date"),
    )
    sample_counts = Counter(
        row.acct_decision_id for row in estimates.audit_sample(decision).collect()
    )
    assert len(sample_counts) == 50 and all(
        160 <= n <= 240 for n in sample_counts.values()
    )
