"""Test that the mailing plan stays within budget, beats random selection and trains on past data only."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from limitwatch.plans.next_mailing import (
    run_plan_next_mailing,
    select_within_budget,
)
from limitwatch.runtime import ScratchSpace
from tests.support import assert_matches, assert_same_rows

CANDIDATES_SQL = """
SELECT acct_num, max(offer_amount) AS offer_amount,
       EXISTS (FROM decision WHERE acct_decision_id = acct_num AND decision_status = 'AP') taken_up
FROM base
WHERE acct_num IS NOT NULL
GROUP BY acct_num
HAVING min(offer_date) >= '{cutoff}' AND max(base.offer_amount) > 0
"""


@pytest.fixture(scope="module")
def planned(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("mailing")
    return run_plan_next_mailing(spark, sample_dir, out_dir), out_dir


def read_mailed_accounts(spark, out_dir):
    mailing_list = spark.read.csv(str(out_dir / "mailing_list"), header=True)
    return mailing_list.select(F.col("acct_num").cast("long"))


def test_mails_top_candidates_within_quarter_of_offered_credit(
    spark, sample_dir, planned
):
    plan, out_dir = planned
    candidates = plan.select("acct_num", "offer_amount", "taken_up")
    assert_matches(candidates, CANDIDATES_SQL.format(cutoff="2024-07-01"), sample_dir)
    ranked = plan.toPandas().sort_values(["score", "acct_num"], ascending=[False, True])
    assert ranked.score.between(0, 1).all()
    assert list(ranked.mail_rank) == list(range(1, len(ranked) + 1))
    assert list(ranked.committed) == list(ranked.offer_amount.cumsum())
    assert list(ranked.selected) == list(
        ranked.committed * 4 <= ranked.offer_amount.sum()
    )
    assert ranked.taken_up[ranked.selected].mean() >= 1.25 * ranked.taken_up.mean()
    assert_same_rows(
        read_mailed_accounts(spark, out_dir), plan.where("selected").select("acct_num")
    )


def test_rerun_overwrites_mailing_list(spark, tangled_dir, tmp_path):
    full_budget_plan = run_plan_next_mailing(
        spark, tangled_dir, tmp_path, "2023-12-30", "100%"
    )
    candidates = full_budget_plan.where("selected").select(
        "acct_num", "offer_amount", "taken_up"
    )
    assert_matches(candidates, CANDIDATES_SQL.format(cutoff="2023-12-30"), tangled_dir)
    top_candidate = full_budget_plan.where("mail_rank = 1").first()
    run_plan_next_mailing(
        spark, tangled_dir, tmp_path, "2023-12-30", str(top_candidate.offer_amount)
    )
    assert_same_rows(read_mailed_accounts(spark, tmp_path), [(top_candidate.acct_num,)])


def test_score_ties_are_broken_by_account_across_range_partitions(spark):
    tied_candidates = spark.range(1, 1001).selectExpr(
        "id AS acct_num", "0.5D score", "2.50 offer_amount"
    )
    with ScratchSpace(spark, "ranks") as scratch:
        ranked = select_within_budget(tied_candidates, D("1002.499"), scratch).drop(
            "score", "offer_amount"
        )
        assert_same_rows(
            ranked, [(n, n, n * D("2.5"), n <= 400) for n in range(1, 1001)]
        )


def test_empty_input_returns_empty_plan(spark, empty_dir):
    assert run_plan_next_mailing(spark, empty_dir).isEmpty()
