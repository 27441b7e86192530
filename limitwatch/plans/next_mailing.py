"""Select accounts for the next mailing, within a budget of additional credit.

    <out_dir>/mailing_model    model weights trained on earlier waves
    <out_dir>/mailing_plan     every candidate with its score and rank
    <out_dir>/mailing_list     the selected accounts and their offers as CSV, partitioned by wave

The plan's progress metadata records its cutoff, budget and the path of the scoring weights.
"""

from __future__ import annotations

from datetime import date
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.functions.checks import holds
from limitwatch.models.propensity import PropensityModel
from limitwatch.operators.accounts import ACCOUNT, approved_accounts
from limitwatch.operators.ranking import with_running_totals
from limitwatch.plans.exports import export_list
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_tables

_OFFER_DETAIL_COLUMNS = (
    "credit_limit",
    "segment",
    "open_date",
    "balance",
    "risk_score",
)
_CENT = Decimal("0.01")


def first_offers(base: DataFrame) -> DataFrame:
    """Return each account's earliest dated offer, with the maximum amount across all its offers.

    Ties on the date are broken by the highest credit limit, then by the other detail columns.
    """
    date_sort_key = (-F.unix_date("offer_date")).alias("earliness")
    offer = F.when(
        F.col("offer_date").isNotNull(),
        F.struct(date_sort_key, "offer_date", *_OFFER_DETAIL_COLUMNS),
    )
    return (
        base.groupBy(ACCOUNT)
        .agg(F.max(offer).alias("offer"), F.max("offer_amount").alias("offer_amount"))
        .dropna(subset=[ACCOUNT, "offer"])
        .select(ACCOUNT, "offer_amount", "offer.*")
        .drop("earliness")
    )


def _with_take_up_label(offers: DataFrame, decision: DataFrame) -> DataFrame:
    approved = approved_accounts(decision).withColumn("taken_up", F.lit(True))
    return offers.join(approved, ACCOUNT, "left").withColumn(
        "taken_up", holds(F.col("taken_up"))
    )


def train_take_up_model(
    offers: DataFrame, decision: DataFrame, cutoff: date
) -> PropensityModel:
    """Train a model to predict approval of first offers, using data available before `cutoff`."""
    prior_decisions = decision.where(
        F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    training_df = _with_take_up_label(
        offers.where(F.col("offer_date") < cutoff), prior_decisions
    )
    return PropensityModel.fit(
        training_df.withColumn("held_out", F.lit(False)), "taken_up"
    )


def select_within_budget(
    scored: DataFrame, budget: Decimal, scratch: ScratchSpace
) -> DataFrame:
    """Add `mail_rank`, the running credit total `committed`, and the `selected` flag.

    Rows are ranked by descending score, then ascending account number. Selection stops at the
    first offer that would exceed the budget.
    """
    order = [F.desc("score"), F.asc(ACCOUNT)]
    increments = {"mail_rank": F.lit(1), "committed": F.col("offer_amount")}
    ranked = with_running_totals(scored, order, scratch, **increments)
    committed = F.col("committed").cast("decimal(28,2)")
    is_within_budget = committed <= budget.quantize(_CENT, ROUND_FLOOR)
    return ranked.withColumns({"committed": committed, "selected": is_within_budget})


def _budget_amount(budget: str, candidates: DataFrame) -> Decimal:
    if not budget.endswith("%"):
        return Decimal(budget)
    return candidates.agg(total("offer_amount")).first()[0] * Decimal(budget[:-1]) / 100


def run_plan_next_mailing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-07-01",
    budget: str = "25%",
) -> DataFrame:
    """Train on earlier waves, then select and export the accounts to mail within a budget.

    Candidates are accounts first listed on or after `cutoff` with a positive offer. `budget` is an
    amount of additional credit or a percentage of their total offers. `taken_up` is the observed
    approval outcome and does not affect selection. A new plan overwrites the previous list.
    """
    base, decision = read_tables(spark, data_dir, "base", "decision")
    out_dir = resolve_output_dir(spark, out_dir, "mailing")
    cutoff_date = date.fromisoformat(cutoff)
    plan = StoredTable(spark, f"{out_dir}/mailing_plan")
    model_path = f"{out_dir}/mailing_model"
    with ScratchSpace(spark, "mailing") as scratch:
        offers = scratch.table(first_offers(base))
        candidates = offers.where(
            (F.col("offer_date") >= cutoff_date) & (F.col("offer_amount") > 0)
        )
        budget_amount = _budget_amount(str(budget), candidates)
        model = train_take_up_model(offers, decision, cutoff_date)
        model.save(spark, model_path)
        (weights_path,) = StoredTable(spark, model_path).folders
        scored = model.scored(candidates).drop(*_OFFER_DETAIL_COLUMNS)
        plan_df = _with_take_up_label(
            select_within_budget(scored, budget_amount, scratch), decision
        )
        plan.replace(
            plan_df, cutoff=cutoff, budget=str(budget_amount), weights=weights_path
        )
    stored_df = plan.read()
    selected = stored_df.where("selected").select(
        ACCOUNT, "offer_amount", "mail_rank", "offer_date"
    )
    export_list(selected, out_dir, "mailing_list", "offer_date")
    output_cols = (
        "offer_amount",
        "taken_up",
        "score",
        "mail_rank",
        "committed",
        "selected",
    )
    return stored_df.select(ACCOUNT, *output_cols)
