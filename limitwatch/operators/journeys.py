"""Campaign funnel, account timelines and process paths from offer to letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.aggregates import total
from limitwatch.functions.checks import is_approved, is_decided
from limitwatch.operators.account_days import DAY, select_dated_events
from limitwatch.operators.accounts import (
    ACCOUNT,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.percentiles import day_percentiles
from limitwatch.operators.sequences import AccountSequence, Lag, RunningTotal
from limitwatch.operators.skew import find_skewed_accounts
from limitwatch.runtime import create_small_dataframe
from limitwatch.sources.schemas import AUDITED_TABLES, TABLES
from limitwatch.sources.tables import read_tables

# One step per audited table, in the order that breaks ties between equal dates.
STEPS = ("offer", "call", "decision", "change", "letter")
_STEP_DATES = tuple(TABLES[name].date_column for name in AUDITED_TABLES)
_STEP_DETAILS = (
    "offer_amount",
    None,
    "decision_status",
    "credit_limit_after",
    "letter_code",
)

# The stages that follow the offer.
FUNNEL_STAGES = ("called", "decided", "approved", "changed", "notified")
_STAGE_BITS = {stage: 1 << position for position, stage in enumerate(FUNNEL_STAGES)}


def _funnel_counts() -> list[Column]:
    """Build per-stage sums of `accounts` where `reached` has that bit and all lower bits set."""
    masks = {stage: 2 * bit - 1 for stage, bit in _STAGE_BITS.items()}
    stage_counts = [
        total(
            F.when(F.col("reached").bitwiseAND(mask) == mask, F.col("accounts"))
        ).alias(stage)
        for stage, mask in masks.items()
    ]
    return [total("accounts").alias("offered"), *stage_counts]


def campaign_funnel(
    base: DataFrame,
    call_record: DataFrame,
    decision: DataFrame,
    change_record: DataFrame,
    letter: DataFrame,
) -> DataFrame:
    """Count distinct accounts that reach each stage and all prior stages, per segment and overall.

    An account counts as notified if it has an approval letter; dates are ignored. An account in
    multiple segments is counted in each segment, but only once in the overall row.
    """

    def select_stage_bits(df: DataFrame, stage_bits: Column | int) -> DataFrame:
        return select_non_null_accounts(df, F.lit(stage_bits).alias("reached"))

    bits = _STAGE_BITS
    decision_bits = F.when(is_approved(), bits["decided"] | bits["approved"]).otherwise(
        bits["decided"]
    )
    approval_letters = letter.where(
        F.col("letter_code").isin(*codes.APPROVAL_TEMPLATES)
    )
    stage_events = union_tables(
        select_stage_bits(call_record, bits["called"]),
        select_stage_bits(decision.where(is_decided()), decision_bits),
        select_stage_bits(change_record, bits["changed"]),
        select_stage_bits(approval_letters, bits["notified"]),
    )
    account_stages = stage_events.groupBy(ACCOUNT).agg(
        F.bit_or("reached").alias("reached")
    )
    # Every row counts toward its segment; only an account's first row counts toward the total.
    is_first = F.row_number().over(Window.partitionBy(ACCOUNT).orderBy(ACCOUNT)) == 1
    is_total_flags = F.when(F.col("is_first"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    counts = (
        select_non_null_accounts(base, "segment")
        .distinct()
        .join(account_stages, ACCOUNT, "left")
        .withColumn("is_first", is_first)
        .groupBy("segment", "reached", "is_first")
        .agg(F.count("*").alias("accounts"))
        .withColumn("is_total", F.explode(is_total_flags))
    )
    empty_total = create_small_dataframe(
        base.sparkSession, [(True,)], "is_total boolean"
    )
    segment = F.when(~F.col("is_total"), F.col("segment")).alias("segment")
    funnel = (
        union_tables(counts, empty_total)
        .groupBy("is_total", segment)
        .agg(*_funnel_counts())
    )
    return funnel.withColumn("conversion", F.try_divide("notified", "offered"))


def run_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts at each funnel stage: offer, call, decision, approval, change and letter."""
    return campaign_funnel(*read_tables(spark, data_dir, *AUDITED_TABLES))


def _step_name(step: Column) -> Column:
    return F.get(F.lit(list(STEPS)), step.cast("int"))


def _union_events(*tables: DataFrame) -> DataFrame:
    """Union the dated rows of the five tables as account, day, index in `STEPS` and detail."""
    events = []
    for step, (table, date_col, detail_col) in enumerate(
        zip(tables, _STEP_DATES, _STEP_DETAILS)
    ):
        detail = (F.col(detail_col) if detail_col else F.lit(None)).cast("string")
        step_rows = table.withColumns({"step": F.lit(step), "detail": detail})
        events.append(select_dated_events(step_rows, date_col, "step", "detail"))
    return union_tables(*events)


def account_timeline(
    base: DataFrame,
    call_record: DataFrame,
    decision: DataFrame,
    change_record: DataFrame,
    letter: DataFrame,
) -> DataFrame:
    """Return each account's distinct events, numbered in order of date, step and detail.

    `detail` holds the offer amount, decision status, new limit or letter code. Events are
    deduplicated, with the original row count in `source_rows`.
    """
    events = _union_events(base, call_record, decision, change_record, letter)
    # Calls have no detail and aggregate to one row per account and day, so they cannot cause skew.
    skewed_accounts = find_skewed_accounts(
        events.where(F.col("step") != STEPS.index("call"))
    )
    sequence = AccountSequence(
        [DAY, "step", "detail"], block=F.struct(DAY, "step"), hot=skewed_accounts
    )
    numbered_events = sequence.add(
        events.groupBy(ACCOUNT, DAY, "step", "detail").count(),
        step_no=RunningTotal(F.lit(1)),
        previous_day=Lag(F.col(DAY)),
    )
    return numbered_events.select(
        ACCOUNT,
        F.col("step_no").cast("int"),
        F.col(DAY).alias("event_date"),
        _step_name(F.col("step")).alias("kind"),
        "detail",
        F.col("count").alias("source_rows"),
        F.datediff(DAY, "previous_day").alias("days_since_previous"),
    )


def run_account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's offers, calls, decisions, changes and letters in date order."""
    return account_timeline(*read_tables(spark, data_dir, *AUDITED_TABLES))


def process_paths(
    base: DataFrame,
    call_record: DataFrame,
    decision: DataFrame,
    change_record: DataFrame,
    letter: DataFrame,
) -> DataFrame:
    """Compute the account count, share and median duration per path, e.g. 'offer>call>letter'.

    A path orders an account's steps by their earliest date. Five steps allow at most 325 paths,
    which bounds the size of the unpartitioned window used to compute shares.
    """
    first_dates = [
        F.min(F.when(F.col("step") == step, F.col(DAY))).alias(name)
        for step, name in enumerate(STEPS)
    ]
    events = _union_events(base, call_record, decision, change_record, letter)
    # Encode (date, step index) as one integer, which preserves order and is far cheaper to sort.
    num_steps = len(STEPS)
    sort_keys = [
        F.unix_date(name).cast("long") * num_steps + step
        for step, name in enumerate(STEPS)
    ]
    step_names = [
        _step_name(F.pmod(F.col("visits")[i], F.lit(num_steps)))
        for i in range(num_steps)
    ]
    account_paths = (
        events.groupBy(ACCOUNT)
        .agg(*first_dates)
        .withColumn("visits", F.sort_array(F.array(*sort_keys)))
        .select(
            F.concat_ws(">", *step_names).alias("path"),
            F.datediff(F.greatest(*STEPS), F.least(*STEPS)).alias("duration"),
        )
    )
    return day_percentiles(account_paths, ["path"], "duration", median_days=50).select(
        "path",
        F.col("rows").alias("accounts"),
        (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
        "median_days",
    )


def run_process_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observed step sequences, including those with skipped or out-of-order steps."""
    return process_paths(*read_tables(spark, data_dir, *AUDITED_TABLES))
