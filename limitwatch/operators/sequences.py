"""Skew-aware window functions per account: totals, running totals, lag and lead.

A window partitioned by account processes all of an account's rows in one task. When the date range
does not bound the row count, a skewed account is split into consecutive blocks instead. Each block
is evaluated independently and then combined with a one-row summary of the other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from limitwatch.operators.accounts import ACCOUNT
from limitwatch.operators.skew import mark_skewed_accounts

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Measure(Protocol):
    """A window calculation over an account's rows that can be evaluated in blocks."""

    def within_block(self, rows: WindowSpec) -> Column:
        """Return the partial result computed from the current block's rows."""

    def from_other_blocks(self, sort_key: Column, block_window: WindowSpec) -> Column:
        """Return the other blocks' contribution, as a window function over per-block aggregates."""

    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result with the other blocks' `carry`, which is null if there is none."""


@dataclass(frozen=True)
class Total:
    """The sum of `amount` over all of the account's rows. `amount` must be non-null."""

    amount: Column

    def within_block(self, rows: WindowSpec) -> Column:
        return F.sum(self.amount).over(rows.rowsBetween(*_UNBOUNDED_FRAME))

    def from_other_blocks(self, sort_key: Column, block_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.amount)).over(
            block_window.rowsBetween(*_UNBOUNDED_FRAME)
        ) - F.sum(self.amount)

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class RunningTotal:
    """The sum of `amount` up to and including the current row. `amount` must be non-null."""

    amount: Column

    def within_block(self, rows: WindowSpec) -> Column:
        return F.sum(self.amount).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def from_other_blocks(self, sort_key: Column, block_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.amount)).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class Lag:
    """The previous row's `value`, or null for an account's first row. `value` must be non-null."""

    value: Column

    def within_block(self, rows: WindowSpec) -> Column:
        return F.lag(self.value).over(rows)

    def from_other_blocks(self, sort_key: Column, block_window: WindowSpec) -> Column:
        return F.lag(F.max_by(self.value, sort_key)).over(block_window)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


@dataclass(frozen=True)
class Lead:
    """The next row's `value`, or null for an account's last row. `value` must be non-null."""

    value: Column

    def within_block(self, rows: WindowSpec) -> Column:
        return F.lead(self.value).over(rows)

    def from_other_blocks(self, sort_key: Column, block_window: WindowSpec) -> Column:
        return F.lead(F.min_by(self.value, sort_key)).over(block_window)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


@dataclass(frozen=True)
class AccountSequence:
    """A per-account row ordering over which measures are evaluated.

    Ties in the `order` columns are broken arbitrarily. `block` is a coarser sort key that must be
    non-null and non-decreasing in that order, such as the date of a timestamp. `hot` comes from
    `skew.find_skewed_accounts`.
    """

    order: Sequence[str]
    block: Column
    hot: DataFrame | None

    def add(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure. Every row must have a non-null account."""
        if self.hot is None or not measures:
            row_window = Window.partitionBy(ACCOUNT).orderBy(*self.order)
            return rows.withColumns(
                {name: m.within_block(row_window) for name, m in measures.items()}
            )

        blocked_df = (
            mark_skewed_accounts(rows, self.hot)
            .withColumn("_block", F.when(F.col("_hot_slices").isNotNull(), self.block))
            .drop("_hot_side", "_hot_slices")
        )
        sort_key = F.struct(*self.order)
        block_window = Window.partitionBy(ACCOUNT).orderBy("_block")
        carry_cols = [
            m.from_other_blocks(sort_key, block_window).alias(name)
            for name, m in measures.items()
        ]
        carry_df = (
            blocked_df.where(F.col("_block").isNotNull())
            .groupBy(ACCOUNT, "_block")
            .agg(F.struct(*carry_cols).alias("_carried"))
        )
        row_window = Window.partitionBy(ACCOUNT, "_block").orderBy(*self.order)
        measure_cols = {
            name: measure.combine(
                measure.within_block(row_window), F.col("_carried")[name]
            )
            for name, measure in measures.items()
        }
        joined_df = blocked_df.join(carry_df, [ACCOUNT, "_block"], "left")
        return joined_df.withColumns(measure_cols).drop("_block", "_carried")
