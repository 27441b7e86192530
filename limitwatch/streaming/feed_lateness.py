"""Monitor feed delivery delays. A late-arriving row looks like a missing letter or limit change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.operators.accounts import union_tables
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.feeds import read_feeds
from limitwatch.sources.schemas import LOGS, TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.streaming.sinks import start, result_table_path, idempotent_batch_writer

ON_TIME_DAYS = 1


def start_feed_lateness(
    feeds: Mapping[str, DataFrame], folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of undated, future-dated and late rows per feed and load date.

    A row's delay is its load date minus its event date. The state is one row per feed and day.
    """
    load_date = F.col("loaded_at").cast("date")
    feed_delays = [
        feed.select(
            F.lit(name).alias("feed"),
            load_date.alias("load_date"),
            F.datediff(load_date, TABLES[name].date_column).alias("delay"),
        )
        for name, feed in feeds.items()
    ]
    delay = F.col("delay")
    daily_stats = (
        union_tables(*feed_delays)
        .groupBy("feed", "load_date")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(delay.isNull()).alias("undated_rows"),
            F.count_if(delay < 0).alias("future_rows"),
            F.count_if(delay > ON_TIME_DAYS).alias("late_rows"),
            F.max(delay).alias("max_delay_days"),
        )
    )
    table = StoredTable(daily_stats.sparkSession, result_table_path(folder))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_id=batch_id)

    writer = idempotent_batch_writer(daily_stats, table, write_batch).outputMode(
        "complete"
    )
    return start(daily_stats.sparkSession, writer, folder, every)


def read_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored counts, one row per `feed` and `load_date`."""
    return StoredTable(spark, result_table_path(folder)).read()


def run_stream_feed_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track delivery delays for each of the four log feeds."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/feed_lateness"
    columns = {name: [TABLES[name].date_column, "loaded_at"] for name in LOGS}
    feeds = dict(zip(LOGS, read_feeds(spark, data_dir, columns, folder)))
    start_feed_lateness(feeds, folder).awaitTermination()
    return read_feed_lateness(spark, folder)
