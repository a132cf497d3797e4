"""Streaming jobs for the order header change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import sum_money, total_due
from tallystar.functions.dates import truncate_to_day, month_key, whole_hours_between
from tallystar.operators.changes import is_delete, is_insert
from tallystar.operators.incremental import AffectedIds
from tallystar.sources.database import Database
from tallystar.sources.tables import CLOSED_STATUSES, ORDER_HEADER_FEED, ORDER_ID
from tallystar.sources.warehouse import Release, Version, list_partition_names
from tallystar.streaming.runner import run_stream

ORDER_STATE_TABLE = "live_order_state"
DAILY_TOTALS_TABLE = "live_daily_order_totals"
WATCHED_ORDERS = "live_watched_orders"
_CLOCK = "late_orders_clock"


def stream_order_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest status, ship date, total and change count of each changed order."""
    state = F.struct(
        "status",
        "ship_date",
        total_due().alias("total_due"),
        is_delete().alias("is_deleted"),
    )
    orders_df = (
        Database(spark, source)
        .read_stream(ORDER_HEADER_FEED, files_per_batch)
        .dropna(subset=[ORDER_ID])
        .select("change_id", ORDER_ID, state.alias("state"))
        .dropDuplicates(["change_id"])
        .groupBy(ORDER_ID)
        .agg(
            F.max("change_id").alias("last_change_id"),
            F.count("*").alias("change_count"),
            F.max_by("state", "change_id").alias("state"),
        )
        .select(ORDER_ID, "last_change_id", "change_count", "state.*")
    )

    def upsert(release: Release, batch_df: DataFrame) -> None:
        AffectedIds(batch_df, ORDER_ID).replace_in(release, ORDER_STATE_TABLE, batch_df)

    return run_stream(orders_df, target, "order_state", upsert).read(ORDER_STATE_TABLE)


def stream_daily_order_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count and sum inserted orders by entry day and territory, including late arrivals."""
    totals_df = (
        Database(spark, source)
        .read_stream(ORDER_HEADER_FEED, files_per_batch)
        .filter(is_insert())
        .select(
            "change_id",
            truncate_to_day("changed_at").alias("entry_day"),
            "territory_id",
            total_due().alias("total_due"),
            (truncate_to_day("received_at") > truncate_to_day("changed_at")).alias(
                "is_late"
            ),
        )
        .dropDuplicates(["change_id"])
        .groupBy("entry_day", "territory_id")
        .agg(
            F.count("*").alias("insert_count"),
            sum_money("total_due").alias("total_due"),
            F.count_if("is_late").alias("late_count"),
        )
    )

    def upsert(release: Release, batch_df: DataFrame) -> None:
        month = month_key("entry_day")
        group_key = F.struct("entry_day", "territory_id")
        partitions = list_partition_names(batch_df, month)
        unchanged_df = release.read_like(DAILY_TOTALS_TABLE, batch_df, partitions).join(
            batch_df.select(group_key.alias("changed")),
            group_key == F.col("changed"),
            "left_anti",
        )
        release.replace_parts(
            DAILY_TOTALS_TABLE,
            partitions,
            batch_df.union(unchanged_df).repartition(month),
            month,
        )

    return run_stream(totals_df, target, "daily_order_totals", upsert).read(
        DAILY_TOTALS_TABLE
    )


def stream_late_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for orders that shipped late or are overdue.

    Each batch updates its orders in the watchlist table and commits the latest event time seen.
    `late_orders` compares the two at read time, so an order can become overdue without its row
    being rewritten.
    """
    due_date = F.col("due_date")
    ship_date = F.col("ship_date")
    is_closed = is_delete() | F.col("status").isin(*CLOSED_STATUSES).eqNullSafe(True)
    may_alert = (
        ~is_closed
        & due_date.isNotNull()
        & (ship_date.isNull() | (ship_date > due_date))
    )
    state = F.struct("customer_id", due_date, ship_date, may_alert.alias("may_alert"))
    orders_df = (
        Database(spark, source)
        .read_stream(ORDER_HEADER_FEED, files_per_batch)
        .groupBy(ORDER_ID)
        .agg(
            F.max_by(state, "change_id").alias("state"),
            F.max("changed_at").alias("changed_at"),
        )
    )

    def update_watchlist(release: Release, batch_df: DataFrame) -> None:
        max_event_time = F.greatest(
            F.max("changed_at"), _get_latest_event_time(release)
        ).cast("string")
        release.marks[_CLOCK] = batch_df.agg(max_event_time).first()[0]
        states_df = batch_df.dropna(subset=[ORDER_ID]).select(ORDER_ID, "state.*")
        watchlist_df = states_df.filter("may_alert").drop("may_alert")
        AffectedIds(states_df, ORDER_ID).replace_in(
            release, WATCHED_ORDERS, watchlist_df
        )

    return late_orders(run_stream(orders_df, target, "late_orders", update_watchlist))


def late_orders(version: Version) -> DataFrame:
    """Return late order alerts as of the last batch committed by `stream_late_orders`."""
    due_date = F.col("due_date")
    ship_date = F.col("ship_date")
    end_time = F.coalesce(ship_date, _get_latest_event_time(version))
    late_df = version.read(WATCHED_ORDERS).filter(end_time > due_date)
    return late_df.select(
        ORDER_ID,
        F.when(ship_date.isNull(), "overdue").otherwise("shipped_late").alias("alert"),
        "customer_id",
        due_date,
        whole_hours_between(due_date, end_time).alias("hours_late"),
    )


def _get_latest_event_time(version: Version) -> Column:
    return F.lit(version.marks.get(_CLOCK)).cast("timestamp_ntz")
