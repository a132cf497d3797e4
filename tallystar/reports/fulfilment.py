"""Order fulfilment reports: shipping lead times and open order backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import ratio, sum_money, total_due
from tallystar.functions.dates import truncate_to_day
from tallystar.operators.calendar import fill_calendar, get_date_span
from tallystar.sources.database import Database
from tallystar.sources.tables import CLOSED_STATUSES, ORDER_HEADER


def shipping_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact lead-time percentiles and late order counts per year and shipping method.

    Lead times are whole days, so the percentiles can be computed exactly from a small histogram.
    """
    histogram_df = (
        Database(spark, source)
        .read(ORDER_HEADER)
        .groupBy(
            F.year("order_date").alias("order_year"),
            "ship_method_id",
            F.datediff(
                truncate_to_day("ship_date"), truncate_to_day("order_date")
            ).alias("days"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("ship_date").alias("shipped"),
            F.count_if(F.col("ship_date") > F.col("due_date")).alias("late"),
        )
    )
    group_window = Window.partitionBy("order_year", "ship_method_id")
    cumulative_df = histogram_df.withColumns(
        {
            "within": F.sum("shipped").over(group_window.orderBy("days")),
            "all": F.sum("shipped").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("within") * 100 >= F.col("all") * percent, F.col("days"))
        )

    return cumulative_df.groupBy("order_year", "ship_method_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("shipped").alias("shipped_count"),
        F.sum("late").alias("late_count"),
        ratio(F.sum(F.col("days") * F.col("shipped")), F.sum("shipped")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily count, value and overdue count of unshipped orders per territory.

    Each order emits a positive delta when it is placed or becomes overdue, and reverses those when
    it ships. A running sum over the deltas avoids exploding to one row per order and day.
    """
    headers_df = Database(spark, source).read(ORDER_HEADER)
    order_day = truncate_to_day("order_date")
    ship_day = truncate_to_day("ship_date")
    overdue_day = F.greatest(order_day, F.date_add(truncate_to_day("due_date"), 1))

    def unshipped_flag(day: Column) -> Column:
        return (ship_day.isNull() | (ship_day > day)).cast("int")

    def build_delta(day: Column, opened: Column, overdue: Column) -> Column:
        return F.struct(
            day.alias("backlog_day"), opened.alias("opened"), overdue.alias("overdue")
        )

    open_delta = unshipped_flag(order_day)
    overdue_delta = unshipped_flag(overdue_day)
    deltas = F.array(
        build_delta(order_day, open_delta, F.lit(0)),
        build_delta(overdue_day, F.lit(0), overdue_delta),
        build_delta(
            F.when(ship_day.isNotNull(), F.greatest(ship_day, order_day)),
            -open_delta,
            -overdue_delta,
        ),
    )
    date_span = get_date_span(headers_df, order_day)
    daily_deltas_df = (
        headers_df.filter(~F.col("status").isin(*CLOSED_STATUSES))
        .select("territory_id", total_due().alias("total_due"), F.inline(deltas))
        .groupBy("territory_id", "backlog_day")
        .agg(
            F.sum("opened").alias("open_orders"),
            sum_money(F.col("opened") * F.col("total_due")).alias("open_value"),
            F.sum("overdue").alias("overdue_orders"),
        )
        .filter(F.col("backlog_day") <= date_span.scalar()["last"])
    )
    running_window = Window.partitionBy("territory_id").orderBy("backlog_day")
    return fill_calendar(
        daily_deltas_df, ["territory_id"], "backlog_day", date_span
    ).withColumns(
        {
            name: F.sum(name).over(running_window)
            for name in ("open_orders", "open_value", "overdue_orders")
        }
    )
