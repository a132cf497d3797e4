"""Gap-filled sales time series.

Lines are aggregated per period before windowing, so a window partition has at most one row per
calendar period.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import ratio
from tallystar.functions.dates import truncate_to_day, truncate_to_month
from tallystar.operators import star
from tallystar.operators.calendar import fill_calendar, get_date_span
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_HEADER


def monthly_sales_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly sales, year-to-date sales and year-over-year growth per category."""
    database = Database(spark, source)
    order_month = truncate_to_month("order_date")
    monthly_totals_df = (
        star.build_catalogued_sales(database)
        .groupBy("category", order_month.alias("order_month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    date_span = get_date_span(database.read(ORDER_HEADER), order_month)
    category_window = Window.partitionBy("category").orderBy("order_month")
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    prior_year_sales = F.lag("total_sales", 12).over(category_window)
    return fill_calendar(
        monthly_totals_df, ["category"], "order_month", date_span, "month"
    ).withColumns(
        {
            "year_to_date": F.sum("total_sales").over(ytd_window),
            "prior_year_sales": prior_year_sales,
            "growth": ratio(F.col("total_sales") - prior_year_sales, prior_year_sales),
        }
    )


def daily_sales_moving_total(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily sales per territory, with trailing 7-day and 28-day totals."""
    database = Database(spark, source)
    order_day = truncate_to_day("order_date")
    daily_totals_df = (
        star.sales(database)
        .groupBy("territory_id", order_day.alias("order_day"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    date_span = get_date_span(database.read(ORDER_HEADER), order_day)
    territory_window = Window.partitionBy("territory_id").orderBy("order_day")
    return fill_calendar(
        daily_totals_df, ["territory_id"], "order_day", date_span
    ).withColumns(
        {
            f"sales_{days}_days": F.sum("total_sales").over(
                territory_window.rowsBetween(1 - days, 0)
            )
            for days in (7, 28)
        }
    )
