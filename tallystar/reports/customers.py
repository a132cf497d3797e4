"""Customer value and retention reports.

A guest account can hold a large share of all orders, so these reports avoid skew by never
shuffling all of one customer's orders to a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import MONEY_SUM, ratio, sum_money, total_due
from tallystar.functions.dates import truncate_to_day, month_index, truncate_to_month
from tallystar.operators.windows import (
    group_sum,
    last_non_null,
    with_window_measures,
    running_count,
    running_sum,
)
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_HEADER

# Cumulative percentage of total sales covered by class A, and by classes A and B combined.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def customer_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers with positive sales and classify them as A, B or C by cumulative share."""
    total = F.col("total_sub_total")
    customer_totals = (
        Database(spark, source)
        .read(ORDER_HEADER)
        .groupBy("customer_id")
        .agg(sum_money("sub_total").alias("total_sub_total"))
    )
    ranked = with_window_measures(
        customer_totals.filter(total > 0),
        [],
        [total.desc(), "customer_id"],
        sales_rank=running_count(),
        through=running_sum(total),
        overall=group_sum(total),
    )
    scaled_prior_total = (F.col("through") - total) * 100
    grand_total = F.col("overall")
    return ranked.select(
        "customer_id",
        total,
        "sales_rank",
        ratio(F.col("through"), grand_total).alias("cumulative_share"),
        F.when(scaled_prior_total < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_total < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's orders chronologically, with running and trailing 365-day spend.

    Each order produces two events: its amount at the order time, and the negated amount at the
    midnight when it leaves the 365-day window. The trailing spend is then a plain running sum.
    """
    expiry_time = F.date_add(truncate_to_day("order_date"), 365).cast("timestamp_ntz")
    events = F.array(
        F.struct(
            F.col("order_date").alias("time"),
            "sales_order_id",
            total_due().alias("amount"),
        ),
        F.struct(
            expiry_time.alias("time"),
            F.lit(None).cast("long").alias("sales_order_id"),
            (-total_due()).alias("amount"),
        ),
    )
    is_order = F.col("sales_order_id").isNotNull()
    timeline = with_window_measures(
        Database(spark, source)
        .read(ORDER_HEADER)
        .select(
            "customer_id", F.col("sales_order_id").alias("entry_of"), F.inline(events)
        ),
        ["customer_id"],
        ["time", "sales_order_id", "entry_of"],
        order_sequence=running_sum(is_order.cast("int")),
        previous_day=last_non_null(
            F.when(is_order, truncate_to_day("time")), before=True
        ),
        running_total=running_sum(F.when(is_order, F.col("amount"))),
        total_365_days=running_sum("amount"),
    )
    return timeline.filter(is_order).select(
        "sales_order_id",
        "customer_id",
        "order_sequence",
        F.datediff(truncate_to_day("time"), "previous_day").alias(
            "days_since_previous"
        ),
        F.col("running_total").cast(MONEY_SUM),
        F.col("total_365_days").cast(MONEY_SUM),
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        Database(spark, source)
        .read(ORDER_HEADER)
        .groupBy("customer_id", truncate_to_month("order_date").alias("order_month"))
        .agg(sum_money("sub_total").alias("sub_total"))
        .withColumn("cohort_month", cohort_month)
        .withColumn(
            "months_since", month_index("order_month") - month_index("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("sub_total").alias("total_sub_total"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio(F.col("active_customers"), cohort_size).alias("retention"),
            "total_sub_total",
        )
    )
