"""Recommend a sort order and secondary copies for the fact table based on the report request log.

Cost is measured in rows read. A layout sorted by a request's entity key and then by date serves it
with a single range scan, and a layout sorted by date serves any request by scanning its date range.
Row counts for these range scans are exact. Any other layout requires a full scan.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default, ratio
from tallystar.operators import star
from tallystar.operators.ranges import totals_per_range
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize_with_metrics
from tallystar.sources.tables import REPORT_REQUEST

DATE_KEY = "order_date_key"
ENTITY_KEYS = ("customer_id", "product_id", "sales_person_id")
LEADING_KEYS = (DATE_KEY, *ENTITY_KEYS)


def recommend_fact_layout(
    spark: SparkSession,
    source: str,
    scans_per_sort: float = 10.0,
    rows_per_seek: int = 1000,
) -> DataFrame:
    """Rank every combination of sort order and secondary copies by cost for the logged requests.

    Each sorted layout costs `scans_per_sort` full scans to build and maintain, so a copy is only
    worthwhile if it saves more than that. Each seek costs `rows_per_seek` rows. `saving_share` is
    relative to the unsorted fact table, which is also included in the ranking.
    """
    database = Database(spark, source)
    requests = (
        database.read(REPORT_REQUEST)
        .groupBy("from_date_key", "to_date_key", *ENTITY_KEYS)
        .agg(F.count("*").alias("times_asked"))
    )
    seeks = _unpivot_leading_keys(requests, *requests.columns)
    seek_keys = ["leading_key", "subject"]
    daily_counts, metrics = materialize_with_metrics(
        _unpivot_leading_keys(star.sales(database), DATE_KEY)
        .groupBy(*seek_keys, DATE_KEY)
        .agg(F.count("*").alias("rows"))
        .join(seeks.select(*seek_keys).distinct(), seek_keys, "left_semi"),
        fact_rows=coalesce_default(
            F.sum(F.when(F.col("leading_key") == DATE_KEY, F.col("rows")))
        ),
    )
    full_scan_cost = F.lit(float(metrics["fact_rows"]))
    range_scan_costs = (
        totals_per_range(daily_counts, seeks, seek_keys, ["rows"])
        .groupBy(F.struct(*requests.columns).alias("request"))
        .pivot("leading_key", list(LEADING_KEYS))
        .agg(F.min(F.col("rows") + rows_per_seek))
    )

    def compute_layout_cost(keys: tuple[str, ...]) -> Column:
        request_cost = F.least(full_scan_cost, *keys) if keys else full_scan_cost
        read_cost = coalesce_default(F.sum(F.col("request.times_asked") * request_cost))
        maintenance_cost = full_scan_cost * scans_per_sort * len(keys)
        sort_orders = [key if key == DATE_KEY else f"{key},{DATE_KEY}" for key in keys]
        return F.struct(
            (read_cost + maintenance_cost).alias("total_cost"),
            F.lit(sort_orders[0] if sort_orders else None)
            .cast("string")
            .alias("sort_order"),
            F.lit("; ".join(sort_orders[1:]) or None)
            .cast("string")
            .alias("side_copies"),
            read_cost.alias("rows_read"),
            maintenance_cost.alias("upkeep_cost"),
        )

    layouts = [
        keys
        for n in range(len(LEADING_KEYS) + 1)
        for keys in combinations(LEADING_KEYS, n)
    ]
    costs = range_scan_costs.agg(
        F.sort_array(F.array(*map(compute_layout_cost, layouts))).alias("choices"),
        compute_layout_cost(())["total_cost"].alias("unsorted_cost"),
    )
    return costs.select(
        "unsorted_cost", F.posexplode("choices").alias("place", "choice")
    ).select(
        (F.col("place") + 1).alias("cost_rank"),
        (F.col("place") == 0).alias("is_recommended"),
        "choice.sort_order",
        "choice.side_copies",
        "choice.rows_read",
        "choice.upkeep_cost",
        "choice.total_cost",
        (1 - ratio(F.col("choice.total_cost"), F.col("unsorted_cost"))).alias(
            "saving_share"
        ),
    )


def _unpivot_leading_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null leading key. The date key uses a constant `subject` of 0."""
    key_values = {DATE_KEY: F.lit(0).cast("long")} | {
        name: F.col(name) for name in ENTITY_KEYS
    }
    entries = [
        F.struct(F.lit(key).alias("leading_key"), value.alias("subject"))
        for key, value in key_values.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*entries))).filter(
        F.col("subject").isNotNull()
    )
