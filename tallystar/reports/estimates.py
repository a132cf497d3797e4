"""Approximate reports with known error bounds, computed from bounded-size sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import AMOUNT, line_total
from tallystar.functions.dates import truncate_to_month
from tallystar.operators import star
from tallystar.operators.constraints import count_key_usage
from tallystar.operators.sampling import DEFAULT_SEED, drawn_with_chance
from tallystar.operators.star import CLUSTERED, FROM_DATE_KEY, TO_DATE_KEY
from tallystar.operators.windows import group_sum, with_window_measures, running_sum
from tallystar.plans.publishing import publish_table
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize, materialize_with_metrics
from tallystar.sources.tables import FACT_SALES, ORDER_DETAIL

MONTHLY_BUYER_SKETCHES_TABLE = "buyer_sketches_by_month"
FACT_SAMPLE_TABLE = "fact_sales_sample"

PERCENTILES = [25, 50, 75, 90, 99]

# 2^14 registers give a HyperLogLog sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14
# The reciprocal of the quantile sketch's maximum rank error.
_QUANTILE_ACCURACY = 1000
# Amounts below this have at most 15 digits, so they round-trip through a double exactly.
_MAX_EXACT_DOUBLE_AMOUNT = 10 ** (15 - AMOUNT.scale)


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish HLL sketches of customers per category and month; merge them by year and overall."""
    monthly_sketches = (
        star.build_catalogued_sales(Database(spark, source))
        .groupBy("category", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("sales_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        publish_table(MONTHLY_BUYER_SKETCHES_TABLE, monthly_sketches, target)
        .withColumn("order_year", F.year("order_month"))
        .groupingSets(
            [("category", "order_year"), ("category",)], "category", "order_year"
        )
        .agg(
            F.sum("sales_count").alias("sales_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_line_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five line amount quantiles per category; each is a value present in the data."""
    database = Database(spark, source)
    lines = star.join_product_dimension(database.read(ORDER_DETAIL), database).select(
        F.struct("category").alias("group"), line_total().alias("amount")
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    # A single task merges all sketches for a category, so coalesce to avoid one per input file.
    coalesced = lines.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    aggregated = coalesced.groupBy("group").agg(
        F.lit(PERCENTILES).alias("percent_level"),
        F.count("*").alias("sales_count"),
        F.percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
            "approx_amount"
        ),
    )
    estimate = F.col("approx_amount")
    quantiles, metrics = materialize_with_metrics(
        aggregated.select(
            "group", "sales_count", F.inline(F.arrays_zip("percent_level", estimate))
        ),
        inexact=F.count_if(F.abs(estimate) >= _MAX_EXACT_DOUBLE_AMOUNT),
    )
    if metrics["inexact"]:
        # The sketch stores doubles, so join back to the lines to recover very large amounts exactly.
        amounts = lines.groupBy(
            "group", F.col("amount").cast("double").alias("as_double")
        )
        quantiles = (
            quantiles.withColumn("as_double", estimate.cast("double"))
            .drop("approx_amount")
            .join(
                amounts.agg(F.min("amount").alias("approx_amount")),
                ["group", "as_double"],
            )
        )
    return quantiles.select("group.category", "percent_level", "sales_count", estimate)


def approx_heavy_keys(
    spark: SparkSession, source: str, min_percent: int = 1
) -> DataFrame:
    """Find heavy hitters: dimension key values in at least `min_percent` of the fact rows.

    A Misra-Gries summary with a few hundred counters per key finds all candidates, and a second
    pass counts only those candidates.
    """
    keys = [foreign_key.column for foreign_key in FACT_SALES.foreign_keys]
    fact = materialize(star.fact_of(Database(spark, source)).select(*keys))
    candidates = fact.stat.freqItems(keys, support=min_percent / 200).first()
    candidate_exprs = {
        key: F.when(
            F.col(key).isin([value for value in values if value is not None]),
            F.col(key),
        )
        for key, values in zip(keys, candidates)
    }
    # Add a constant key to get the total fact row count in the same pass.
    counts, metrics = materialize_with_metrics(
        count_key_usage(fact, candidate_exprs | {"every_row": F.lit(0)}),
        fact_rows=F.max("row_count"),
    )
    return (
        counts.toDF("key_name", "key_value", "approx_rows")
        .withColumn("fact_rows", F.lit(metrics["fact_rows"]).cast("long"))
        .filter(F.col("key_name").isin(keys))
        .filter(F.col("approx_rows") * 100 >= F.col("fact_rows") * min_percent)
    )


def approx_cluster_boundaries(
    spark: SparkSession, source: str, ranges: int = 16
) -> DataFrame:
    """Find the date and customer keys that split the clustered fact table into equal-sized ranges.

    The fact table is aggregated to a count per key before sorting, so no sampling is needed.
    """
    counts = materialize(
        star.fact_of(Database(spark, source)).groupBy(*CLUSTERED.keys).count()
    )
    cumulative_counts = with_window_measures(
        counts,
        [],
        CLUSTERED.keys,
        reached=running_sum("count"),
        fact_rows=group_sum("count"),
    )
    first_boundary = F.expr(f"(reached - count) * {ranges} div fact_rows + 1")
    last_boundary = F.expr(f"least(reached * {ranges} div fact_rows, {ranges - 1})")
    boundary_number = F.explode(
        F.sequence(first_boundary, last_boundary).cast("array<int>")
    ).alias("boundary_number")
    return cumulative_counts.filter(first_boundary <= last_boundary).select(
        boundary_number, *CLUSTERED.keys, "fact_rows"
    )


def approx_sales_by_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    from_date_key: int = FROM_DATE_KEY,
    to_date_key: int = TO_DATE_KEY,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a random 1/`one_in` sample of the fact table and estimate category sales from it."""
    database = Database(spark, source)
    sampled_fact = star.fact_of(database).filter(
        drawn_with_chance(FACT_SALES.identity, 1 / one_in, seed)
    )
    sample = star.filter_by_date_range(
        publish_table(FACT_SAMPLE_TABLE, sampled_fact, target),
        from_date_key,
        to_date_key,
    )
    return star.roll_up(
        sample, ["category"], product_id=star.build_product_dimension(database)
    ).select(
        "category",
        (F.col("sales_count") * one_in).alias("approx_sales_count"),
        (F.col("total_sales") * one_in).cast(AMOUNT).alias("approx_total_sales"),
    )
