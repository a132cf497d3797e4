"""Downstream extracts: a flat file for reporting tools and a referentially consistent sample."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, coalesce_default
from tallystar.functions.identifiers import order_number
from tallystar.operators import star
from tallystar.operators.sampling import DEFAULT_SEED, sample_exactly
from tallystar.operators.skew import salted_join
from tallystar.session import run_concurrently
from tallystar.sources.csv_files import read_csv, write_csv
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER
from tallystar.sources.warehouse import Warehouse

FLAT_SALES_EXPORT = "flat_sales_csv"
SAMPLED_HEADERS = "order_header_sample"
SAMPLED_LINES = "order_detail_sample"


def build_flat_sales(database: Database) -> DataFrame:
    """Denormalize the star schema. Lines with unmatched dimension keys are kept, with nulls."""
    headers = database.read(ORDER_HEADER)
    customers = star.build_customer_dimension(database)
    headers = salted_join(headers, customers, "customer_id", "sales_order_id", "left")
    headers = headers.join(
        star.build_territory_dimension(database), "territory_id", "left"
    )
    lines = star.join_order_lines(headers, database.read(ORDER_DETAIL))
    return star.join_product_dimension(lines, database, "left").select(
        "sales_order_detail_id",
        order_number().alias("sales_order_number"),
        "order_date",
        "customer_name",
        "segment",
        "territory_name",
        "region",
        "product_name",
        "category",
        "subcategory",
        "order_qty",
        "sales_amount",
    )


def export_flat_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export denormalized sales as CSV files partitioned by order year, and read them back.

    The export is always written to `<target>/flat_sales_csv/current`, replacing the previous one.
    """
    flat_sales = build_flat_sales(Database(spark, source))
    sales_with_year = flat_sales.withColumn("order_year", F.year("order_date"))
    write_fn = partial(write_csv, sales_with_year, folder_per="order_year")
    export_path = Warehouse(spark, target).export(FLAT_SALES_EXPORT, write_fn)
    return read_csv(spark, export_path, flat_sales.schema)


def sample_orders_with_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    share: Fraction = Fraction(1, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a reproducible, exact-size order sample with all its lines; return order totals."""
    database = Database(spark, source)
    sampled_orders = sample_exactly(
        database.read(ORDER_HEADER), "sales_order_id", share, seed
    )
    lines = database.read(ORDER_DETAIL).join(
        sampled_orders, "sales_order_id", "left_semi"
    )
    with Warehouse(spark, target).release() as release:
        run_concurrently(
            spark,
            lambda: release.replace(
                SAMPLED_HEADERS, ORDER_HEADER.conform(sampled_orders)
            ),
            lambda: release.replace(SAMPLED_LINES, ORDER_DETAIL.conform(lines)),
        )
    order_totals = (
        release.read(SAMPLED_LINES)
        .groupBy("sales_order_id")
        .agg(F.count("*").alias("line_count"), F.sum(line_total()).alias("total_sales"))
    )
    return sampled_orders.join(order_totals, "sales_order_id", "left").select(
        "sales_order_id",
        "draw_rank",
        "customer_id",
        "order_date",
        coalesce_default("line_count").alias("line_count"),
        coalesce_default("total_sales").alias("total_sales"),
    )
