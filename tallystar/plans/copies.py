"""Small jobs that create, copy, append to, replace and list a warehouse's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import sales_measures
from tallystar.operators import star
from tallystar.operators.changes import get_distinct_inserts
from tallystar.operators.constraints import violates_any, domain_rules, null_rules
from tallystar.operators.frames import from_records
from tallystar.plans.enlarge import copy_originals
from tallystar.plans.publishing import publish_table
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER
from tallystar.sources.text_lines import parse_lines
from tallystar.sources.warehouse import Warehouse

VALID_INSERTS_TABLE = "order_header_inserts"
COMBINED_LINES_TABLE = "order_detail_both_shops"
DAILY_TERRITORY_SALES_TABLE = "daily_territory_sales"


def store_well_formed_inserts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the header inserts that pass null and domain checks, cast to the header schema."""
    inserts = get_distinct_inserts(
        Database(spark, source).read(tables.ORDER_HEADER_FEED)
    )
    is_invalid = violates_any(null_rules(ORDER_HEADER)) | violates_any(
        domain_rules(ORDER_HEADER)
    )
    valid_inserts = ORDER_HEADER.conform(inserts.filter(~is_invalid.eqNullSafe(True)))
    return publish_table(VALID_INSERTS_TABLE, valid_inserts, target)


def reset_enlarged_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reset both enlarged tables to copies of the source tables and return the headers."""
    with Warehouse(spark, target).release() as release:
        copy_originals(release, Database(spark, source))
    return release.read(tables.ORDER_HEADER_ENLARGED.name)


def combine_both_shops(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a copy of the order lines with the second shop's valid lines appended."""
    database = Database(spark, source)
    raw_lines = database.read(tables.ORDER_DETAIL_EXPORT)
    parsed = parse_lines(raw_lines, "line_text", tables.ORDER_DETAIL_IMPORTED).drop(
        *raw_lines.columns
    )
    with Warehouse(spark, target).release() as release:
        release.replace(COMBINED_LINES_TABLE, database.read(ORDER_DETAIL))
        release.append(
            COMBINED_LINES_TABLE,
            materialize(parsed).filter(F.col("outcome") == "loaded"),
        )
    return release.read(COMBINED_LINES_TABLE)


def store_daily_territory_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the table of daily sales per territory used by dashboards."""
    fact = star.fact_of(Database(spark, source))
    totals = fact.groupBy("order_date_key", "territory_id").agg(*sales_measures())
    return publish_table(DAILY_TERRITORY_SALES_TABLE, totals, target)


def list_folders(spark: SparkSession, source: str) -> DataFrame:
    """List each warehouse folder with the table that references it, or null if unreferenced."""
    warehouse = Warehouse(spark, source)
    version = warehouse.current()
    table_by_folder = {
        folder: name for name in version.names() for folder in version.folders(name)
    }
    records = [
        {"table_name": table_by_folder.get(folder), "folder": folder}
        for folder in [*table_by_folder, *warehouse.unused_folders()]
    ]
    return from_records(spark, records, "table_name string, folder string")
