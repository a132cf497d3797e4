"""Transformations for the sales star schema: the fact table, its four dimensions and rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, sales_measures, sum_columns
from tallystar.functions.dates import date_key, truncate_to_day
from tallystar.operators.calendar import get_date_span
from tallystar.operators.layout import Layout, prune_by_key_ranges
from tallystar.operators.passes import build_range_filters
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.specs import TableSpec

# Default date key range for the sales reports.
FROM_DATE_KEY, TO_DATE_KEY = 20100101, 20201231

UNORDERED = Layout("unordered")
CLUSTERED = Layout("clustered", ("order_date_key", "customer_id"))
COVERING = Layout(
    "covering", ("order_date_key", "product_id"), ("sales_amount", "order_qty")
)
PRIMARY_KEY = Layout("primary_key", tables.FACT_SALES.primary_key)

# Published table name for each layout's copy of the fact table.
LAYOUT_TABLES = {
    layout: f"{tables.FACT_SALES.name}_{layout.name}"
    for layout in (UNORDERED, CLUSTERED, COVERING)
}

# Table specs for an externally built star schema stored in a plain directory.
_FALLBACK_TABLES = {
    tables.FACT_SALES.name: tables.STORED_FACT_SALES,
    tables.DIM_PRODUCT.name: tables.STORED_DIM_PRODUCT,
    tables.DIM_TERRITORY.name: tables.SALES_TERRITORY,
}


def join_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner-join order lines to their headers and add the date key and sales amount."""
    headers = headers.drop("rowguid", "modified_date")
    return lines.withColumn("sales_amount", line_total()).join(
        headers.withColumn("order_date_key", date_key("order_date")), "sales_order_id"
    )


def fact_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the sales fact from order headers and lines, keeping unmatched dimension keys."""
    return join_order_lines(headers, lines).select(*tables.FACT_SALES.columns)


def build_fact_passes(
    headers: DataFrame, lines: DataFrame, passes: int
) -> list[DataFrame]:
    """Build `fact_rows` in ascending date ranges, pruning lines to each pass's order id ranges."""
    if passes == 1:
        return [fact_rows(headers, lines)]
    dated_headers = headers.withColumn("order_date_key", date_key("order_date"))
    header_dfs = map(
        dated_headers.where,
        build_range_filters(dated_headers, "order_date_key", passes),
    )
    return [
        fact_rows(df, prune_by_key_ranges(lines, df, tables.ORDER_ID))
        for df in header_dfs
    ]


def sales(database: Database) -> DataFrame:
    """Read a database's order headers and lines and join them with `join_order_lines`."""
    return join_order_lines(
        database.read(tables.ORDER_HEADER), database.read(tables.ORDER_DETAIL)
    )


def build_catalogued_sales(database: Database) -> DataFrame:
    """Return the `sales` of products in the catalogue, with product names and categories."""
    return join_product_dimension(sales(database), database)


def join_product_dimension(
    lines: DataFrame, database: Database, how: str = "inner"
) -> DataFrame:
    """Join order lines to the product dimension.

    Spark estimates a join's size as the product of its inputs, so it would overestimate the dimension
    and shuffle all lines. Materializing it first lets its actual size decide whether it is broadcast.
    """
    return lines.join(materialize(build_product_dimension(database)), "product_id", how)


def fact_of(database: Database) -> DataFrame:
    """Build the sales fact from a database's order tables."""
    return sales(database).select(*tables.FACT_SALES.columns)


def build_date_dimension(headers: DataFrame) -> DataFrame:
    """Return one row per day from the first order date to the last."""
    days = get_date_span(headers, truncate_to_day("order_date")).select(
        F.explode(F.sequence("span.first", "span.last")).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("calendar_year"),
        F.quarter("full_date").alias("calendar_quarter"),
        F.month("full_date").alias("calendar_month"),
        F.dayofmonth("full_date").alias("day_of_month"),
    )


def build_product_dimension(database: Database) -> DataFrame:
    """Return one row per product; subcategory and category are null for unmatched foreign keys."""
    return (
        database.read(tables.SALES_PRODUCT)
        .join(database.read(tables.PRODUCT_SUBCATEGORY), "subcategory_id", "left")
        .join(database.read(tables.PRODUCT_CATEGORY), "category_id", "left")
        .select(*tables.DIM_PRODUCT.columns)
    )


def build_customer_dimension(database: Database) -> DataFrame:
    """Return one row per customer, with name and segment."""
    return database.read(tables.SALES_CUSTOMER).select(*tables.DIM_CUSTOMER.columns)


def build_territory_dimension(database: Database) -> DataFrame:
    """Return one row per territory, with name and region."""
    return database.read(tables.SALES_TERRITORY).select(*tables.DIM_TERRITORY.columns)


def read_star_table(database: Database, table: TableSpec) -> DataFrame:
    """Read a table from the published star schema, falling back to an externally built one."""
    is_published = database.has_published(tables.FACT_SALES)
    return database.read(table if is_published else _FALLBACK_TABLES[table.name])


def read_fact_table(database: Database, layout: str | None = None) -> DataFrame:
    """Read the stored fact table, or its published copy in the named layout."""
    if layout is None:
        return read_star_table(database, tables.FACT_SALES)
    tables_by_layout = {spec.name: table for spec, table in LAYOUT_TABLES.items()}
    if layout not in tables_by_layout:
        raise ValueError(
            f"there is no layout {layout}, only {', '.join(tables_by_layout)}"
        )
    return database.read_published(tables_by_layout[layout])


def filter_by_date_range(
    fact: DataFrame, from_date_key: int, to_date_key: int
) -> DataFrame:
    """Return the fact rows between two date keys, inclusive."""
    return fact.filter(F.col("order_date_key").between(from_date_key, to_date_key))


def roll_up(
    fact: DataFrame,
    group_by: Sequence[str],
    with_units: bool = False,
    **dimensions: DataFrame,
) -> DataFrame:
    """Aggregate total sales and line count by dimension attributes, largest total first.

    `dimensions` maps each join key to its dimension; facts with an unmatched key are dropped. The
    fact is pre-aggregated by key before the joins, so best-selling products do not cause skew.
    """
    total_sales, sales_count = sales_measures()
    units = [F.sum("order_qty").alias("units")] if with_units else []
    totals = fact.groupBy(*dimensions).agg(total_sales, *units, sales_count)
    measures = totals.columns[len(dimensions) :]
    for key, dimension in dimensions.items():
        totals = totals.join(dimension, key)
    report = totals.groupBy(*group_by).agg(*sum_columns(*measures))
    return report.orderBy(F.desc("total_sales"), *group_by)


def build_category_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate total sales and line count by category and subcategory, largest total first."""
    return roll_up(fact, ["category", "subcategory"], product_id=products)
