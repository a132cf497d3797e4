"""Row-level listings for spreadsheets, audits and downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import AMOUNT, line_total, coalesce_default, total_due
from tallystar.functions.dates import (
    add_days,
    date_key,
    truncate_to_day,
    within_date_keys,
)
from tallystar.functions.identifiers import new_guid, order_number
from tallystar.operators import star
from tallystar.operators.changes import deduplicate_changes, is_insert
from tallystar.operators.sampling import DEFAULT_SEED
from tallystar.operators.star import FROM_DATE_KEY, TO_DATE_KEY
from tallystar.operators.windows import with_row_numbers
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.tables import LINE_ID, ORDER_DETAIL, ORDER_HEADER, ORDER_ID


def list_orders(spark: SparkSession, source: str) -> DataFrame:
    """List all orders with their computed order number and total due."""
    return ORDER_HEADER.with_computed(Database(spark, source).read(ORDER_HEADER))


def list_lines(spark: SparkSession, source: str) -> DataFrame:
    """List all order lines with their computed line total."""
    return ORDER_DETAIL.with_computed(Database(spark, source).read(ORDER_DETAIL))


def list_invoices(spark: SparkSession, source: str) -> DataFrame:
    """List orders as invoices, using accounting column names."""
    return list_orders(spark, source).select(
        F.col("sales_order_number").alias("invoice_number"),
        F.col("customer_id").alias("debtor_id"),
        truncate_to_day("order_date").alias("invoice_date"),
        (F.col("sub_total") + F.col("freight")).alias("net_amount"),
        F.col("tax_amt").alias("tax_amount"),
        F.col("total_due").alias("gross_amount"),
    )


def list_customer_statements(spark: SparkSession, source: str) -> DataFrame:
    """List orders sorted by customer, then by ascending order date."""
    sorted_df = list_orders(spark, source).orderBy(
        "customer_id", "order_date", ORDER_ID
    )
    return sorted_df.select("customer_id", "sales_order_number", "total_due")


def list_payment_dates(spark: SparkSession, source: str) -> DataFrame:
    """List each order's payment term and its payment date, counting the term from the ship date."""
    term_days = F.datediff(truncate_to_day("due_date"), truncate_to_day("order_date"))
    return list_orders(spark, source).select(
        ORDER_ID,
        term_days.alias("term_days"),
        add_days("ship_date", term_days).alias("payable_at"),
    )


def list_order_date_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the date keys for each order's order, due and ship dates."""
    key_cols = [
        date_key(name).alias(f"{name}_key")
        for name in ("order_date", "due_date", "ship_date")
    ]
    return list_orders(spark, source).select(ORDER_ID, *key_cols)


def list_order_assignments(
    spark: SparkSession, source: str, unassigned: int = -1
) -> DataFrame:
    """List each order's salesperson and territory, for tools that do not support null keys.

    Null keys are replaced with `unassigned`.
    """
    key_cols = [
        coalesce_default(key, unassigned).alias(key)
        for key in ("sales_person_id", "territory_id")
    ]
    return list_orders(spark, source).select(ORDER_ID, *key_cols)


def list_remittance_texts(spark: SparkSession, source: str) -> DataFrame:
    """List each order's payment reference; null if the account or purchase order number is null."""
    remittance_text = F.concat("account_number", F.lit("/"), "purchase_order_number")
    return list_orders(spark, source).select(
        ORDER_ID, remittance_text.alias("remittance_text")
    )


def list_account_holders(spark: SparkSession, source: str) -> DataFrame:
    """List the customer ID suffix of each order's account number and whether it is the buyer's."""
    holder_id = F.regexp_extract("account_number", r"0*([0-9]+)\z", 1)
    return list_orders(spark, source).select(
        ORDER_ID,
        holder_id.try_cast("long").alias("account_holder_id"),
        (holder_id == F.col("customer_id").cast("string")).alias("is_buyer"),
    )


def list_sales_between(
    spark: SparkSession,
    source: str,
    from_date_key: int = FROM_DATE_KEY,
    to_date_key: int = TO_DATE_KEY,
) -> DataFrame:
    """List the sales fact rows within an inclusive date range."""
    in_range = within_date_keys("order_date", from_date_key, to_date_key)
    return (
        star.sales(Database(spark, source))
        .filter(in_range)
        .select(*tables.FACT_SALES.columns)
    )


def list_catalogued_sales(spark: SparkSession, source: str) -> DataFrame:
    """List the order lines underlying the category report, with product name and categories."""
    return star.build_catalogued_sales(Database(spark, source)).select(
        LINE_ID, "order_date_key", *tables.DIM_PRODUCT.columns, "sales_amount"
    )


def list_sales_journal(spark: SparkSession, source: str) -> DataFrame:
    """List sales lines with consecutive entry numbers, assigned by order date and line ID."""
    lines_df = star.sales(Database(spark, source)).select(
        "order_date", LINE_ID, "sales_amount"
    )
    return with_row_numbers(lines_df, ["order_date", LINE_ID], "entry_number")


def list_price_differences(spark: SparkSession, source: str) -> DataFrame:
    """List each line's amount at the current list price and how far its line total is below that."""
    database = Database(spark, source)
    list_amount = (F.col("list_price") * F.col("order_qty")).cast(AMOUNT)
    return (
        database.read(ORDER_DETAIL)
        .join(database.read(tables.SALES_PRODUCT), "product_id", "left")
        .select(
            LINE_ID,
            list_amount.alias("at_list_price"),
            (list_amount - line_total()).alias("below_list_price"),
        )
    )


def list_line_pseudonyms(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """List a new deterministic GUID per line, for copies that must not reuse the source GUIDs."""
    return list_lines(spark, source).select(
        LINE_ID, new_guid(seed, LINE_ID).alias("new_rowguid")
    )


def list_incoming_returns(spark: SparkSession, source: str) -> DataFrame:
    """List the inserts in the order line change feed that have a negative quantity."""
    feed_df = Database(spark, source).read(tables.ORDER_DETAIL_FEED)
    returns_df = feed_df.filter(is_insert() & (F.col("order_qty") < 0))
    return deduplicate_changes(returns_df, ORDER_ID, LINE_ID, "product_id", "order_qty")


def list_incoming_order_numbers(spark: SparkSession, source: str) -> DataFrame:
    """List the order number of each header change, with a placeholder if it has no order ID."""
    feed_df = Database(spark, source).read(tables.ORDER_HEADER_FEED)
    return deduplicate_changes(
        feed_df, "change_type", order_number().alias("sales_order_number")
    )


def list_incoming_totals_due(spark: SparkSession, source: str) -> DataFrame:
    """List the total due that each header change would set, or 0 if an amount is missing."""
    feed_df = Database(spark, source).read(tables.ORDER_HEADER_FEED)
    return deduplicate_changes(feed_df, ORDER_ID, total_due().alias("total_due"))
