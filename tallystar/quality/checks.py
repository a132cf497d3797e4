"""Report the constraint violations that applying the change feeds to the order tables would cause."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key
from tallystar.operators import constraints
from tallystar.operators.changes import deduplicate_changes, get_distinct_inserts
from tallystar.operators.frames import union_labelled
from tallystar.operators.star import build_date_dimension
from tallystar.session import run_concurrently
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.specs import TableSpec
from tallystar.sources.tables import (
    ORDER_DETAIL,
    ORDER_DETAIL_FEED,
    ORDER_HEADER,
    ORDER_HEADER_FEED,
)

_FEED_BY_TABLE = {ORDER_HEADER: ORDER_HEADER_FEED, ORDER_DETAIL: ORDER_DETAIL_FEED}


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """List null and duplicate header, line and fact primary keys after appending the inserts."""
    database = Database(spark, source)
    headers, lines = (
        _union_with_inserts(database, t, t.primary_key) for t in _FEED_BY_TABLE
    )
    checks = {
        "header": partial(
            constraints.key_violations, headers, ORDER_HEADER.primary_key
        ),
        "detail": partial(constraints.key_violations, lines, ORDER_DETAIL.primary_key),
        "fact": partial(
            constraints.key_violations, lines, tables.FACT_SALES.primary_key
        ),
    }
    violations = dict(zip(checks, run_concurrently(spark, *checks.values())))
    return union_labelled("key_name", violations).select(
        "key_name", *ORDER_DETAIL.primary_key, "row_count", "problem"
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate GUIDs and order numbers after appending the inserts."""
    database = Database(spark, source)
    headers, lines = (
        _union_with_inserts(database, t, (t.identity, "rowguid"))
        for t in _FEED_BY_TABLE
    )
    unique_keys = {
        "header_rowguid": (headers, ORDER_HEADER.field("rowguid")),
        "detail_rowguid": (lines, ORDER_DETAIL.field("rowguid")),
        "sales_order_number": (headers, ORDER_HEADER.field("sales_order_number")),
    }
    checks = [
        partial(constraints.repeated_values, df, field.comparable())
        for df, field in unique_keys.values()
    ]
    return union_labelled(
        "key_name", dict(zip(unique_keys, run_concurrently(spark, *checks)))
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count the changes that violate each NOT NULL constraint."""
    counts = _count_feed_violations(Database(spark, source), constraints.null_rules)
    return counts.withColumnsRenamed(
        {"checked_count": "change_count", "violation_count": "null_count"}
    )


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Count the changes that violate each range, length or format constraint."""
    return _count_feed_violations(Database(spark, source), constraints.domain_rules)


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """List orphan customer, territory, date, product and order keys in the tables and their feeds.

    A line in the change feed may reference an order that so far exists only in the header feed.
    """
    database = Database(spark, source)
    headers = database.read(ORDER_HEADER)
    header_feed = database.read(ORDER_HEADER_FEED)

    def read_ids(table: TableSpec) -> DataFrame:
        return database.read(table).select(table.identity)

    def find_orphans(df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
        keys = {
            name: date_key(name) if name == "order_date" else F.col(name)
            for name in parents
        }
        return constraints.find_orphan_keys(
            constraints.count_key_usage(df, keys), parents
        )

    header_parents = {
        "customer_id": read_ids(tables.SALES_CUSTOMER),
        "territory_id": read_ids(tables.SALES_TERRITORY),
        "order_date": build_date_dimension(headers).select("date_key"),
    }
    line_parents = {
        "product_id": read_ids(tables.SALES_PRODUCT),
        "sales_order_id": read_ids(ORDER_HEADER),
    }
    all_order_ids = read_ids(ORDER_HEADER).union(
        header_feed.select("sales_order_id").distinct()
    )
    line_changes = deduplicate_changes(database.read(ORDER_DETAIL_FEED), *line_parents)
    violations = {
        ORDER_HEADER.name: find_orphans(headers, header_parents),
        ORDER_HEADER_FEED.name: find_orphans(
            deduplicate_changes(header_feed, *header_parents), header_parents
        ),
        ORDER_DETAIL.name: find_orphans(database.read(ORDER_DETAIL), line_parents),
        ORDER_DETAIL_FEED.name: find_orphans(
            line_changes, line_parents | {"sales_order_id": all_order_ids}
        ),
    }
    return union_labelled("table_name", violations)


def _union_with_inserts(
    database: Database, table: TableSpec, columns: tuple[str, ...]
) -> DataFrame:
    inserts = get_distinct_inserts(database.read(_FEED_BY_TABLE[table]), *columns)
    return database.read(table).select(*columns).union(inserts.select(*columns))


def _count_feed_violations(
    database: Database, get_rules: Callable[[TableSpec], dict[str, Column]]
) -> DataFrame:
    counts = {
        feed.name: constraints.count_violations(
            database.read(feed), get_rules(table), "change_id"
        )
        for table, feed in _FEED_BY_TABLE.items()
    }
    return union_labelled("table_name", counts)
