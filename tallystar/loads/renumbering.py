"""Append incoming orders and lines with newly assigned sequential ids.

Source ids may collide with stored ones, so they are replaced. A persisted key map from old to new
ids keeps lines linked to their orders and makes reruns idempotent.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total
from tallystar.functions.identifiers import order_number
from tallystar.operators.changes import get_first_inserts
from tallystar.operators.windows import get_next_id, with_row_numbers
from tallystar.plans.publishing import copy_once
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.specs import TableSpec
from tallystar.sources.tables import (
    LINE_ID,
    NEW_LINE_ID,
    NEW_ORDER_ID,
    ORDER_DETAIL,
    ORDER_DETAIL_FEED,
    ORDER_HEADER,
    ORDER_HEADER_FEED,
    ORDER_ID,
    ORIG_LINE_ID,
    ORIG_ORDER_ID,
    widen_integer_types,
)
from tallystar.sources.warehouse import Release, Warehouse

ORPHAN_LINES = "order_detail_without_new_order"


def append_orders_with_new_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the inserted orders with new ids assigned in date order, and return the key map."""
    with Warehouse(spark, target).release() as release:
        return _append_orders(release, Database(spark, source))


def append_lines_with_new_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the inserted orders and their lines atomically with new ids; return the line key map.

    Orphan lines, whose order was not inserted, are stored separately and retried on the next run.
    """
    database = Database(spark, source)
    lines = get_first_inserts(database.read(ORDER_DETAIL_FEED), LINE_ID)
    join_condition = F.col(ORDER_ID) == F.col(ORIG_ORDER_ID)
    with Warehouse(spark, target).release() as release:
        order_map = _append_orders(release, database).select(
            ORIG_ORDER_ID, NEW_ORDER_ID
        )
        remapped = lines.join(order_map, join_condition).withColumn(
            ORDER_ID, F.col(NEW_ORDER_ID)
        )
        orphan_lines = lines.join(order_map, join_condition, "left_anti")
        total = line_total().alias("line_total")
        map_columns = [ORIG_LINE_ID, ORIG_ORDER_ID, NEW_LINE_ID, NEW_ORDER_ID, total]
        line_map, _ = run_concurrently(
            spark,
            partial(
                _append_with_new_ids,
                release,
                database,
                ORDER_DETAIL,
                remapped,
                [ORIG_LINE_ID],
                map_columns,
            ),
            partial(release.replace, ORPHAN_LINES, orphan_lines),
        )
    return line_map


def _append_orders(release: Release, database: Database) -> DataFrame:
    orders = get_first_inserts(database.read(ORDER_HEADER_FEED), ORDER_ID)
    sales_order_number = order_number(NEW_ORDER_ID).alias("sales_order_number")
    map_columns = [ORIG_ORDER_ID, NEW_ORDER_ID, sales_order_number, "order_date"]
    return _append_with_new_ids(
        release,
        database,
        ORDER_HEADER,
        orders,
        ["order_date", ORIG_ORDER_ID],
        map_columns,
    )


def _append_with_new_ids(
    release: Release,
    database: Database,
    table: TableSpec,
    incoming: DataFrame,
    order_by: list[str],
    map_columns: list[Column | str],
) -> DataFrame:
    """Append the rows that are not yet in the key map, and return the full key map."""
    target_spec = widen_integer_types(table)
    key = table.identity
    key_map_table = f"{table.name}_key_map"
    stored = copy_once(release, target_spec, database.read(table))
    pending = incoming.withColumnRenamed(key, f"orig_{key}")
    if key_map_table in release:
        pending = pending.join(release.read(key_map_table), f"orig_{key}", "left_anti")
        if pending.isEmpty():
            return release.read(key_map_table)
    numbered = with_row_numbers(
        pending, order_by, f"new_{key}", get_next_id(stored, key)
    )
    run_concurrently(
        release.spark,
        partial(
            release.append,
            target_spec.name,
            numbered.withColumnRenamed(f"new_{key}", key),
        ),
        partial(release.append, key_map_table, numbered.select(*map_columns)),
    )
    return release.read(key_map_table)
