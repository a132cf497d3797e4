"""Incrementally refresh the published star schema from the change feeds.

The fact table is partitioned by order month. Three narrow tables locate the rows a delivery
affects: an order index (date, keys and last change), a line index (order and last change), and the
pending lines that have no header. A delivery reads and rewrites only the affected month and id
range partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, sales_measures, sum_columns
from tallystar.functions.dates import date_key
from tallystar.operators import star
from tallystar.operators.changes import (
    get_arrival_months,
    filter_by_arrival_month,
    snapshot_to_inserts,
    is_delete,
    get_latest_changes,
    filter_newer_changes,
)
from tallystar.operators.constraints import enforce
from tallystar.operators.frames import union_all
from tallystar.operators.incremental import (
    AffectedIds,
    add_to_totals,
    repartition_by_id,
    id_partition,
    materialize_with_partitions,
)
from tallystar.operators.skew import enable_skew_join_split
from tallystar.operators.star import CLUSTERED, COVERING, LAYOUT_TABLES
from tallystar.plans.publishing import write_and_validate
from tallystar.plans.star import (
    DERIVED_FROM_FACT,
    KEY_USAGE,
    check_links,
    drop_derived,
    foreign_key_usage,
    list_dangling_keys,
    store_dimensions,
)
from tallystar.session import run_concurrently
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_SALES,
    LINE_ID,
    ORDER_ID,
)
from tallystar.sources.warehouse import DEFAULT_PARTITION, Release, Version, Warehouse

ORDER_INDEX = f"{DERIVED_FROM_FACT}orders"
LINE_INDEX = f"{DERIVED_FROM_FACT}lines"
PENDING_LINES = f"{DERIVED_FROM_FACT}waiting_lines"
DELIVERY_REPORTS = f"{DERIVED_FROM_FACT}delivery_reports"
_REPORTED_MONTHS = "reported_deliveries"
_CUSTOMER_CHANGES = f"{DERIVED_FROM_FACT}customer_changes"

_FEEDS = (
    tables.ORDER_HEADER_FEED,
    tables.ORDER_DETAIL_FEED,
    tables.SALES_CUSTOMER_FEED,
)
_LINE_COLUMNS = (LINE_ID, ORDER_ID, "product_id", "order_qty", "sales_amount")
_REPORT_SCHEMA = (
    "delivery_month date, order_year int, segment string, category string, "
    "sales_count bigint, total_sales decimal(38,6)"
)


def refresh_fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the fact table from the header and line feeds, rewriting only the changed months.

    The first run builds the fact table from the snapshot. After that the feeds may be cumulative
    or incremental; nothing is rewritten if all their changes are already applied.
    """
    database = Database(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        if ORDER_INDEX not in release:
            _write_snapshot(release, database)
    with warehouse.release() as release:
        apply_delivery(release, *map(database.read, _FEEDS[:2]))
    return release.read(FACT_SALES.name)


def load_star_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the header, line and customer feeds to the star schema, one arrival month at a time.

    The first run publishes the star schema from the snapshot, with a covering copy of the fact
    table. Returns sales by year, segment and category as of each delivery. These reports are
    persisted, so a rerun returns the same result.
    """
    database = Database(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        if ORDER_INDEX not in release:
            _write_snapshot(release, database)
        if LAYOUT_TABLES[COVERING] not in release:
            covering = COVERING.arrange(release.read(FACT_SALES.name), LINE_ID)
            release.replace(LAYOUT_TABLES[COVERING], covering, _order_month_key())
        if KEY_USAGE not in release:
            store_dimensions(release, database, database.read(tables.ORDER_HEADER))
            check_links(release)

    feeds = list(map(database.read, _FEEDS))
    for month in get_arrival_months(*feeds):
        with warehouse.release() as release:
            has_changes = apply_delivery(
                release, *[filter_by_arrival_month(feed, month) for feed in feeds]
            )
            reported_months, partition = release.marks.setdefault(
                _REPORTED_MONTHS, []
            ), str(month)
            if has_changes or partition not in reported_months:
                report = _aggregate_yearly_sales(release).select(
                    F.lit(month).alias("delivery_month"), "*"
                )
                release.replace_parts(
                    DELIVERY_REPORTS, [partition], report, F.col("delivery_month")
                )
                reported_months[:] = sorted({*reported_months, partition})
    return release.read_like(
        DELIVERY_REPORTS, spark.createDataFrame([], _REPORT_SCHEMA)
    )


def load_star_delivery(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply one delivery of the three feeds to the star schema in `target`; return yearly sales.

    The star schema must have been initialized by `load_star_deliveries`.
    """
    with Warehouse(spark, target).release() as release:
        apply_delivery(release, *map(Database(spark, source).read, _FEEDS))
    return _aggregate_yearly_sales(release)


def apply_delivery(
    release: Release,
    headers: DataFrame,
    lines: DataFrame,
    customers: DataFrame | None = None,
) -> bool:
    """Apply changes to the fact and any other existing star tables; return True if any were new."""
    if ORDER_INDEX not in release:
        raise LookupError(
            f"{release.warehouse.root} has no fact that is kept up to date"
        )
    new_headers, new_lines, has_customer_changes = run_concurrently(
        release.spark,
        partial(
            _filter_unapplied_changes,
            release,
            ORDER_INDEX,
            _project_order_changes(headers),
            ORDER_ID,
        ),
        partial(
            _filter_unapplied_changes,
            release,
            LINE_INDEX,
            _project_line_changes(lines),
            LINE_ID,
        ),
        lambda: customers is not None and _update_customers(release, customers),
    )
    if new_headers.isEmpty() and new_lines.isEmpty():
        return has_customer_changes
    run_concurrently(
        release.spark,
        partial(_update_orders, release, new_headers, new_lines),
        partial(_extend_calendar, release, new_headers),
    )
    if KEY_USAGE in release:
        validate_fact = partial(enforce, FACT_SALES, release.read(FACT_SALES.name))
        run_concurrently(
            release.spark, validate_fact, partial(list_dangling_keys, release)
        )
    return True


def _order_month_key() -> Column:
    return F.expr("order_date_key div 100")


def _project_order_changes(changes: DataFrame) -> DataFrame:
    return changes.select(
        ORDER_ID,
        "change_id",
        is_delete().alias("is_deleted"),
        "order_date",
        date_key("order_date").alias("order_date_key"),
        "customer_id",
        "territory_id",
    )


def _project_line_changes(changes: DataFrame) -> DataFrame:
    measures = {
        "sales_amount": line_total(),
        "order_qty": F.col("order_qty").cast("int"),
    }
    return changes.withColumns(measures).select(
        *_LINE_COLUMNS, "change_id", is_delete().alias("is_deleted")
    )


def _write_snapshot(release: Release, database: Database) -> None:
    orders = _project_order_changes(
        snapshot_to_inserts(database.read(tables.ORDER_HEADER))
    )
    lines = _project_line_changes(
        snapshot_to_inserts(database.read(tables.ORDER_DETAIL))
    )
    fact, pending_lines = _join_headers(lines.select(*_LINE_COLUMNS), orders)

    def write_partitioned_by_id(table: str, df: DataFrame, key: str) -> None:
        release.replace(table, repartition_by_id(df, key), id_partition(key))

    had_key_usage = KEY_USAGE in release
    drop_derived(release)
    release.marks.pop(_REPORTED_MONTHS, None)
    run_concurrently(
        release.spark,
        partial(
            release.replace,
            FACT_SALES.name,
            CLUSTERED.arrange(fact, LINE_ID),
            _order_month_key(),
        ),
        partial(write_partitioned_by_id, ORDER_INDEX, orders, ORDER_ID),
        partial(
            write_partitioned_by_id,
            LINE_INDEX,
            lines.select(LINE_ID, ORDER_ID, "change_id"),
            LINE_ID,
        ),
        partial(write_partitioned_by_id, PENDING_LINES, pending_lines, ORDER_ID),
    )
    if had_key_usage:
        check_links(release)


def _join_headers(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join lines to non-deleted headers, and return the fact rows and the unmatched lines."""
    joined = materialize(
        lines.join(
            enable_skew_join_split(orders.filter("NOT is_deleted")), ORDER_ID, "left"
        )
    )
    has_header = F.col("is_deleted").isNotNull()
    fact = joined.filter(has_header).select(*FACT_SALES.columns)
    return fact, joined.filter(~has_header).select(*_LINE_COLUMNS)


def _filter_unapplied_changes(
    version: Version, index: str, changes: DataFrame, key: str
) -> DataFrame:
    applied = AffectedIds(changes, key).rows_in(version, index, changes)
    return materialize(
        filter_newer_changes(get_latest_changes(changes, key), applied, key)
    )


def _update_orders(
    release: Release, new_headers: DataFrame, new_lines: DataFrame
) -> None:
    """Recompute the affected orders and write the differences."""
    affected_lines = AffectedIds(new_lines, LINE_ID)
    order_id_sources = (
        new_headers,
        new_lines,
        affected_lines.rows_in(release, LINE_INDEX),
    )
    affected_orders = AffectedIds(union_all(order_id_sources), ORDER_ID)
    old_headers, months = materialize_with_partitions(
        affected_orders.rows_in(release, ORDER_INDEX), _order_month_key()
    )
    old_partition_rows = release.read(FACT_SALES.name, [DEFAULT_PARTITION, *months])
    old_fact = materialize(
        old_partition_rows.join(affected_orders.ids, ORDER_ID, "left_semi")
    )

    headers = get_latest_changes(old_headers.unionByName(new_headers), ORDER_ID)
    old_lines = union_all([old_fact, affected_orders.rows_in(release, PENDING_LINES)])
    unchanged_lines = old_lines.join(new_lines, LINE_ID, "left_anti")
    upserted_lines = new_lines.filter("NOT is_deleted").dropna(subset=[ORDER_ID])
    fact, pending_lines = _join_headers(
        union_all([unchanged_lines, upserted_lines]).select(*_LINE_COLUMNS), headers
    )
    differences = (
        union_all(
            [old_fact.withColumn("sign", F.lit(-1)), fact.withColumn("sign", F.lit(1))]
        )
        .groupBy(*FACT_SALES.columns)
        .agg(*sum_columns("sign"))
        .filter(F.col("sign") != 0)
    )
    run_concurrently(
        release.spark,
        partial(_rewrite_months, release, differences),
        partial(affected_orders.replace_in, release, ORDER_INDEX, headers),
        partial(affected_orders.replace_in, release, PENDING_LINES, pending_lines),
        partial(
            affected_lines.replace_in,
            release,
            LINE_INDEX,
            new_lines[LINE_ID, ORDER_ID, "change_id"],
        ),
    )


def _rewrite_months(release: Release, differences: DataFrame) -> None:
    """Rewrite the month partitions affected by `differences`.

    `differences` holds the fact rows to delete (negative `sign`) or insert (positive `sign`). A
    fact table or layout copy that tuning left unpartitioned is also repartitioned by month.
    """
    differences, months = materialize_with_partitions(differences, _order_month_key())
    if not months:
        return
    partitions = [DEFAULT_PARTITION, *months]
    unchanged = release.read(FACT_SALES.name, partitions).join(
        differences, LINE_ID, "left_anti"
    )
    merged = unchanged.unionByName(differences.filter(F.col("sign") > 0).drop("sign"))
    release.replace_parts(
        FACT_SALES.name,
        partitions,
        CLUSTERED.arrange(merged, LINE_ID),
        _order_month_key(),
    )

    updates = (
        [partial(_update_key_usage, release, differences)]
        if KEY_USAGE in release
        else []
    )
    for layout, table in LAYOUT_TABLES.items():
        if table in release:
            stale_months = (
                None if release.folders(table, [DEFAULT_PARTITION]) else months
            )
            layout_copy = layout.arrange(
                release.read(FACT_SALES.name, stale_months), LINE_ID
            )
            updates.append(
                partial(
                    release.replace_parts,
                    table,
                    partitions,
                    layout_copy,
                    _order_month_key(),
                )
            )
    run_concurrently(release.spark, *updates)


def _update_key_usage(release: Release, differences: DataFrame) -> None:
    deltas = union_all(
        foreign_key_usage(differences.filter(F.col("sign") == sign)).withColumn(
            "row_count", F.col("row_count") * sign
        )
        for sign in (-1, 1)
    )
    add_to_totals(release, KEY_USAGE, deltas, ["column_name", "key_value"], "row_count")


def _extend_calendar(release: Release, new_headers: DataFrame) -> None:
    if DIM_DATE.name in release:
        existing_dates = release.read(DIM_DATE.name).select(
            F.col("full_date").cast("timestamp_ntz")
        )
        dates = (
            new_headers.filter("NOT is_deleted")
            .select("order_date")
            .union(existing_dates)
        )
        release.replace(DIM_DATE.name, star.build_date_dimension(dates))


def _update_customers(release: Release, changes: DataFrame) -> bool:
    """Upsert changes into the customer dimension, and return True if any were new.

    A deleted customer keeps its row, because existing facts still reference it.
    """
    key = DIM_CUSTOMER.identity
    changes = changes.select("change_id", *DIM_CUSTOMER.columns)
    changed = _filter_unapplied_changes(release, _CUSTOMER_CHANGES, changes, key)
    affected_customers = AffectedIds(changed, key)
    if affected_customers.parts:
        unchanged = release.read(DIM_CUSTOMER.name).join(changed, key, "left_anti")
        write_and_validate(release, DIM_CUSTOMER, union_all([unchanged, changed]))
        affected_customers.replace_in(
            release, _CUSTOMER_CHANGES, changed.select(key, "change_id")
        )
    return bool(affected_customers.parts)


def _aggregate_yearly_sales(version: Version) -> DataFrame:
    year = F.expr("order_date_key div 10000").cast("int").alias("order_year")
    per_customer = (
        version.read(FACT_SALES.name)
        .join(version.read(tables.DIM_PRODUCT.name), "product_id", "left")
        .groupBy(year, "category", "customer_id")
        .agg(*sales_measures())
    )
    return (
        per_customer.join(version.read(DIM_CUSTOMER.name), "customer_id", "left")
        .groupBy("order_year", "segment", "category")
        .agg(*sum_columns("sales_count", "total_sales"))
    )
