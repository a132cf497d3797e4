"""Incrementally maintain sales totals per product from the order line change feed.

A state table holds the current measures of each changed line. A batch retracts the old measures
and adds the new ones, so only the lines in that batch are processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, coalesce_default
from tallystar.operators.changes import (
    get_arrival_months,
    filter_by_arrival_month,
    snapshot_to_inserts,
    is_delete,
    filter_newer_changes,
    get_before_after_images,
)
from tallystar.operators.incremental import AffectedIds, add_to_totals
from tallystar.operators.skew import skew_safe_semi_join
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import LINE_ID, ORDER_DETAIL, ORDER_DETAIL_FEED
from tallystar.sources.warehouse import Release, Warehouse

PRODUCT_TOTALS = "product_totals"
MEASURES = ("sales_count", "units", "total_sales")


def maintain_product_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Initialize the product totals from the snapshot, then apply the line feed by arrival month.

    Only changes newer than their line's last applied change are processed. A restart therefore
    resumes where it stopped, and the feed may be cumulative or incremental.
    """
    database = Database(spark, source)
    warehouse = Warehouse(spark, target)
    feed = database.read(ORDER_DETAIL_FEED).dropna(subset=[LINE_ID])
    snapshot = compute_line_measures(snapshot_to_inserts(database.read(ORDER_DETAIL)))
    with warehouse.release() as release:
        if PRODUCT_TOTALS not in release:
            _increment_totals(release, PRODUCT_TOTALS, snapshot)
    applied = AffectedIds(feed, LINE_ID).rows_in(
        release, _line_measures_table_name(PRODUCT_TOTALS), snapshot
    )
    pending = materialize(filter_newer_changes(feed, applied, LINE_ID))

    # Scan the snapshot for the changed lines once, rather than once per batch.
    initial_measures = materialize(skew_safe_semi_join(snapshot, pending, LINE_ID))
    for month in get_arrival_months(pending):
        with warehouse.release() as release:
            batch_measures = compute_line_measures(
                filter_by_arrival_month(pending, month)
            )
            apply_line_changes(
                release, PRODUCT_TOTALS, batch_measures, initial_measures
            )
    return warehouse.read(PRODUCT_TOTALS)


def compute_line_measures(changes: DataFrame) -> DataFrame:
    """Return each line's contribution to its product's totals after a change (zero if deleted)."""
    measure_exprs = (F.lit(1), coalesce_default("order_qty").cast("long"), line_total())
    return changes.select(
        LINE_ID,
        "change_id",
        "product_id",
        *[
            F.when(is_delete(), 0).otherwise(value).alias(name)
            for name, value in zip(MEASURES, measure_exprs)
        ],
    )


def apply_line_changes(
    release: Release,
    totals: str,
    figures: DataFrame,
    initial_measures: DataFrame | None = None,
) -> None:
    """Apply a batch of line measures (`figures`) to the table named by `totals`.

    `initial_measures` holds the lines' measures before any change.
    """
    affected_lines = AffectedIds(figures, LINE_ID)
    previous_measures = affected_lines.rows_in(
        release, _line_measures_table_name(totals), figures
    )
    if initial_measures is not None:
        previous_measures = previous_measures.unionByName(
            skew_safe_semi_join(initial_measures, figures, LINE_ID)
        )
    before_after = materialize(
        get_before_after_images(previous_measures, figures, LINE_ID)
    )
    additions = before_after.select("after.*")
    retractions = before_after.filter(F.col("before").isNotNull()).select(
        "before.product_id",
        *[(-F.col(f"before.{name}")).alias(name) for name in MEASURES],
    )
    run_concurrently(
        release.spark,
        partial(
            affected_lines.replace_in,
            release,
            _line_measures_table_name(totals),
            additions,
        ),
        partial(
            _increment_totals,
            release,
            totals,
            additions.unionByName(retractions, allowMissingColumns=True),
        ),
    )


def _line_measures_table_name(totals: str) -> str:
    return f"{totals}_line_figures"


def _increment_totals(release: Release, totals: str, figures: DataFrame) -> None:
    deltas = figures.select("product_id", *MEASURES)
    add_to_totals(release, totals, deltas, ["product_id"], "sales_count")
