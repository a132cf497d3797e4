"""Merge the change feed into the order headers, and report net changes to the order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, coalesce_default
from tallystar.operators.changes import (
    apply_changes,
    deduplicate_changes,
    is_delete,
    get_latest_changes,
    filter_newer_changes,
)
from tallystar.operators.skew import skew_safe_semi_join
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import (
    LINE_ID,
    ORDER_DETAIL,
    ORDER_DETAIL_FEED,
    ORDER_HEADER,
    ORDER_HEADER_FEED,
    ORDER_ID,
    widen_integer_types,
)
from tallystar.sources.warehouse import Warehouse

MERGED_HEADERS = "order_header_merged"
DELETED_HEADERS = "order_header_deleted"
KEYLESS_CHANGES = "order_header_feed_without_key"


def merge_order_headers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored headers, and return them.

    The first merge starts from the source's headers, later ones from the target's. Each order
    keeps its last applied change id, as a tombstone if deleted, so a late-arriving older change
    never overwrites a newer one.
    """
    database = Database(spark, source)
    feed = database.read(ORDER_HEADER_FEED)
    latest = get_latest_changes(feed, ORDER_ID).withColumn(
        "last_change_id", F.col("change_id")
    )
    version_columns = [ORDER_ID, F.col("last_change_id").alias("change_id")]
    with Warehouse(spark, target).release() as release:
        tombstones = release.read_like(DELETED_HEADERS, latest.select(*version_columns))
        if MERGED_HEADERS in release:
            stored = release.read(MERGED_HEADERS)
            latest = filter_newer_changes(
                latest, stored.select(*version_columns).union(tombstones), ORDER_ID
            )
        else:
            stored = widen_integer_types(ORDER_HEADER).conform(
                database.read(ORDER_HEADER)
            )
            stored = stored.withColumn("last_change_id", F.lit(None).cast("long"))
        latest = materialize(latest)
        tombstones = tombstones.join(latest, ORDER_ID, "left_anti").union(
            latest.filter(is_delete()).select(*version_columns)
        )
        null_key_changes = feed.filter(F.col(ORDER_ID).isNull())
        null_key_changes = release.read_like(KEYLESS_CHANGES, null_key_changes).union(
            null_key_changes
        )
        run_concurrently(
            spark,
            partial(
                release.replace, MERGED_HEADERS, apply_changes(stored, latest, ORDER_ID)
            ),
            partial(release.replace, DELETED_HEADERS, tombstones),
            partial(
                release.replace, KEYLESS_CHANGES, deduplicate_changes(null_key_changes)
            ),
        )
    return release.read(MERGED_HEADERS)


def diff_order_details(spark: SparkSession, source: str) -> DataFrame:
    """Return the lines the feed adds, removes or modifies, with changed columns; skip no-ops."""
    database = Database(spark, source)
    compared_columns = [name for name in ORDER_DETAIL.columns if name != LINE_ID]
    row_image = F.struct(*compared_columns, line_total().alias("amount"))
    old, new = F.col("old"), F.col("new")
    feed = database.read(ORDER_DETAIL_FEED)
    # Semi-join first, or the outer join would shuffle all stored lines even if few have changed.
    affected_lines = skew_safe_semi_join(database.read(ORDER_DETAIL), feed, LINE_ID)
    before_after = (
        get_latest_changes(feed, LINE_ID)
        .select(LINE_ID, F.when(~is_delete(), row_image).alias("new"))
        .join(affected_lines.select(LINE_ID, row_image.alias("old")), LINE_ID, "left")
    )
    changed_columns = F.concat_ws(
        ",", *[F.when(~old[c].eqNullSafe(new[c]), c) for c in compared_columns]
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return before_after.filter(~old.eqNullSafe(new)).select(
        LINE_ID,
        change_type.alias("difference"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
        (coalesce_default(new["amount"]) - coalesce_default(old["amount"])).alias(
            "amount_change"
        ),
    )
