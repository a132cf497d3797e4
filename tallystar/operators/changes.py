"""Operators for change data capture (CDC) feeds with at-least-once, out-of-order delivery.

`change_id` defines the order of changes, and rows with the same id are duplicates. All reductions
use aggregates rather than windows, so hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import truncate_to_month
from tallystar.operators.frames import union_all

_MIN_CHANGE_ID = -(2**63)


def is_insert() -> Column:
    return F.col("change_type") == "I"


def is_delete() -> Column:
    return F.col("change_type") == "D"


def snapshot_to_inserts(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to inserts with the minimum `change_id`, so any real change wins."""
    cdc_columns = {"change_id": F.lit(_MIN_CHANGE_ID), "change_type": F.lit("I")}
    return snapshot.withColumns(cdc_columns)


def get_arrival_months(*feeds: DataFrame) -> list[date]:
    """Return the first day of each month in which changes were received, oldest first."""
    months = union_all(
        feed.select(truncate_to_month("received_at").alias("month")) for feed in feeds
    )
    return sorted(row.month for row in months.distinct().collect())


def filter_by_arrival_month(feed: DataFrame, month: date) -> DataFrame:
    return feed.filter(truncate_to_month("received_at") == month)


def deduplicate_changes(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop duplicate changes. If `columns` are given, select only those and `change_id`."""
    return (feed.select("change_id", *columns) if columns else feed).distinct()


def get_distinct_inserts(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the feed's inserts, deduplicated with `deduplicate_changes`."""
    return deduplicate_changes(feed.filter(is_insert()), *columns)


def get_latest_changes(feed: DataFrame, *key: str) -> DataFrame:
    """Return the change with the highest `change_id` for each non-null key."""
    return _deduplicate_by_key(feed, key, F.max_by)


def get_first_inserts(feed: DataFrame, *key: str) -> DataFrame:
    """Return the earliest insert for each non-null key; later inserts are producer retries."""
    return _deduplicate_by_key(feed.filter(is_insert()), key, F.min_by)


def filter_newer_changes(latest: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Keep the changes in `latest` that are newer than any `applied` change for the same key."""
    applied = applied.select(
        F.col(key).alias("_key"), F.col("change_id").alias("_applied")
    )
    is_stale = (F.col(key) == F.col("_key")) & (F.col("change_id") <= F.col("_applied"))
    return latest.join(applied, is_stale, "left_anti")


def get_before_after_images(
    applied: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the `before` and `after` row images for each key; `before` is null for new keys.

    `applied` holds the changes applied so far. Duplicate and stale changes leave the images equal.
    """
    row_image = F.struct(*changes.columns)
    return (
        applied.withColumn("_known_id", F.col("change_id"))
        .unionByName(changes.dropna(subset=[key]), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.max_by(row_image, "_known_id").alias("before"),
            F.max_by(row_image, "change_id").alias("after"),
        )
    )


def apply_changes(snapshot: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Merge one change per key into `snapshot`: deletes remove the row, other changes upsert it."""
    unchanged = snapshot.join(latest, key, "left_anti").select(*snapshot.columns)
    return unchanged.unionByName(latest.filter(~is_delete()).select(*snapshot.columns))


def _deduplicate_by_key(
    feed: DataFrame, key: tuple[str, ...], agg_fn: Callable[[Column, str], Column]
) -> DataFrame:
    payload = F.struct(*[name for name in feed.columns if name not in key])
    deduped = (
        feed.dropna(subset=list(key))
        .groupBy(*key)
        .agg(agg_fn(payload, "change_id").alias("_row"))
    )
    return deduped.select(*key, "_row.*")
