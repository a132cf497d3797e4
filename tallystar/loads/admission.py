"""Validate incoming orders and append each atomically with its lines, keeping the source ids."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.changes import get_distinct_inserts
from tallystar.operators.constraints import violates_any, domain_rules, null_rules
from tallystar.operators.frames import union_all, union_labelled
from tallystar.operators.incremental import AffectedIds
from tallystar.operators.skew import enable_skew_join_split, skew_safe_semi_join
from tallystar.plans.publishing import copy_once
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.specs import Field, TableSpec
from tallystar.sources.tables import (
    ORDER_DETAIL,
    ORDER_DETAIL_FEED,
    ORDER_HEADER,
    ORDER_HEADER_FEED,
    ORDER_ID,
)
from tallystar.sources.warehouse import DEFAULT_PARTITION, Release, Version, Warehouse

ADMISSIONS_TABLE = "order_admissions"

# Rejection reasons in priority order. If several apply, only the first is reported.
REJECTION_REASONS = (
    "no_header",
    "null_value",
    "out_of_domain",
    "duplicate_id",
    "duplicate_guid",
)


def admit_new_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the inserted orders that satisfy all constraints, and return each order's decision.

    Accepted headers and lines are committed together to the target's copies of the order tables.
    All other inserts go to `<table>_quarantine` with the rejection reason. When a later delivery
    adds to or conflicts with an order, all of that order's inserts are revalidated, which may
    reverse the decision. The result is therefore independent of how the inserts are batched.
    """
    database = Database(spark, source)
    with Warehouse(spark, target).release() as release:
        new_headers, new_lines, *_ = run_concurrently(
            spark,
            partial(
                _append_new_inserts,
                release,
                ORDER_HEADER,
                database.read(ORDER_HEADER_FEED),
            ),
            partial(
                _append_new_inserts,
                release,
                ORDER_DETAIL,
                database.read(ORDER_DETAIL_FEED),
            ),
            partial(copy_once, release, ORDER_HEADER, database.read(ORDER_HEADER)),
            partial(copy_once, release, ORDER_DETAIL, database.read(ORDER_DETAIL)),
        )
        if ADMISSIONS_TABLE not in release or not (
            new_headers.isEmpty() and new_lines.isEmpty()
        ):
            new_by_table = {ORDER_HEADER: new_headers, ORDER_DETAIL: new_lines}
            affected_orders = union_all(
                _find_affected_orders(release, *entry) for entry in new_by_table.items()
            )
            _validate_orders(
                release, AffectedIds(affected_orders, ORDER_ID), new_by_table
            )
    return release.read(ADMISSIONS_TABLE)


def _inserts_table_name(table: TableSpec) -> str:
    return f"{table.name}_inserts"


def _append_new_inserts(
    release: Release, table: TableSpec, feed: DataFrame
) -> DataFrame:
    """Append inserts not seen in an earlier delivery to the inserts table, and return them."""
    received = release.read_like(_inserts_table_name(table), feed)
    new_inserts = materialize(
        get_distinct_inserts(feed).join(received, "change_id", "left_anti")
    )
    if _inserts_table_name(table) not in release or not new_inserts.isEmpty():
        release.append(_inserts_table_name(table), new_inserts)
    return new_inserts


def _unique_fields(table: TableSpec) -> dict[str, Field]:
    return {
        "duplicate_id": table.field(table.identity),
        "duplicate_guid": table.field("rowguid"),
    }


def _find_affected_orders(
    version: Version, table: TableSpec, new_inserts: DataFrame
) -> DataFrame:
    received = version.read(_inserts_table_name(table))
    key_columns = [
        field.comparable().alias("value") for field in _unique_fields(table).values()
    ]
    conflicts = [
        skew_safe_semi_join(
            received.select(ORDER_ID, c), new_inserts.select(c), "value"
        )
        for c in key_columns
    ]
    return union_all([new_inserts, *conflicts]).select(ORDER_ID)


def _validate_orders(
    release: Release, orders: AffectedIds, new_by_table: dict[TableSpec, DataFrame]
) -> None:
    def read_inserts(table: TableSpec) -> DataFrame:
        return release.read(_inserts_table_name(table)).join(
            orders.ids, ORDER_ID, "left_semi"
        )

    decisions = materialize(
        _build_decisions(
            *[
                _find_violations(release, table, read_inserts(table))
                for table in new_by_table
            ]
        )
    )
    rejections = decisions.filter(~F.col("accepted")).select(ORDER_ID, "reason")
    outputs = {ADMISSIONS_TABLE: decisions}
    for table, new_inserts in new_by_table.items():
        validated = read_inserts(table).join(rejections, ORDER_ID, "left")
        null_key_rows = new_inserts.filter(F.col(ORDER_ID).isNull()).withColumn(
            "reason", F.lit("null_value")
        )
        outputs[table.name] = table.conform(validated.filter(F.col("reason").isNull()))
        outputs[f"{table.name}_quarantine"] = null_key_rows.unionByName(
            validated.dropna(subset="reason")
        )
    writes = [
        partial(orders.replace_in, release, *output) for output in outputs.items()
    ]
    run_concurrently(release.spark, *writes)


def _violation_code(condition: Column, reason: str) -> Column:
    return F.when(condition, REJECTION_REASONS.index(reason))


def _find_violations(
    version: Version, table: TableSpec, candidates: DataFrame
) -> DataFrame:
    """Return each candidate row's order id and first violation code (`fault`, null if valid)."""
    stored = version.read(table.name, [DEFAULT_PARTITION])
    received = version.read(_inserts_table_name(table))
    unique_fields = _unique_fields(table)
    row_violation = F.coalesce(
        _violation_code(violates_any(null_rules(table)), "null_value"),
        _violation_code(violates_any(domain_rules(table)), "out_of_domain"),
    )
    flagged = candidates.withColumn("fault", row_violation)
    for reason, field in unique_fields.items():
        duplicates = enable_skew_join_split(
            _find_duplicate_values(stored, received, field)
        ).toDF(reason)
        flagged = flagged.join(duplicates, field.comparable() == F.col(reason), "left")
    duplicate_codes = [
        _violation_code(F.col(reason).isNotNull(), reason) for reason in unique_fields
    ]
    return flagged.select(
        ORDER_ID, F.coalesce("fault", *duplicate_codes).alias("fault")
    )


def _find_duplicate_values(
    stored: DataFrame, incoming: DataFrame, field: Field
) -> DataFrame:
    """Return the incoming values of `field` that are repeated or already stored."""
    value = field.comparable().alias("value")
    value_counts = incoming.groupBy(value).count()
    already_stored = stored.select(value).join(value_counts, "value", "left_semi")
    return (
        value_counts.filter(F.col("count") > 1)
        .select("value")
        .union(already_stored)
        .distinct()
    )


def _build_decisions(
    header_violations: DataFrame, line_violations: DataFrame
) -> DataFrame:
    no_header_code = _violation_code(
        F.count_if(F.col("kind") == "header") == 0, "no_header"
    )
    reason = F.get(
        F.lit(list(REJECTION_REASONS)), F.coalesce(no_header_code, F.min("fault"))
    )
    return (
        union_labelled("kind", {"header": header_violations, "line": line_violations})
        .dropna(subset=[ORDER_ID])
        .groupBy(ORDER_ID)
        .agg(
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
            F.count_if(F.col("kind") == "line").alias("line_count"),
        )
    )
