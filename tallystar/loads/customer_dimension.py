"""Customer dimension loads: late-arriving members, SCD Type 1 upserts and SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.changes import (
    get_distinct_inserts,
    is_delete,
    get_latest_changes,
)
from tallystar.operators.frames import union_all
from tallystar.operators.windows import (
    last_non_null,
    get_next_id,
    next_value,
    with_row_numbers,
    with_window_measures,
    running_sum,
)
from tallystar.plans.publishing import publish_table, write_and_validate
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import (
    CURRENT_CUSTOMERS,
    ORDER_HEADER,
    ORDER_HEADER_FEED,
    SALES_CUSTOMER,
    SALES_CUSTOMER_FEED,
)
from tallystar.sources.warehouse import Warehouse

CUSTOMERS_WITH_PLACEHOLDERS = "customer_with_placeholders"
CUSTOMER_HISTORY = "customer_history"


def infer_missing_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the customers plus an inferred member for each customer id found only in orders."""
    database = Database(spark, source)
    orders = union_all(
        database.read(table).select("customer_id", "order_date")
        for table in (ORDER_HEADER, ORDER_HEADER_FEED)
    )
    first_orders = (
        orders.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    known_customers = database.read(SALES_CUSTOMER).withColumn("reported", F.lit(True))
    dimension = known_customers.join(first_orders, "customer_id", "full").select(
        "customer_id",
        "customer_name",
        "segment",
        F.col("reported").isNull().alias("is_inferred"),
        "first_order_date",
    )
    return publish_table(CUSTOMERS_WITH_PLACEHOLDERS, dimension, target)


def upsert_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the customer dimension (SCD Type 1), keeping surrogate keys stable.

    The first run assigns surrogate keys to the snapshot's customers. Deletes are soft deletes,
    because existing facts still reference those customers.
    """
    database = Database(spark, source)
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        if CURRENT_CUSTOMERS.name not in release:
            keyed = with_row_numbers(
                database.read(SALES_CUSTOMER), ["customer_id"], "customer_key"
            )
            cdc_defaults = {"is_deleted": F.lit(False), "last_change_id": F.lit(None)}
            initial = CURRENT_CUSTOMERS.conform(keyed.withColumns(cdc_defaults))
            release.replace(CURRENT_CUSTOMERS.name, initial)
        updated = _upsert(
            release.read(CURRENT_CUSTOMERS.name), database.read(SALES_CUSTOMER_FEED)
        )
        write_and_validate(release, CURRENT_CUSTOMERS, updated)
    warehouse.discard_superseded()
    return release.read(CURRENT_CUSTOMERS.name).drop("last_change_id")


def build_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's segment and home territory."""
    state = F.struct(
        (F.col("origin") != "deleted").alias("present"), "segment", "territory_id"
    )
    states = _customer_states(Database(spark, source)).select(
        "customer_id", F.col("time").alias("valid_from"), state.alias("state")
    )
    with_previous = with_window_measures(
        states,
        ["customer_id"],
        ["valid_from"],
        previous=last_non_null(F.col("state"), before=True),
    )
    periods = with_window_measures(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
            "previous"
        ),
        ["customer_id"],
        ["valid_from"],
        version_number=running_sum(F.col("state.present").cast("int")),
        valid_to=next_value(F.col("valid_from")),
    )
    history = periods.filter("state.present").select(
        "customer_id",
        F.col("version_number").cast("int"),
        "state.segment",
        "state.territory_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return publish_table(CUSTOMER_HISTORY, history, target)


def orders_with_customer_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each inserted order to its customer's segment and home territory as of the order date.

    The as-of join unions orders and customer changes into one timeline per customer and
    forward-fills the latest state. This avoids joining each order to all of its customer's changes.
    """
    database = Database(spark, source)
    states = _customer_states(database).select(
        "customer_id",
        "time",
        F.struct("origin", "segment", "territory_id").alias("state"),
    )
    order_time = F.col("order_date").alias("time")
    orders = get_distinct_inserts(
        database.read(ORDER_HEADER_FEED), "sales_order_id", "customer_id", order_time
    )
    # State rows have a null change_id, so they sort before orders with the same timestamp.
    timeline = with_window_measures(
        union_all([orders, states]),
        ["customer_id"],
        ["time", "change_id"],
        known=last_non_null(F.col("state")),
    )
    matched_state = F.when(F.col("time").isNotNull(), F.col("known"))
    return timeline.filter(F.col("change_id").isNotNull()).select(
        "change_id",
        "sales_order_id",
        "customer_id",
        F.col("time").alias("order_date"),
        F.coalesce(matched_state["origin"], F.lit("none")).alias("matched_from"),
        matched_state["segment"].alias("segment"),
        matched_state["territory_id"].alias("home_territory_id"),
    )


def _customer_states(database: Database) -> DataFrame:
    """Return one state per customer and effective `time`; snapshot rows have a null `time`."""
    tracked_columns = ("segment", "territory_id")
    feed = database.read(SALES_CUSTOMER_FEED)
    feed_states = get_latest_changes(feed, "customer_id", "changed_at").select(
        "customer_id",
        F.col("changed_at").alias("time"),
        F.when(is_delete(), "deleted").otherwise("feed").alias("origin"),
        *[F.when(~is_delete(), F.col(name)).alias(name) for name in tracked_columns],
    )
    snapshot_states = database.read(SALES_CUSTOMER).select(
        "customer_id", F.lit("snapshot").alias("origin"), *tracked_columns
    )
    return union_all([feed_states, snapshot_states])


def _upsert(stored: DataFrame, feed: DataFrame) -> DataFrame:
    row_image = F.struct(*stored.drop("customer_id", "customer_key").columns)
    changes = materialize(
        feed.dropna(subset=["customer_id"])
        .withColumns({"is_deleted": is_delete(), "last_change_id": F.col("change_id")})
        .groupBy("customer_id")
        .agg(
            F.max_by(row_image, "change_id").alias("latest"),
            F.min("change_id").alias("first_change_id"),
        )
    )
    applied_id = F.col("last_change_id")
    incoming_id = F.col("latest.last_change_id")
    is_newer = incoming_id.isNotNull() & (
        applied_id.isNull() | (incoming_id > applied_id)
    )
    updated = stored.join(changes, "customer_id", "left").withColumn(
        "latest", F.when(is_newer, F.col("latest")).otherwise(row_image)
    )
    inserted = with_row_numbers(
        changes.join(stored, "customer_id", "left_anti"),
        ["first_change_id"],
        "customer_key",
        get_next_id(stored, "customer_key"),
    )
    return union_all([updated, inserted]).select(
        "customer_id", "customer_key", "latest.*"
    )
