"""Group customers by ownership hierarchy or by shared payment cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default, sum_money
from tallystar.operators.components import connected_components
from tallystar.operators.hierarchy import (
    build_forest,
    find_roots,
    compute_subtree_totals,
)
from tallystar.operators.skew import enable_skew_join_split
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import ORDER_HEADER, SALES_CUSTOMER


def flatten_customer_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's root and depth in the ownership hierarchy, or flag a cycle."""
    customers = Database(spark, source).read(SALES_CUSTOMER)
    roots = find_roots(build_forest(customers, "customer_id", "parent_customer_id"))
    has_cycle = F.col("root").isNull()
    return roots.join(
        customers, F.coalesce("root", "node") == F.col("customer_id")
    ).select(
        F.col("node").alias("customer_id"),
        F.col("root").alias("root_customer_id"),
        F.when(~has_cycle, F.col("customer_name")).alias("root_name"),
        F.col("depth").cast("int"),
        has_cycle.alias("has_loop"),
    )


def customer_group_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's own sales and the rollup over itself and all its descendants."""
    database = Database(spark, source)
    customer_totals = (
        database.read(ORDER_HEADER)
        .groupBy(F.col("customer_id").alias("node"))
        .agg(F.count("*").alias("orders"), sum_money("sub_total").alias("sub_total"))
    )
    forest = materialize(
        build_forest(database.read(SALES_CUSTOMER), "customer_id", "parent_customer_id")
        .join(customer_totals, "node", "left")
        .select(
            "node",
            "parent",
            F.lit(1).cast("long").alias("group_size"),
            coalesce_default("orders").alias("group_orders"),
            coalesce_default("sub_total").alias("group_sub_total"),
        )
    )
    own_sales = forest.select("node", F.col("group_sub_total").alias("own_sub_total"))
    group_totals = compute_subtree_totals(
        forest, ["group_size", "group_orders", "group_sub_total"]
    )
    return group_totals.join(own_sales, "node").select(
        F.col("node").alias("customer_id"),
        "group_size",
        "own_sub_total",
        "group_orders",
        "group_sub_total",
    )


def link_customers_by_card(spark: SparkSession, source: str) -> DataFrame:
    """Group customers into connected components linked by shared payment cards.

    Each user of a card is linked only to that card's lowest customer id, so the number of edges
    grows linearly rather than quadratically with the number of customers sharing the card.
    """
    headers = Database(spark, source).read(ORDER_HEADER)
    card_users = headers.select("credit_card_id", "customer_id").dropna().distinct()
    min_user_per_card = card_users.groupBy("credit_card_id").agg(
        F.min("customer_id").alias("first_user")
    )
    edges = card_users.join(
        enable_skew_join_split(min_user_per_card), "credit_card_id"
    ).select("first_user", "customer_id")
    components = materialize(
        connected_components(edges).toDF("customer_id", "component")
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        headers.select("customer_id")
        .distinct()
        .join(
            components.join(enable_skew_join_split(groups), "component"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            coalesce_default("group_size", 1).alias("group_size"),
        )
    )
