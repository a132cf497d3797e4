"""Market basket analysis. A basket is the set of distinct products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.id_words import count_ids
from tallystar.operators.itemsets import Baskets
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL


def product_pairs(spark: SparkSession, source: str, min_orders: int = 5) -> DataFrame:
    """List the product pairs that co-occur in at least `min_orders` baskets, with their lift."""
    basket_items, basket_count = _load_basket_items_and_count(Database(spark, source))
    baskets = Baskets(basket_items, min_orders)
    observed = F.col("pair_orders").cast("double") * basket_count
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    item_counts = baskets.items.select("item", "baskets")
    return (
        baskets.frequent_pairs()
        .select(
            F.least("item_1", "item_2").alias("product_a"),
            F.greatest("item_1", "item_2").alias("product_b"),
            F.col("baskets").alias("pair_orders"),
        )
        .join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("lift", observed / expected)
    )


def frequent_product_sets(
    spark: SparkSession,
    source: str,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """List the frequent product itemsets whose support meets both `min_orders` and `min_share`."""
    basket_items, basket_count = _load_basket_items_and_count(Database(spark, source))
    baskets = Baskets(
        basket_items, max(min_orders, math.ceil(min_share * basket_count))
    )
    return baskets.frequent_sets().select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def _load_basket_items_and_count(database: Database) -> tuple[DataFrame, int]:
    lines = database.read(ORDER_DETAIL).select("sales_order_id", "product_id")
    return (
        lines.toDF("basket", "item"),
        count_ids(lines, "sales_order_id").first().id_count,
    )
