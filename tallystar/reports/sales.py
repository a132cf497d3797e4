"""Sales reports by product, region, special offer and salesperson."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import (
    AMOUNT,
    line_total,
    ratio,
    sales_measures,
    sum_money,
    sum_columns,
)
from tallystar.functions.dates import within_date_keys
from tallystar.operators import star
from tallystar.operators.star import FROM_DATE_KEY, TO_DATE_KEY
from tallystar.operators.windows import with_window_measures, rank_by
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER


def sales_by_category(
    spark: SparkSession,
    source: str,
    from_date_key: int = FROM_DATE_KEY,
    to_date_key: int = TO_DATE_KEY,
) -> DataFrame:
    """Aggregate sales and line counts by category and subcategory, sorted by sales descending."""
    database = Database(spark, source)
    fact_df = _read_sales_between(database, from_date_key, to_date_key)
    return star.build_category_report(fact_df, star.build_product_dimension(database))


def sales_by_region_category(
    spark: SparkSession,
    source: str,
    from_date_key: int = FROM_DATE_KEY,
    to_date_key: int = TO_DATE_KEY,
) -> DataFrame:
    """Aggregate sales and line counts by region and category, sorted by sales descending."""
    database = Database(spark, source)
    return star.roll_up(
        _read_sales_between(database, from_date_key, to_date_key),
        ["region", "category"],
        product_id=star.build_product_dimension(database),
        territory_id=star.build_territory_dimension(database),
    )


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of sales and exact order and customer counts over year, region and category.

    `grouping_level` is a bitmask of the rolled-up dimensions: year = 4, region = 2, category = 1.

    A plain cube with two distinct counts would expand every line into 24 rows. An order has a
    single year, region and customer, so it can only span multiple categories. Lines are therefore
    pre-aggregated per order, with and without category, and only those rows are aggregated per
    customer and cubed over year and region.
    """
    database = Database(spark, source)
    measures = ("total_sales", "sales_count", "order_count")
    lines_df = database.read(ORDER_DETAIL).withColumn("sales_amount", line_total())
    order_category_keys = ("sales_order_id", "category")
    order_totals_df = (
        star.join_product_dimension(lines_df, database)
        .groupingSets([order_category_keys, ("sales_order_id",)], *order_category_keys)
        .agg(F.grouping("category").alias("any_category"), *sales_measures())
    )
    territories_df = star.build_territory_dimension(database)
    headers_df = database.read(ORDER_HEADER).join(
        territories_df, "territory_id", "left"
    )
    base_keys = ("customer_id", "any_category", "category")
    grouping_sets = [("order_year", "region"), ("order_year",), ("region",), ()]
    grouping_level = (
        F.grouping("order_year") * 4 + F.grouping("region") * 2 + F.col("any_category")
    )
    customer_totals_df = (
        order_totals_df.join(headers_df, "sales_order_id")
        .withColumns({"order_year": F.year("order_date"), "order_count": F.lit(1)})
        .groupingSets(
            [(*base_keys, *keys) for keys in grouping_sets],
            *base_keys,
            "order_year",
            "region"
        )
        .agg(grouping_level.alias("grouping_level"), *sum_columns(*measures))
    )
    return customer_totals_df.groupBy(
        "grouping_level", "order_year", "region", "category"
    ).agg(*sum_columns(*measures), F.count("*").alias("customer_count"))


def top_orders(spark: SparkSession, source: str, size: int = 100) -> DataFrame:
    """Return the top `size` orders, ranked by total due."""
    output_cols = (
        "sales_order_id",
        "sales_order_number",
        "customer_id",
        "order_date",
        "total_due",
    )
    headers_df = ORDER_HEADER.with_computed(Database(spark, source).read(ORDER_HEADER))
    top_df = (
        headers_df.select(*output_cols)
        .orderBy(F.desc("total_due"), "sales_order_id")
        .limit(size)
    )
    sort_struct = F.struct(-F.col("total_due"), F.struct(*output_cols).alias("row"))
    sorted_orders = F.sort_array(F.collect_list(sort_struct))
    return (
        top_df.agg(sorted_orders["row"].alias("rows"))
        .select(F.posexplode("rows").alias("place", "row"))
        .select((F.col("place") + 1).alias("order_rank"), "row.*")
    )


def top_products_per_category(
    spark: SparkSession, source: str, size: int = 10
) -> DataFrame:
    """Return the top `size` products per year and category, with their share of category sales."""
    database = Database(spark, source)
    # After aggregation a window partition has one row per product, so the product count bounds it.
    category_window = Window.partitionBy("order_year", "category")
    category_sales = F.sum("total_sales").over(category_window)
    rank_window = category_window.orderBy(F.desc("total_sales"), "product_id")
    return (
        star.sales(database)
        .groupBy(F.year("order_date").alias("order_year"), "product_id")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .join(star.build_product_dimension(database), "product_id")
        .select(
            "order_year",
            "category",
            F.row_number().over(rank_window).alias("sales_rank"),
            "product_id",
            "product_name",
            "total_sales",
            ratio(F.col("total_sales"), category_sales).alias("category_share"),
        )
        .filter(F.col("sales_rank") <= size)
    )


def discount_by_offer(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate gross sales, discount and net sales by year and special offer."""
    gross_sales = F.sum((F.col("unit_price") * F.col("order_qty")).cast(AMOUNT))
    net_sales = F.sum("sales_amount")
    return (
        star.sales(Database(spark, source))
        .groupBy(F.year("order_date").alias("order_year"), "special_offer_id")
        .agg(
            F.count("*").alias("sales_count"),
            F.count_distinct("sales_order_id").alias("order_count"),
            gross_sales.alias("gross_sales"),
            (gross_sales - net_sales).alias("discount_amount"),
            net_sales.alias("total_sales"),
            ratio(gross_sales - net_sales, gross_sales).alias("discount_rate"),
        )
    )


def sales_person_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank salespeople by yearly sales and include their prior-year rank."""
    yearly_df = (
        Database(spark, source)
        .read(ORDER_HEADER)
        .dropna(subset=["sales_person_id"])
        .groupBy(F.year("order_date").alias("order_year"), "sales_person_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_money("sub_total").alias("total_sub_total"),
        )
    )
    sales_desc = F.desc("total_sub_total")
    ranked_df = with_window_measures(
        yearly_df, ["order_year"], [sales_desc], sales_rank=rank_by(sales_desc)
    )
    prior_year_window = (
        Window.partitionBy("sales_person_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    return ranked_df.withColumn(
        "sales_rank", F.col("sales_rank").cast("int")
    ).withColumn("prior_year_rank", F.max("sales_rank").over(prior_year_window))


def _read_sales_between(
    database: Database, from_date_key: int, to_date_key: int
) -> DataFrame:
    return star.sales(database).filter(
        within_date_keys("order_date", from_date_key, to_date_key)
    )
