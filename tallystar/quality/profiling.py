"""Column statistics for choosing keys, dimensions and sort orders."""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType, StructField

from tallystar.functions.amounts import coalesce_default
from tallystar.operators.frames import from_records, union_all, union_labelled
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER

# Header columns that are candidate dimension keys or dimension attributes.
DIMENSION_CANDIDATES = (
    "customer_id",
    "account_number",
    "territory_id",
    "sales_person_id",
    "bill_to_address_id",
    "credit_card_id",
)


def profile_order_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return null count, exact cardinality, skew and max string length per order table column."""
    database = Database(spark, source)
    profiles = {
        t.name: profile_columns(database.read(t)) for t in (ORDER_HEADER, ORDER_DETAIL)
    }
    return union_labelled("table_name", profiles)


def measure_column_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Measure approximate functional dependencies between the candidate header columns."""
    headers = Database(spark, source).read(ORDER_HEADER)
    return compute_column_dependencies(headers.select(*DIMENSION_CANDIDATES))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, using a single scan and one large shuffle.

    The input is unpivoted to one row per cell, with a separate value column (slot) for each data
    type, so values are compared exactly without being cast to strings.
    """

    def get_slot_type(field: StructField) -> DataType:
        return (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )

    slot_types = list(dict.fromkeys([StringType(), *map(get_slot_type, df.schema)]))
    slot_names = [f"slot_{index}" for index in range(len(slot_types))]

    def build_cell_struct(position: int, field: StructField) -> Column:
        values = [
            F.col(field.name) if t == get_slot_type(field) else F.lit(None)
            for t in slot_types
        ]
        return F.struct(
            F.lit(position).alias("position"),
            F.col(field.name).isNotNull().alias("filled"),
            *[
                value.cast(t).alias(slot)
                for value, t, slot in zip(values, slot_types, slot_names)
            ],
        )

    frequencies = (
        df.select(
            F.inline(
                F.array(*[build_cell_struct(*entry) for entry in enumerate(df.schema)])
            )
        )
        .groupBy("position", "filled", *slot_names)
        .agg(F.count("*").alias("rows"))
    )
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "position"
    )
    is_not_null = F.col("filled")
    count = F.col("rows")
    return (
        union_all([frequencies, column_positions])
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            coalesce_default(F.sum(count)).alias("row_count"),
            coalesce_default(F.sum(F.when(~is_not_null, count))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            coalesce_default(F.max(F.when(is_not_null, count))).alias("top_count"),
            F.max(F.length(slot_names[0])).alias("max_length"),
        )
    )


def compute_column_dependencies(df: DataFrame) -> DataFrame:
    """Count the values and rows that violate the functional dependency of each ordered column pair.

    Rows with a null determinant are ignored. `exception_rows` is the minimum number of rows to
    remove for the dependency to hold: all except those with the most frequent dependent value for
    each determinant value.
    """
    # Aggregate each column pair once; the reverse pair has the negated id and reuses the counts.
    pair_ids = {
        pair: pair_id for pair_id, pair in enumerate(combinations(df.columns, 2), 1)
    }

    def build_pair_struct(pair_id: Column, left: str, right: str) -> Column:
        return F.struct(
            pair_id.alias("pair"), F.col(left).alias("a"), F.col(right).alias("b")
        )

    forward_pairs = [
        build_pair_struct(F.lit(pair_id), *pair) for pair, pair_id in pair_ids.items()
    ]
    both_directions = [
        build_pair_struct(F.col("pair"), "a", "b"),
        build_pair_struct(-F.col("pair"), "b", "a"),
    ]
    pair_stats = (
        df.groupBy(*[F.col(name).cast("string").alias(name) for name in df.columns])
        .agg(F.count("*").alias("rows"))
        .select("rows", F.inline(F.array(*forward_pairs)))
        .groupBy("pair", "a", "b")
        .agg(F.sum("rows").alias("rows"))
        .select("rows", F.inline(F.array(*both_directions)))
        .filter(F.col("a").isNotNull())
        .groupBy("pair", "a")
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("exceptions"),
        )
        .groupBy("pair")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("value_count"),
            F.count_if(F.col("exceptions") > 0).alias("conflicting_values"),
            F.sum("exceptions").alias("exception_rows"),
        )
    )
    records = [
        {
            "pair": pair_ids.get((a, b)) or -pair_ids[b, a],
            "determinant": a,
            "dependent": b,
        }
        for a, b in permutations(df.columns, 2)
    ]
    pair_names = from_records(
        df.sparkSession, records, "pair int, determinant string, dependent string"
    )
    return pair_names.join(pair_stats, "pair", "left").drop("pair").fillna(0)
