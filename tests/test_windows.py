import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallystar.operators import windows
from tallystar.operators.skew import enable_skew_join_split
from tests.rows import get_formatted_plan, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with over half its rows in one group and long runs of null values."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([5, 5, 5, None, rng.randrange(40)]),
            i,
            rng.choice([None] * 30 + [-4, 7, 7]),
        )
        for i in rng.sample(range(500), 500)
    ]
    return spark.createDataFrame(rows, "g int, id int, v int")


@pytest.mark.parametrize("group_by", [["g"], []])
def test_window_measures_match_native_window_functions(skewed, group_by):
    actual_df = windows.with_window_measures(
        skewed,
        group_by,
        [F.desc("id")],
        place=windows.running_count(),
        so_far=windows.running_sum("v"),
        overall=windows.group_sum("v"),
        known=windows.last_non_null(F.col("v")),
        known_before=windows.last_non_null(F.col("v"), before=True),
        following=windows.next_value(F.col("id")),
    )
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy(F.desc("id"))
    expected_df = skewed.select(
        "*",
        F.row_number().over(ordered_window),
        F.coalesce(F.sum("v").over(ordered_window), F.lit(0)),
        F.sum("v").over(group_window),
        F.last("v", ignorenulls=True).over(ordered_window),
        F.last("v", ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("id").over(ordered_window),
    )
    assert values(actual_df) == values(expected_df)


def test_ties_have_equal_rank_across_partitions(skewed):
    df = skewed.withColumn("v", F.floor(F.col("id") / 7))
    actual_df = windows.with_window_measures(
        df, ["g"], ["v"], rank=windows.rank_by(F.col("v"))
    )
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("g").orderBy("v"))
    )
    assert values(actual_df) == values(expected_df)


@pytest.mark.parametrize("partitions", ["1", "17"])
def test_row_numbers_are_consecutive_for_any_partition_count(
    skewed, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    numbered_df = windows.with_row_numbers(skewed, ["g", "id"], "n", start=2**40)
    expected = [(*key, n) for n, key in enumerate(values(skewed, "g", "id"), 2**40)]
    assert values(numbered_df, "g", "id", "n") == expected


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(4000).withColumn("g", F.lit(1))
    counted_df = windows.with_window_measures(
        df, ["g"], ["id"], n=windows.running_count()
    )
    partition_sizes_df = counted_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("n") > 0)
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2400


def test_next_id_is_one_when_empty_and_max_plus_one_otherwise(spark):
    assert windows.get_next_id(spark.range(0), "id") == 1
    assert windows.get_next_id(spark.range(-5, -2), "id") == -2


def test_aqe_splits_skewed_join_with_aggregate_only_when_enabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000).withColumn("key", F.least("id", F.lit(100)))
    counts_df = df.groupBy("key").count()

    def uses_skew_join(right_df):
        joined_df = df.join(right_df, "key")
        joined_df.toArrow()
        return "skew=true" in get_formatted_plan(joined_df)

    assert uses_skew_join(enable_skew_join_split(counts_df)) and not uses_skew_join(
        counts_df
    )
