import pytest
from pyspark.sql import functions as F

from tallystar.operators.layout import range_partition_by_dense_key
from tests.rows import get_formatted_plan


@pytest.mark.parametrize("ids", [range(-7, 93), range(2**62, 2**62 + 100), range(0)])
def test_dense_keys_are_evenly_range_partitioned_and_sorted_without_sampling(
    spark, ids
):
    df = spark.range(ids.start, ids.stop).repartition(3, "id")
    partitioned_df = range_partition_by_dense_key(df, "id", ids, files=4)
    assignments = partitioned_df.select("id", F.spark_partition_id()).collect()
    assert [tuple(row) for row in assignments] == [
        (i, index // 25) for index, i in enumerate(ids)
    ]
    assert "rangepartitioning" not in get_formatted_plan(partitioned_df)
