from pyspark.sql import functions as F

from tallystar.operators.skew import salted_join


def test_salted_join_distributes_hot_key_and_matches_regular_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id < 3900, 0, nullif(id, 3999)) AS k"
    )
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS k", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "k", "id", "left")
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "k", "left").collect()
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000
