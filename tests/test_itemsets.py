import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallystar.operators.itemsets import Baskets, _extend_prefixes
from tests.rows import values


@pytest.mark.parametrize(
    "min_count, items_per_chunk", [(1, 10_000), (6, 16), (70, 10_000)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, min_count, items_per_chunk):
    rng = random.Random(min_count)
    baskets = [
        sorted(rng.sample(range(-3, 5), rng.choice([1, 2, 3, 5]))) for _ in range(300)
    ]
    baskets += [[0, 1, 2]] * 70
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 6)
        for subset in combinations(items, size)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    lines_df = spark.createDataFrame(rows + rows[::3], "basket long, item long")
    itemsets_df = Baskets(lines_df, min_count).frequent_sets(items_per_chunk)
    assert values(itemsets_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_count
    )


def test_large_basket_is_counted_without_self_join(spark):
    items_df = spark.range(200_000).toDF("item")
    large_basket_df = items_df.withColumn("basket", F.lit(-1))
    small_baskets_df = items_df.withColumn("basket", F.floor(F.col("item") / 2))
    pairs_df = Baskets(
        small_baskets_df.union(large_basket_df), min_count=2
    ).frequent_pairs()
    assert values(pairs_df.groupBy("baskets").count()) == [(2, 100_000)]


def test_large_baskets_are_not_replicated_per_item(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = random.Random(0).sample(range(2**40), 3000)
    basket_df = spark.createDataFrame([(items, 1)], "rest array<long>, weight long")
    partner_rows = [(item, items[i + 1 : i + 3]) for i, item in enumerate(items)]
    partners_df = spark.createDataFrame(
        partner_rows, "item_1 long, partners array<long>"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    suffixes = values(_extend_prefixes(basket_df, partners_df, ["item_1"], 10_000))
    assert suffixes == sorted((item, suffix, 1) for item, suffix in partner_rows[:-2])
    # Copying the basket's suffix for each item would shuffle 36 MB.
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1_000_000


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
