"""Product recommendations using item-based collaborative filtering over the whole catalogue.

Similarity is based on how many customers bought both products, at any time. The model is a table of
all product pairs with a common buyer, and a customer's score for a product is the sum of its
similarities to the customer's past purchases. Popularity breaks ties and pads short lists.
"""

import math
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import truncate_to_day
from tallystar.models import DEFAULT_CUTOFF
from tallystar.operators import star
from tallystar.operators.frames import union_labelled
from tallystar.operators.itemsets import Baskets
from tallystar.operators.skew import salted_join
from tallystar.operators.windows import with_row_numbers
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse

MODEL_PRODUCTS = "recommender_products"
MODEL_WEIGHTS = "recommender_weights"
RECOMMENDER_QUALITY = "recommender_quality"

# Shrinkage term added to buyer counts, so one chance co-purchase cannot yield a high similarity.
_PRIOR_BUYERS = 20
# Similarities are summed as fixed-point integers, so the sums do not depend on row order.
_SCORE_SCALE = 10**9
# These control how much data a task holds in memory; they do not affect the result.
_PURCHASES_PER_CHUNK = 16_384
_PARTNERS_PER_BLOCK = 512
_MAX_PURCHASES_PER_CHUNK = 4_000_000
_TILE_KEYS = ("chunk", "block")


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Rank the top `size` products that each customer had not bought before `cutoff`.

    Also writes the hit count (recommendations that were bought later) for both the model and a
    popularity baseline.
    """
    purchases = materialize(
        star.sales(Database(spark, source))
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_bought"))
    )
    is_train = truncate_to_day("first_bought") < cutoff
    buyer_counts = (
        purchases.filter(is_train)
        .groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
    )
    # From here on, products are identified by `place`, their zero-based popularity rank.
    products = with_row_numbers(
        buyer_counts, [F.desc("buyers"), "product_id"], "place", start=0
    )
    indexed_purchases = materialize(
        salted_join(purchases, products, "product_id", "customer_id")
    )
    train_df = indexed_purchases.filter(is_train)
    num_products = products.count()
    similarities, popular = run_concurrently(
        spark,
        lambda: materialize(_compute_product_similarities(train_df, products)),
        partial(materialize, _get_popular_unpurchased(train_df, num_products, size)),
    )
    top_k = materialize(
        _rank_recommendations(
            _score_candidates(train_df, similarities, num_products, size), popular, size
        )
    )

    hits = union_labelled("offered_by", {"model": top_k, "baseline": popular}).join(
        indexed_purchases.filter(~is_train), ["customer_id", "place"]
    )
    metrics = hits.agg(
        *[
            F.count_if(F.col("offered_by") == x).alias(f"{x}_hits")
            for x in ("model", "baseline")
        ]
    )
    with Warehouse(spark, target).release() as release:
        run_concurrently(
            spark,
            partial(release.replace, MODEL_PRODUCTS, products),
            partial(release.replace, MODEL_WEIGHTS, similarities),
            partial(release.replace, RECOMMENDER_QUALITY, metrics),
        )
    return salted_join(top_k, products, "place", "customer_id").select(
        "customer_id",
        "recommendation_rank",
        "product_id",
        F.col("score").cast("double"),
    )


def _compute_product_similarities(known: DataFrame, products: DataFrame) -> DataFrame:
    """Compute cosine similarity for each product pair with a common buyer, in both directions."""
    basket_items = known.select(
        F.col("customer_id").alias("basket"), F.col("place").alias("item")
    )
    pairs = Baskets(basket_items, min_count=1).frequent_pairs()
    norms = products.select("place", F.sqrt(F.col("buyers") + _PRIOR_BUYERS))
    for side in (1, 2):
        pairs = pairs.join(norms.toDF(f"item_{side}", f"norm_{side}"), f"item_{side}")
    symmetric_pairs = [
        F.struct(F.col(a).alias("place"), F.col(b).alias("partner"))
        for a, b in (("item_1", "item_2"), ("item_2", "item_1"))
    ]
    score = (F.col("baskets") / (F.col("norm_1") * F.col("norm_2"))).cast(
        "decimal(12,9)"
    )
    return pairs.select(F.inline(F.array(*symmetric_pairs)), score.alias("score"))


def _get_popular_unpurchased(
    known: DataFrame, num_products: int, size: int
) -> DataFrame:
    """Return the `size` most popular products that each customer has not bought.

    Histories hold distinct products, so the catalogue size bounds them even for the guest account.
    """
    ranks = F.sequence(
        F.lit(0).cast("long"), F.least(F.size("own") + size, F.lit(num_products)) - 1
    )
    top_unpurchased = F.slice(F.array_except(ranks, "own"), 1, size)
    histories = known.groupBy("customer_id").agg(F.collect_list("place").alias("own"))
    return histories.select("customer_id", F.explode(top_unpurchased).alias("place"))


def _choose_chunk_count(num_purchases: int, num_weights: int, num_cores: int) -> int:
    """Choose the number of customer chunks to score.

    Each chunk may fetch the whole model, so once every core has a chunk, chunks grow towards the
    model's size before more are added.
    """
    parallelism = min(num_cores, math.ceil(num_purchases / _PURCHASES_PER_CHUNK))
    max_chunk_size = min(
        max(num_weights, _PURCHASES_PER_CHUNK), _MAX_PURCHASES_PER_CHUNK
    )
    return max(1, parallelism, math.ceil(num_purchases / max_chunk_size))


def _score_candidates(
    known: DataFrame, similarities: DataFrame, num_products: int, size: int
) -> DataFrame:
    """Return each customer's top `size` unpurchased products per block of candidate products.

    The result always contains the customer's overall top `size`. Each customer chunk fetches its
    products' similarities to a block once and sums them within the task, which avoids replicating
    each purchase per similar product.
    """
    block_size = _PARTNERS_PER_BLOCK

    def score_block(key: tuple, histories: pa.Table, weights: pa.Table) -> pa.Table:
        start = key[1].as_py() * block_size
        purchases = histories["own"].combine_chunks()
        items = np.unique(purchases.flatten())
        neighbours = weights["partners"].combine_chunks()
        rows = np.searchsorted(items, weights["place"].to_numpy())
        columns, values = (field.to_numpy() for field in neighbours.flatten().flatten())
        matrix = np.zeros((len(items), block_size), np.int64)
        matrix[rows[neighbours.value_parent_indices().to_numpy()], columns - start] = (
            values
        )
        candidates, scores = [], []
        for purchased in purchases.to_numpy(zero_copy_only=False):
            totals = matrix[np.searchsorted(items, purchased)].sum(axis=0)
            totals[
                purchased[(start <= purchased) & (purchased < start + block_size)]
                - start
            ] = 0
            top_indices = np.argsort(-totals, kind="stable")[
                : min(size, np.count_nonzero(totals))
            ]
            candidates.append(start + top_indices)
            scores.append(totals[top_indices] / _SCORE_SCALE)
        customer_indices = np.repeat(
            np.arange(len(candidates)), list(map(len, candidates))
        )
        arrays = [
            histories["customer_id"].take(customer_indices),
            *map(np.concatenate, (candidates, scores)),
        ]
        return pa.table(arrays, ["customer_id", "place", "score"])

    num_cores = known.sparkSession.sparkContext.defaultParallelism
    num_chunks = _choose_chunk_count(known.count(), similarities.count(), num_cores)
    num_blocks = max(1, math.ceil(num_products / block_size))
    chunk = F.pmod(F.xxhash64("customer_id"), num_chunks).alias("chunk")
    chunked_purchases = known.select(chunk, F.col("customer_id").cast("long"), "place")
    histories = (
        chunked_purchases.groupBy("chunk", "customer_id")
        .agg(F.collect_list("place").alias("own"))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
        )
    )
    neighbour = F.struct(
        "partner", (F.col("score") * _SCORE_SCALE).cast("long").alias("units")
    )
    weights = (
        similarities.groupBy(
            "place", F.expr(f"partner div {block_size}").alias("block")
        )
        .agg(F.collect_list(neighbour).alias("partners"))
        .join(
            chunked_purchases.select("chunk", "place").distinct().hint("shuffle_hash"),
            "place",
        )
    )
    grouped_histories, grouped_weights = (
        df.toDF(*df.columns)
        .repartition(num_chunks * num_blocks, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        for df in (histories, weights)
    )
    schema = "customer_id long, place long, score double"
    return grouped_histories.cogroup(grouped_weights).applyInArrow(score_block, schema)


def _rank_recommendations(
    scored: DataFrame, popular: DataFrame, size: int
) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (
        scored.union(popular.withColumn("score", F.lit(0)))
        .groupBy("customer_id", "place")
        .agg(F.max("score").alias("score"))
        .withColumn("recommendation_rank", F.row_number().over(rank_window))
        .filter(F.col("recommendation_rank") <= size)
    )
