"""Pro rata allocation of parent charges to child rows, with shares that sum exactly."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import AMOUNT, MONEY

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# A large parent is split into up to this many buckets to limit skew. Children with adjacent ids
# share a bucket, so a typical parent has only one.
_PIECES, _NEIGHBOUR_BITS = 4096, 8


def allocate(
    children: DataFrame,
    parents: DataFrame,
    parent_id: str,
    child_id: str,
    amount_col: str,
    charges: Mapping[str, str],
) -> DataFrame:
    """Add each child's share of its parent's charges; `charges` maps input to output columns.

    Shares are proportional to the absolute `amount_col`, or equal if all of a parent's amounts are
    0. A share is the difference between the cumulative charge including and excluding the child,
    both truncated to the smallest money unit. The rounding error is therefore under one unit and
    cancels out within a parent. Children without a parent are dropped.
    """
    weighted = children.withColumns(
        {
            "_weight": _to_minor_units(F.abs(amount_col), AMOUNT.scale),
            "_piece": F.pmod(
                F.xxhash64(F.shiftright(child_id, _NEIGHBOUR_BITS)), F.lit(_PIECES)
            ),
        }
    )
    parent_window = Window.partitionBy(parent_id)
    running_window = parent_window.orderBy("_piece")
    buckets = (
        weighted.groupBy(parent_id, "_piece")
        .agg(F.sum("_weight").alias("_weight"), F.count("*").alias("_count"))
        .select(
            parent_id,
            "_piece",
            F.sum("_weight").over(parent_window).alias("_all_weight"),
            F.sum("_count").over(parent_window).alias("_all_count"),
            (F.sum("_weight").over(running_window) - F.col("_weight")).alias(
                "_weight_before"
            ),
            (F.sum("_count").over(running_window) - F.col("_count")).alias(
                "_count_before"
            ),
        )
    )
    by_weight = F.col("_all_weight") > 0
    buckets = buckets.join(parents.select(parent_id, *charges), parent_id).select(
        parent_id,
        "_piece",
        by_weight.alias("_by_weight"),
        F.when(by_weight, F.col("_all_weight"))
        .otherwise(F.col("_all_count"))
        .alias("_total"),
        F.when(by_weight, F.col("_weight_before"))
        .otherwise(F.col("_count_before"))
        .alias("_base"),
        *[_to_minor_units(F.col(name), MONEY.scale).alias(name) for name in charges],
    )
    bucket_window = Window.partitionBy(parent_id, "_piece").orderBy(child_id)
    cumulative = (
        weighted.join(buckets, [parent_id, "_piece"])
        .withColumn(
            "_weight", F.when(F.col("_by_weight"), F.col("_weight")).otherwise(1)
        )
        .withColumn("_through", F.col("_base") + F.sum("_weight").over(bucket_window))
        .withColumn("_before", F.col("_through") - F.col("_weight"))
    )

    def compute_share(charge_col: str) -> Column:
        minor_units = _prorate(charge_col, "_through") - _prorate(charge_col, "_before")
        return (minor_units * Decimal(1).scaleb(-MONEY.scale)).cast(MONEY)

    return cumulative.select(
        *children.columns,
        *[compute_share(c).alias(name) for c, name in charges.items()],
    )


def _prorate(charge: str, weight: str) -> Column:
    """Return `charge * weight / _total`, truncated to an integer.

    The product almost always fits a 64-bit integer. On overflow, fall back to decimal long division
    of the charge, ten digits at a time, since the product may also exceed 38 digits.
    """
    product = (
        f"try_multiply(try_cast({charge} AS BIGINT), try_cast({weight} AS BIGINT))"
    )
    fast_path = f"{product} div try_cast(_total AS BIGINT)"
    base = "10000000000BD"
    high = f"({charge} div {base}) * {weight}"
    low = f"({charge} % {base}) * {weight}"
    fallback = (
        f"({high} div _total) * {base} + ({high} % _total * {base} + {low}) div _total"
    )
    return F.coalesce(F.expr(fast_path), F.expr(fallback))


def _to_minor_units(value: Column, scale: int) -> Column:
    """Convert a decimal to an integer count of minor units, for exact integer division."""
    return (value * 10**scale).cast(_INTEGER_DECIMAL_TYPE)
