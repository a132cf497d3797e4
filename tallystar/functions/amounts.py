"""Exact decimal arithmetic for money. Amounts are never computed in floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
MONEY_SUM = DecimalType(38, 4)
AMOUNT = DecimalType(38, 6)


def coalesce_default(col: Column | str, default: object = 0) -> Column:
    """Replace nulls in `col` with `default`."""
    return F.coalesce(col, F.lit(default))


def total_due() -> Column:
    """Return an order's subtotal plus tax and freight, or 0 if any of them is null."""
    return coalesce_default(
        F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    ).cast(MONEY)


def line_total() -> Column:
    """Return the discounted unit price, rounded half-up to six decimals, times the quantity.

    The result is 0 if the price, the discount or the quantity is null.
    """
    net_price = (F.col("unit_price") * (1 - F.col("unit_price_discount"))).cast(AMOUNT)
    return coalesce_default(net_price * F.col("order_qty")).cast(AMOUNT)


def sum_money(col: Column | str) -> Column:
    """Sum a money column exactly, widening its precision to avoid overflow."""
    return F.sum((F.col(col) if isinstance(col, str) else col).cast(MONEY_SUM))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is null or 0.

    Both operands are cast to double because high-precision decimal division keeps only six
    decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sales_measures() -> list[Column]:
    """Return the aggregates shared by all sales reports: total amount and line item count."""
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.count("*").alias("sales_count"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]
