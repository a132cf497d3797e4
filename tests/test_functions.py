from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tallystar.functions import amounts, dates, identifiers
from tests.rows import make_guid


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def to_decimals(*texts):
    return [None if text is None else Decimal(text) for text in texts]


def test_line_total_rounds_before_multiplying_by_quantity_and_is_zero_on_null(spark):
    prices = to_decimals("100", "1.2345", "0.0001", "-0.0001", "50", None)
    discounts = to_decimals("0.1", "0.0125", "0.995", "0.995", "1", "0")
    rows = list(zip(prices, discounts, [2, 1000, 1, 1, 3, 1]))
    schema = "unit_price decimal(19,4), unit_price_discount decimal(19,4), order_qty smallint"
    expected = to_decimals("180", "1219.069", "0.000001", "-0.000001", "0", "0")
    assert evaluate(spark, schema, rows, amounts.line_total()) == expected


def test_total_due_is_zero_if_any_input_is_null(spark):
    rows = [to_decimals("100", "8", "2.5"), to_decimals("100", None, "2.5")]
    schema = "sub_total decimal(19,4), tax_amt decimal(19,4), freight decimal(19,4)"
    assert evaluate(spark, schema, rows, amounts.total_due()) == to_decimals(
        "110.5", "0"
    )


def test_order_number_returns_error_marker_for_null_id(spark):
    actual = evaluate(
        spark, "sales_order_id long", [(42,), (None,)], identifiers.order_number()
    )
    assert actual == ["SO42", "*** ERROR ***"]


def test_add_days_preserves_time_across_leap_day_and_dst_transition(spark):
    timestamps = [datetime(2020, 2, 28, 13, 14, 15), datetime(2020, 3, 7, 2, 30), None]
    actual = evaluate(
        spark,
        "t timestamp_ntz, n int",
        [(ts, 1) for ts in timestamps],
        dates.add_days("t", "n"),
    )
    assert actual == [
        datetime(2020, 2, 29, 13, 14, 15),
        datetime(2020, 3, 8, 2, 30),
        None,
    ]


def test_last_date_on_or_before_matches_integer_key_comparison(spark):
    calendar = [date(2018, 12, 1) + timedelta(days) for days in range(800)]
    date_by_key = {int(day.strftime("%Y%m%d")): day for day in calendar}
    keys = [*range(20190000, 20191500, 7), *range(20199990, 20200410), 20209999]
    actual = evaluate(
        spark,
        "k int",
        [(key,) for key in keys],
        dates.last_date_on_or_before(F.col("k")),
    )
    assert actual == [
        date_by_key[max(k for k in date_by_key if k <= key)] for key in keys
    ]


def test_is_guid_requires_full_string_match(spark):
    # The malformed GUIDs are synthetic test data.
    texts = [
        make_guid(1),
        make_guid(1).upper(),
        make_guid(1) + "\n",
        " " + make_guid(1),
        make_guid(1)[:-1] + "g",
        None,
    ]
    actual = evaluate(
        spark, "t string", [(t,) for t in texts], identifiers.is_guid(F.col("t"))
    )
    assert actual == [True, True, False, False, False, None]


def test_ascii_lower_preserves_non_ascii_characters(spark):
    actual = evaluate(
        spark, "t string", [("AbC",), ("ÉA",)], identifiers.ascii_lower(F.col("t"))
    )
    assert actual == ["abc", "Éa"]


def test_new_guid_is_deterministic_hash_of_seed_and_keys(spark):
    actual = evaluate(
        spark, "id long", [(1,)], identifiers.new_guid(42, F.lit("header"), "id")
    )
    assert actual == ["81e70cf6-420a-355f-8567-d88686f3ee77"]
