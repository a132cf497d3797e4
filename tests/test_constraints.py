import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tallystar.operators import constraints
from tallystar.operators.constraints import ConstraintViolation, enforce
from tallystar.operators.id_words import count_ids, find_id_runs
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL, ORDER_DETAIL_FEED, ORDER_HEADER
from tests.rows import make_change_record, make_guid, header, line, values


@pytest.mark.parametrize(
    "offender, column",
    [
        (header(1, rowguid=make_guid(9)), "sales_order_id"),
        (header(None), "sales_order_id"),
        (header(3, due_date=None), "due_date"),
        (header(3, freight=None), "freight"),
        (header(3, rowguid=make_guid(1).upper()), "rowguid"),
    ],
)
def test_enforce_reports_violating_column(spark, source_of, offender, column):
    headers_df = Database(spark, source_of(order_header=[header(1), offender])).read(
        ORDER_HEADER
    )
    with pytest.raises(ConstraintViolation, match=f"order_header.{column} "):
        enforce(ORDER_HEADER, headers_df)


def test_hash_collisions_are_not_reported_as_duplicates(spark, source_of, monkeypatch):
    monkeypatch.setattr(constraints.F, "xxhash64", F.length)
    headers_df = Database(spark, source_of(order_header=[header(1), header(2)])).read(
        ORDER_HEADER
    )
    enforce(ORDER_HEADER, headers_df)


def test_count_ids_is_exact_at_bitmap_word_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, -1, 0, 63, 63, 64, 127, 2**63 - 1, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert values(count_ids(df, "id")) == [(11, 9, 2**63 - 1)]


def test_id_runs_cover_exactly_the_input_ids(spark):
    ids = [-(2**63), *range(-70, 131), *range(190, 260, 2), 319, 320, 2**63 - 1]
    runs = values(
        find_id_runs(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    )
    assert [i for first, last in runs for i in range(first, last + 1)] == ids


def test_conform_raises_on_cast_overflow(spark, source_of):
    source = source_of(
        order_detail_feed=[make_change_record(1, "I", line(1, 1, order_qty=32768))]
    )
    with pytest.raises(ArithmeticException):
        ORDER_DETAIL.conform(Database(spark, source).read(ORDER_DETAIL_FEED)).collect()
