"""Test that jobs that multiply row counts do not fill the disk with intermediate data."""

import time
from datetime import datetime, timedelta
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tallystar.functions.identifiers import sequential_guid
from tallystar.operators import passes
from tallystar.operators.constraints import ConstraintViolation, enforce
from tallystar.session import sparing_disk
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.warehouse import Warehouse
from tests.rows import header, line, values

ORDER_TABLES = {
    "order_header": [
        header(
            i, datetime(2019, 1, 1) + timedelta(hours=i * 37 % 5000), customer_id=i % 7
        )
        for i in range(200)
    ],
    "order_detail": [line(i, i // 3, product_id=i % 11) for i in range(600)],
    "sales_product": [{"product_id": i} for i in range(11)],
}


@pytest.fixture
def small_passes(spark, monkeypatch) -> None:
    """Lower the per-pass row limit so the enlarged lines of `ORDER_TABLES` take three passes."""
    monkeypatch.setattr(
        passes, "_ROWS_PER_CORE", 9000 / spark.sparkContext.defaultParallelism
    )


def get_parquet_bytes(directory: Path | str) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


def test_sequential_guid_encodes_any_64_bit_id(spark):
    ids = [-(2**63), -1, 0, 0xABC, 2**48, 2**63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for i, guid in values(df.select("id", sequential_guid(1, "id"))):
        assert str(UUID(guid)) == guid and UUID(guid).int % 2**64 == i % 2**64


def test_bulk_release_cleans_up_shuffle_files_after_write(spark, target):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for path in disk_manager.localDirsString()
            for file in Path(path).rglob("*.data")
        }

    files_before = list_shuffle_files()
    with Warehouse(spark, target).release(bulk=True) as release:
        release.replace("numbers", spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_config_is_restored_when_last_sparing_disk_context_exits(spark):
    original_conf = spark.conf.getAll
    first_ctx = sparing_disk(spark)
    second_ctx = sparing_disk(spark)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("keys", [[None, 1, 1, 1, 1, 2, 9, 2**63 - 1], [None], []])
def test_every_row_matches_exactly_one_pass_filter(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    for filters in (
        passes.build_hash_filters("key", 3),
        passes.build_range_filters(df, "key", 4),
    ):
        match_count = F.size(F.filter(F.array(*filters), lambda is_match: is_match))
        assert values(df.select(match_count)) == [1] * len(keys)


def test_enforce_rejects_duplicate_of_sequential_guid(spark, source_of):
    headers_df = Database(spark, source_of(**ORDER_TABLES)).read(tables.ORDER_HEADER)
    headers_df = headers_df.withColumn("rowguid", sequential_guid(1, "sales_order_id"))
    enforce(tables.ORDER_HEADER, headers_df, passes=2)
    duplicate_df = headers_df.filter("sales_order_id = 171")
    with pytest.raises(ConstraintViolation, match="sales_order_id"):
        enforce(tables.ORDER_HEADER, headers_df.union(duplicate_df), passes=2)
    duplicate_df = duplicate_df.withColumns(
        {"sales_order_id": F.lit(999), "rowguid": F.upper("rowguid")}
    )
    with pytest.raises(ConstraintViolation, match="rowguid"):
        enforce(tables.ORDER_HEADER, headers_df.union(duplicate_df))
