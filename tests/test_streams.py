"""Streaming results must not depend on arrival order, batch boundaries, crashes or restarts."""

from pathlib import Path

import pytest

from tallystar.jobs import all_jobs
from tallystar.sources.warehouse import Warehouse
from tallystar.streaming import lines, orders
from tests.rows import (
    SOURCE_TABLES,
    make_change_record,
    header,
    line,
    values,
    write_table,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
FEED_TABLES = ("order_header_feed", "order_detail_feed")


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def append_source_files(source: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to each given table's directory and return the source path."""
    for table_name, table_rows in rows.items():
        table_dir = source / f"{table_name}.parquet"
        file_path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
        write_table(file_path, SOURCE_TABLES[table_name], table_rows)
    return str(source)


def test_overdue_alert_fires_as_time_advances_and_is_retracted_on_update(
    spark, tmp_path, target
):
    def ingest_and_get_alerts(row):
        source = append_source_files(tmp_path, order_header_feed=[row])
        return values(
            orders.stream_late_orders(spark, source, target), "alert", "hours_late"
        )

    order = header(1, due_date="2021-07-02")
    assert ingest_and_get_alerts(make_change_record(1, "I", order, "2021-07-01")) == []
    assert ingest_and_get_alerts(
        make_change_record(2, "U", header(None), "2021-07-02 05:59")
    ) == [("overdue", 5)]
    assert (
        ingest_and_get_alerts(
            make_change_record(3, "U", order, "2021-07-01", ship_date="2021-07-02")
        )
        == []
    )


def test_unmatched_line_is_buffered_until_late_header_arrives(spark, tmp_path, target):
    def ingest_and_join(**feeds):
        facts_df = lines.stream_fact_lines(
            spark, append_source_files(tmp_path, **feeds), target
        )
        unmatched_df = Warehouse(spark, target).read(lines.UNMATCHED_LINES)
        return values(facts_df, "detail_change_id"), values(
            unmatched_df, "detail_change_id"
        )

    early_lines = [
        make_change_record(1, "I", line(1, 1)),
        make_change_record(2, "I", line(2, None)),
    ]
    assert ingest_and_join(order_detail_feed=early_lines, order_header_feed=[]) == (
        [],
        [1, 2],
    )
    late_headers = [make_change_record(1, "I", header(1), received_at="2022-07-01")]
    assert ingest_and_join(
        order_detail_feed=early_lines, order_header_feed=late_headers
    ) == ([1], [2])


def test_deleting_last_line_removes_group_from_report(spark, tmp_path, target):
    append_source_files(tmp_path, sales_product=[{"product_id": 1}])
    append_source_files(tmp_path, product_subcategory=[], product_category=[])
    for change_id, operation, expected in (
        (1, "I", [(None, None, 10, 1)]),
        (2, "D", []),
    ):
        source = append_source_files(
            tmp_path,
            order_detail_feed=[make_change_record(change_id, operation, line(1, 1))],
        )
        assert values(lines.stream_category_sales(spark, source, target)) == expected


def test_reads_feed_from_catalog_table(spark, source_of):
    source = source_of(order_header_feed=[make_change_record(1, "I", header(7))])
    feed_df = spark.read.parquet(f"{source}/order_header_feed.parquet")
    feed_df.write.saveAsTable("default.order_header_feed")
    assert values(
        orders.stream_order_state(spark, "catalog:default"), "sales_order_id"
    ) == [7]


def test_feed_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "order_header_feed.parquet").mkdir()
    assert orders.stream_order_state(spark, str(tmp_path)).isEmpty()


def test_batch_uses_state_store_and_preserves_unaffected_partitions(
    spark, tmp_path, target
):
    def ingest_and_list_folders(change_id, order_id):
        source = append_source_files(
            tmp_path,
            order_header_feed=[make_change_record(change_id, "I", header(order_id))],
        )
        orders.stream_order_state(spark, source, target)
        return set(Warehouse(spark, target).current().folders(orders.ORDER_STATE_TABLE))

    assert ingest_and_list_folders(1, 7) < ingest_and_list_folders(2, 10**6)
    assert list(Path(target, "_checkpoints").rglob("*.changelog"))


def test_missing_checkpoint_raises_error(spark, source_of, target):
    with Warehouse(spark, target).release() as release:
        release.marks["order_state"] = 3
    with pytest.raises(FileNotFoundError, match="replay"):
        orders.stream_order_state(spark, source_of(), target)
