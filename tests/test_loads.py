"""Test warehouse state after loads, including reruns, incremental runs and interrupted runs."""

from pathlib import Path

import pytest

from tallystar.loads import (
    admission,
    customer_dimension,
    fact_refresh,
    merging,
    product_totals,
    renumbering,
)
from tallystar.operators.constraints import enforce
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER
from tallystar.sources.warehouse import Warehouse
from tests.rows import make_change_record, make_guid, header, line, values


def test_order_admission_is_atomic_per_order_and_idempotent(spark, source_of, target):
    new_headers = [
        header(2),
        header(3),
        header(4, rowguid=make_guid(1).upper()),
        header(None),
    ]
    new_lines = [line(20, 2), line(30, 3), line(31, 3, order_qty=40_000)]
    new_lines += [line(50, 5), line(60, None)]
    source = source_of(
        order_header=[header(1)],
        order_detail=[line(10, 1)],
        order_header_feed=[
            make_change_record(i, "I", row) for i, row in enumerate(new_headers)
        ]
        * 2,
        order_detail_feed=[
            make_change_record(i, "I", row) for i, row in enumerate(new_lines)
        ],
    )
    for _ in range(2):
        assert values(admission.admit_new_orders(spark, source, target)) == [
            (2, True, None, 1),
            (3, False, "out_of_domain", 2),
            (4, False, "duplicate_guid", 0),
            (5, False, "no_header", 1),
        ]
    snapshot = Warehouse(spark, target).current()
    assert snapshot.number == 1
    for table in (ORDER_HEADER, ORDER_DETAIL):
        enforce(table, snapshot.read(table.name))
        assert values(snapshot.read(table.name), "sales_order_id") == [1, 2]
    assert values(
        snapshot.read("order_detail_quarantine"), "sales_order_detail_id", "reason"
    ) == [
        (30, "out_of_domain"),
        (31, "out_of_domain"),
        (50, "no_header"),
        (60, "null_value"),
    ]
    assert values(snapshot.read("order_header_quarantine"), "sales_order_id") == [
        None,
        3,
        4,
    ]


def test_orders_split_across_batches_match_single_batch_result(
    spark, source_of, target
):
    def admit_batch(headers, lines):
        feeds = {"order_header_feed": headers, "order_detail_feed": lines}
        feeds = {
            name: [make_change_record(i, "I", row) for i, row in rows]
            for name, rows in feeds.items()
        }
        return values(admission.admit_new_orders(spark, source_of(**feeds), target))

    admit_batch(
        enumerate([header(1), header(3), header(4)]),
        enumerate([line(20, 2), line(60, None)]),
    )
    later_headers = [header(2), header(5, rowguid=make_guid(4))]
    later_lines = [line(10, 1), line(30, 3, order_qty=None), line(61, None)]
    assert admit_batch(enumerate(later_headers, 10), enumerate(later_lines, 10)) == [
        (1, True, None, 1),
        (2, True, None, 1),
        (3, False, "null_value", 1),
        (4, False, "duplicate_guid", 0),
        (5, False, "duplicate_guid", 0),
    ]
    snapshot = Warehouse(spark, target).current()
    for table, rejected_ids in (
        ("order_header", [3, 4, 5]),
        ("order_detail", [None, None, 3]),
    ):
        assert values(snapshot.read(table), "sales_order_id") == [1, 2]
        assert (
            values(snapshot.read(f"{table}_quarantine"), "sales_order_id")
            == rejected_ids
        )


def test_renumbering_resumes_and_loads_orphan_lines_once_header_arrives(
    spark, source_of, target
):
    def run_load(*headers):
        source = source_of(
            order_header=[header(9)],
            order_detail=[line(90, 9)],
            order_header_feed=[
                make_change_record(i, "I", row) for i, row in enumerate(headers)
            ],
            order_detail_feed=[
                make_change_record(1, "I", line(1, 5)),
                make_change_record(2, "I", line(2, 9)),
            ],
        )
        id_map_df = renumbering.append_lines_with_new_ids(spark, source, target)
        orphans_df = Warehouse(spark, target).read(renumbering.ORPHAN_LINES)
        return values(id_map_df.drop("line_total")), values(
            orphans_df, "sales_order_detail_id"
        )

    assert run_load(header(9)) == ([(2, 9, 91, 10)], [1])
    for _ in range(2):
        assert run_load(header(9), header(5, "2001-01-01")) == (
            [(1, 5, 92, 11), (2, 9, 91, 10)],
            [],
        )
    snapshot = Warehouse(spark, target).current()
    assert values(snapshot.read("order_header_unchecked"), "sales_order_id") == [
        9,
        10,
        11,
    ]
    lines_df = snapshot.read("order_detail_unchecked")
    assert values(lines_df, "sales_order_detail_id", "sales_order_id") == [
        (90, 9),
        (91, 10),
        (92, 11),
    ]


def test_late_arriving_change_does_not_overwrite_newer_change(spark, source_of, target):
    def merge(*changes):
        source = source_of(
            order_header=[header(i) for i in (1, 2, 3)], order_header_feed=changes
        )
        merged_df = merging.merge_order_headers(spark, source, target)
        return values(merged_df, "sales_order_id", "status", "last_change_id")

    first_batch = [
        make_change_record(5, "D", header(1)),
        make_change_record(6, "U", header(2, status=300)),
        make_change_record(7, "U", header(None)),
    ]
    late_changes = [
        make_change_record(3, "U", header(1)),
        make_change_record(4, "D", header(2)),
    ]
    assert (
        merge(*first_batch)
        == merge(*first_batch)
        == merge(*late_changes)
        == [(2, 300, 6), (3, 5, None)]
    )
    assert merge(make_change_record(8, "U", header(1, status=None)))[0] == (1, None, 8)
    assert values(
        Warehouse(spark, target).read(merging.KEYLESS_CHANGES), "change_id"
    ) == [7]


def test_incremental_refresh_keeps_earlier_batches_and_reads_only_affected_partitions(
    spark, source_of, target
):
    def refresh(**tables):
        return fact_refresh.refresh_fact_sales(spark, source_of(**tables), target)

    refresh(
        order_header=[header(1, "2020-01-10"), header(2, "2020-02-10")],
        order_detail=[line(1, 1), line(9, 2)],
        order_detail_feed=[
            make_change_record(5, "I", line(2, 1)),
            make_change_record(6, "I", line(3, 7)),
        ],
    )
    (february_file,) = Path(target).rglob("part=202002/*.parquet")
    # Temporarily corrupt the file so that any attempt to read it fails.
    original_bytes = february_file.read_bytes()
    february_file.write_bytes(bytes(len(original_bytes)))
    fact_df = refresh(
        order_header_feed=[
            make_change_record(1, "U", header(1, customer_id=4)),
            make_change_record(2, "I", header(7)),
        ],
        order_detail_feed=[make_change_record(4, "D", line(2, 1))],
    )
    february_file.write_bytes(original_bytes)
    assert values(fact_df, "sales_order_detail_id", "customer_id") == [
        (1, 4),
        (2, 4),
        (3, 1),
        (9, 1),
    ]


def test_product_totals_include_second_batch_with_same_month_and_size(
    spark, source_of, target
):
    for batch_number in (1, 2):
        source = source_of(
            order_detail_feed=[
                make_change_record(batch_number, "I", line(batch_number, 1))
            ]
        )
        totals_df = product_totals.maintain_product_totals(spark, source, target)
        assert values(totals_df, "sales_count") == [batch_number]


def test_customer_surrogate_keys_are_stable_across_upserts(spark, source_of, target):
    def upsert(*changes):
        source = source_of(
            sales_customer=[{"customer_id": 7}], sales_customer_feed=changes
        )
        customers_df = customer_dimension.upsert_dim_customer(spark, source, target)
        return values(customers_df, "customer_key", "customer_id", "is_deleted")

    expected = [(1, 7, True), (2, 3, False)]
    assert (
        upsert(
            make_change_record(5, "D", {"customer_id": 7}),
            make_change_record(6, "I", {"customer_id": 3}),
        )
        == expected
    )
    late_changes = [
        make_change_record(1, "I", {"customer_id": 1}),
        make_change_record(2, "U", {"customer_id": 7}),
    ]
    assert upsert(*late_changes) == upsert(*late_changes) == [*expected, (3, 1, False)]
