from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallystar.operators import layout, star
from tallystar.operators.layout import Layout, LayoutError, verify_sort_order
from tallystar.plans import compaction
from tallystar.plans.advisor import recommend_fact_layout
from tallystar.plans.colocation import colocate_orders
from tallystar.reports import estimates
from tallystar.reports.sales import sales_by_category
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import make_change_record, header, line, get_formatted_plan, values


@pytest.mark.parametrize(
    "files, expected_rows, complaint",
    [
        ([[1, 3, 2]], 3, "1 files are unsorted"),
        ([[1, 3], [2, 4]], 4, "1 overlap"),
        ([[1, 2], [2, 2], [2, 3]], 7, "6 rows were stored"),
    ],
)
def test_verify_sort_order_rejects_invalid_layouts(
    spark, tmp_path, files, expected_rows, complaint
):
    for keys in files:
        df = spark.range(1, numPartitions=1).select(F.explode(F.lit(keys)).alias("k"))
        df.write.mode("append").parquet(str(tmp_path))
    with pytest.raises(LayoutError, match=complaint):
        verify_sort_order(spark.read.parquet(str(tmp_path)), ["k"], expected_rows)


def test_hot_key_is_split_across_files(spark, many_partitions):
    df = spark.range(4000).withColumn("k", F.least("id", F.lit(500)))
    stored_df = materialize(Layout("by_k", ("k",), include=()).arrange(df, "id"))
    verify_sort_order(stored_df, ["k"], 4000)
    assert stored_df.columns == ["k"]
    assert max(values(stored_df.groupBy("_metadata.file_path").count(), "count")) < 1000


@pytest.mark.parametrize("step", [5000, 3])
def test_seek_scans_fraction_of_sorted_table_for_few_or_many_keys(spark, step):
    df = materialize(spark.range(400_000).withColumn("payload", F.lit(0)))
    keys_df = spark.range(0, 15_000, step).union(spark.range(399_999, 400_001))
    matched_df = layout.seek(df, keys_df.union(keys_df), "id")
    assert sorted(row.id for row in matched_df.collect()) == [
        *range(0, 15_000, step),
        399_999,
    ]
    assert layout.get_scanned_row_count(matched_df, "payload") <= 100_000


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_heavy_keys,
        estimates.approx_cluster_boundaries,
    ],
)
def test_lines_are_joined_to_headers_only_once(spark, source_of, monkeypatch, job):
    source = source_of(
        order_header=[header(1)], order_detail=[line(i, 1) for i in range(5)]
    )
    fact_df = star.fact_of(Database(spark, source))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        star, "fact_of", lambda _: fact_df.mapInArrow(count_rows, fact_df.schema)
    )
    job(spark, source).collect()
    assert row_counter.value == 5


def test_colocated_tables_join_without_a_shuffle(spark, source_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = source_of(
        order_header=[header(i) for i in range(40)],
        order_detail=[line(i, min(i, 39)) for i in range(80)],
        sales_product=[{"product_id": 1}],
    )
    summary_df = colocate_orders(spark, source, "shop", buckets=4)
    assert values(summary_df.dropna(), "buckets") == [4, 4]
    report_df = sales_by_category(spark, "catalog:shop")
    assert report_df.collect() == [(None, None, 800, 80)]
    assert "hashpartitioning(sales_order_id" not in get_formatted_plan(report_df)


def test_compaction_merges_small_files_into_evenly_sized_files(
    spark, source_of, target
):
    days = [datetime(2021, 7, 1) + timedelta(offset) for offset in range(12)]
    source = source_of(
        order_detail=[line(i, i // 3) for i in range(3000)],
        order_detail_feed=[
            make_change_record(i, "I", line(5, 1), received_at=day)
            for i, day in enumerate(days)
        ],
    )
    compaction.compact_appended_lines(spark, source, target, file_bytes=30_000)
    snapshot = Warehouse(spark, target).current()
    ((_, files_before, files_after),) = values(
        snapshot.read(compaction.COMPACTION_LOG_TABLE)
    )
    assert files_before == 13 and 1 < files_after < 6
    compacted_df = snapshot.read(compaction.APPENDED_LINES_TABLE)
    verify_sort_order(compacted_df, ["sales_order_id", "sales_order_detail_id"], 3012)
    rows_per_file = values(compacted_df.groupBy("_metadata.file_path").count(), "count")
    assert max(rows_per_file) < 1.5 * min(rows_per_file)


def test_layout_advisor_costs_match_brute_force_scan_costs(spark, source_of):
    tables = generate_edge_case_tables(seed=4)
    headers = {row["sales_order_id"]: row for row in tables["order_header"]}
    lines = [row for row in tables["order_detail"] if row["sales_order_id"] in headers]
    fact_rows = [headers[row["sales_order_id"]] | row for row in lines]

    def compute_scan_cost(request, leading_key):
        if leading_key != "order_date_key" and request[leading_key] is None:
            return len(fact_rows)
        low = request["from_date_key"]
        high = request["to_date_key"]
        date_keys = [
            int(row["order_date"].strftime("%Y%m%d"))
            for row in fact_rows
            if row.get(leading_key) == request.get(leading_key)
        ]
        return 5 + sum(
            (low is None or low <= k) and (high is None or k <= high) for k in date_keys
        )

    source = source_of(**tables)
    candidates = recommend_fact_layout(
        spark, source, scans_per_sort=3, rows_per_seek=5
    ).collect()
    for candidate in candidates:
        sort_orders = filter(
            None, [candidate.sort_order, *(candidate.side_copies or "").split("; ")]
        )
        leading_keys = [sort_order.split(",")[0] for sort_order in sort_orders]
        scan_cost = sum(
            min(
                [
                    len(fact_rows),
                    *(compute_scan_cost(request, key) for key in leading_keys),
                ]
            )
            for request in tables["report_request"]
        )
        assert candidate.total_cost == scan_cost + 3 * len(leading_keys) * len(
            fact_rows
        )
    (best,) = [candidate for candidate in candidates if candidate.is_recommended]
    assert (
        best.total_cost == min(candidate.total_cost for candidate in candidates)
        and best.saving_share > 0
    )
