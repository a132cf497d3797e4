from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import product
from pathlib import Path

from tallystar.loads import text_import
from tallystar.plans import copies, extracts
from tallystar.sources.csv_files import read_csv, write_csv
from tallystar.sources.database import Database
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.tables import ORDER_DETAIL, ORDER_DETAIL_IMPORTED
from tallystar.sources.warehouse import Warehouse
from tests.awkward import TEXTS, generate_edge_case_tables
from tests.rows import make_guid, header, line, values
from tests.sql_check import run_reference_query

SPECIAL_CHARS = '",\n\r\\ \t#\x00\ufeffN😀'


def test_csv_round_trips_arbitrary_strings(spark):
    special_strings = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    text_pairs = [
        (text, text) for text in (*special_strings, *TEXTS, "null", "x" * 100_000)
    ]
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 1)
    df = spark.createDataFrame(
        [(a, timestamp, b, 2020) for a, b in text_pairs],
        "a string, time timestamp_ntz, b string, year int",
    )
    csv_dir = new_scratch_path(spark, "csv")
    write_csv(df, csv_dir, "year")
    assert values(read_csv(spark, csv_dir, df.drop("year").schema)) == values(
        df.drop("year")
    )


def test_export_is_partitioned_by_year_and_replaces_previous_export(
    spark, source_of, target
):
    for years in (["2018"], ["2019", "2020"]):
        source = source_of(
            order_header=[header(i, f"{year}-05-05") for i, year in enumerate(years)],
            order_detail=[line(i, i) for i in range(2)],
        )
        assert extracts.export_flat_sales(spark, source, target).count() == len(years)
    export_dir = Path(target, extracts.FLAT_SALES_EXPORT, "current")
    assert values(
        spark.read.csv(str(export_dir), header=True), "sales_order_number"
    ) == ["SO0", "SO1"]
    assert len(Warehouse(spark, target).unused_folders()) == 1
    files = sorted(export_dir.rglob("*.csv"))
    assert [file.parent.name for file in files] == [
        "order_year=2019",
        "order_year=2020",
    ]
    assert files[0].read_text().startswith("sales_order_detail_id,sales_order_number,")


def test_samples_have_exact_size_are_nested_and_include_all_order_lines(
    spark, source_of, target
):
    source = source_of(
        order_header=[header(i) for i in range(301)],
        order_detail=[line(i, i // 2) for i in range(700)],
    )
    small_sample, large_sample = (
        values(
            extracts.sample_orders_with_lines(spark, source, target, fraction),
            "sales_order_id",
        )
        for fraction in (Fraction(1, 100), Fraction(1, 3))
    )
    assert (len(small_sample), len(large_sample)) == (4, 101) and set(
        small_sample
    ) < set(large_sample)
    snapshot = Warehouse(spark, target).current()
    assert (
        values(snapshot.read(extracts.SAMPLED_HEADERS), "sales_order_id")
        == large_sample
    )
    assert values(snapshot.read(extracts.SAMPLED_LINES), "sales_order_id") == sorted(
        large_sample * 2
    )


def test_text_lines_are_loaded_or_quarantined_once(spark, source_of, target):
    # The second line is deliberately malformed.
    raw_lines = [
        f"7|70||{qty}|1|1|2.5|0|{make_guid(70)}|2020-01-01 00:00:00"
        for qty in ("3", "3 ")
    ]
    source = source_of(
        order_detail=[line(1, 1)],
        order_detail_export=[
            {"export_line_id": i, "file_name": "a.txt", "line_text": text}
            for i, text in enumerate([*raw_lines, ""])
        ],
    )
    for _ in range(2):
        text_import.load_detail_export(spark, source, target)
        combined_df = copies.combine_both_shops(spark, source, target)
    snapshot = Warehouse(spark, target).current()
    loaded_df, rejected_df = map(
        snapshot.read, ("order_detail_imported", text_import.REJECTED_LINES)
    )
    assert values(loaded_df, "sales_order_id", "order_qty") == [(7, 3)]
    assert values(rejected_df) == [(1, "a.txt", raw_lines[1], "order_qty")]
    assert values(combined_df, "sales_order_detail_id", "sales_order_id") == [
        (1, 1),
        (70, 7),
    ]


def test_combine_both_shops_unions_stored_and_imported_lines(spark, source_of):
    source = source_of(**generate_edge_case_tables(seed=10))
    columns = ORDER_DETAIL_IMPORTED.columns
    parsed = run_reference_query("loads", "load_detail_export", source)
    imported = [
        tuple(fields) for _, outcome, _, *fields in parsed if outcome == "loaded"
    ]
    stored = values(Database(spark, source).read(ORDER_DETAIL), *columns)
    combined = values(copies.combine_both_shops(spark, source), *columns)
    assert imported and Counter(combined) == Counter(stored + imported)
