from pathlib import Path

import pytest
from tallystar.operators.star import build_catalogued_sales
from tallystar.reports.fulfilment import open_order_backlog
from tallystar.reports.listings import list_customer_statements
from tallystar.reports.sales import sales_by_category
from tallystar.sources.database import Database
from tallystar.sources.tables import SNAPSHOT_TABLES
from tests.rows import header, line, get_formatted_plan, values

SAMPLE_TABLES = {
    "order_header": [
        header(1, "2009-12-31 23:59:59.999999"),
        header(2, "2010-01-01"),
        header(3, "2020-12-31 23:59:59.999999"),
        header(4, "2021-01-01"),
    ],
    "order_detail": [
        line(1, 1, product_id=1, unit_price=999),
        line(2, 2, product_id=1, unit_price=100),
        line(3, 3, product_id=1, unit_price=50),
        line(4, 4, product_id=2, unit_price=999),
        line(5, 2, product_id=2, unit_price=150),
        line(6, 2, product_id=3, unit_price=20),
        line(7, 2, product_id=9, unit_price=70),
    ],
    "sales_customer": [{"customer_id": 1}],
    "sales_product": [{"product_id": i, "subcategory_id": i} for i in (1, 2, 3)],
    "product_subcategory": [
        {"subcategory_id": 1, "category_id": 1, "subcategory": "Road"},
        {"subcategory_id": 2, "category_id": 1, "subcategory": "Mountain"},
    ],
    "product_category": [{"category_id": 1, "category": "Bikes"}],
}
EXPECTED_REPORT = [
    ("Bikes", "Mountain", 150, 1),
    ("Bikes", "Road", 150, 2),
    (None, None, 20, 1),
]


def test_category_report_uses_inclusive_date_range_and_sorts_by_sales_desc(
    spark, source_of
):
    source = source_of(**SAMPLE_TABLES)
    assert sales_by_category(spark, source).collect() == EXPECTED_REPORT
    assert sales_by_category(spark, source, 0, 20099999).collect() == [
        ("Bikes", "Road", 999, 1)
    ]
    after_2020_df = sales_by_category(spark, source, 20201232, 2**31 - 1)
    assert after_2020_df.collect() == [("Bikes", "Mountain", 999, 1)]
    assert sales_by_category(spark, source, 20201231, 20100101).isEmpty()


def test_statements_are_sorted_by_customer_date_and_order_id(spark, source_of):
    order_specs = {
        5: (2, "2020"),
        1: (2, "2021"),
        4: (1, "2022"),
        3: (2, "2020"),
        9: (1, "2019"),
    }
    orders = [
        header(i, f"{year}-01-01", customer_id=customer_id)
        for i, (customer_id, year) in order_specs.items()
    ]
    rows = list_customer_statements(spark, source_of(order_header=orders)).collect()
    assert [row.sales_order_number for row in rows] == [
        "SO9",
        "SO4",
        "SO3",
        "SO5",
        "SO1",
    ]


def test_product_join_does_not_shuffle_order_lines(spark, data_dir):
    sales_df = build_catalogued_sales(Database(spark, str(data_dir / "sf0.01")))
    assert "hashpartitioning(product_id" not in get_formatted_plan(sales_df)


def test_backlog_excludes_order_shipped_before_earliest_order_date(spark, source_of):
    orders = [header(1, "2020-01-10", ship_date="2020-01-08"), header(2, "2020-01-11")]
    backlog = values(open_order_backlog(spark, source_of(order_header=orders)))
    assert [(row[1].day, *row[2:]) for row in backlog] == [
        (10, 0, 0, 0),
        (11, 1, 110, 0),
    ]
