"""Test that each estimate stays within its documented error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallystar.reports import estimates
from tests.awkward import generate_edge_case_tables
from tests.rows import values
from tests.sql_check import run_reference_query


@pytest.fixture(params=["sample", "awkward"])
def source(request, data_dir, source_of):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return source_of(**generate_edge_case_tables(seed=7))


def assert_rank_within(sorted_values, value, quantile, tolerance):
    low = bisect_left(sorted_values, value)
    high = bisect_right(sorted_values, value)
    assert low < high
    assert (
        low / len(sorted_values) <= quantile + tolerance
        and high / len(sorted_values) >= quantile - tolerance
    )


def test_distinct_customers(spark, source):
    expected = run_reference_query("reports", "distinct_customers", source)
    actual = values(estimates.approx_distinct_customers(spark, source))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_amount_quantiles(spark, source):
    amounts = defaultdict(list)
    for category, amount in run_reference_query(
        "reports", "line_amounts_by_category", source
    ):
        amounts[category].append(amount)
    actual = estimates.approx_line_amount_quantiles(spark, source).collect()
    assert len(actual) == 5 * len(amounts)
    for row in actual:
        assert row.sales_count == len(amounts[row.category])
        assert_rank_within(
            amounts[row.category], row.approx_amount, row.percent_level / 100, 0.005
        )


def test_cluster_boundaries(spark, source):
    keys = run_reference_query("reports", "clustered_sort_keys", source)
    actual = values(estimates.approx_cluster_boundaries(spark, source))
    assert [(row[0], row[3]) for row in actual] == [
        (boundary, len(keys)) for boundary in range(1, 16)
    ]
    for boundary, *key, _ in actual:
        assert_rank_within(keys, tuple(key), boundary / 16, 0)


def test_approx_sales_by_category(spark, source):
    actual = estimates.approx_sales_by_category(spark, source).collect()
    by_category = {row.category: row for row in actual}
    expected = run_reference_query("reports", "category_sales_moments", source)
    for category, line_count, total, sum_of_squares in expected:
        if line_count >= 200 or category in by_category:
            assert abs(
                by_category[category].approx_sales_count - line_count
            ) <= 18 * math.sqrt(line_count)
            assert abs(
                by_category[category].approx_total_sales - total
            ) <= 18 * math.sqrt(sum_of_squares)
