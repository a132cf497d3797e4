import pyarrow as pa
import pytest

from tests.sql_check import assert_same_as_sql


@pytest.mark.parametrize(
    "result",
    [{"n": [1]}, {"n": [1, 1, 1]}, {"n": [1, None]}, {"n": [1.0, 1.0]}, {"m": [1, 1]}],
)
def test_comparison_detects_row_count_value_and_schema_mismatches(source_of, result):
    sql = "SELECT unnest([1, 1])::BIGINT AS n"
    source = source_of()
    assert_same_as_sql(pa.table({"n": [1, 1]}), sql, source)
    with pytest.raises(AssertionError):
        assert_same_as_sql(pa.table(result), sql, source)
