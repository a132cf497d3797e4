"""Row builders and helpers for small source tables. All values are synthetic test data."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from tallystar.sources import tables
from tallystar.sources.specs import Field, TableSpec

SOURCE_TABLES = {
    table.name: table
    for table in (
        *tables.SNAPSHOT_TABLES,
        tables.ORDER_HEADER_FEED,
        tables.ORDER_DETAIL_FEED,
        tables.SALES_CUSTOMER_FEED,
        tables.ORDER_DETAIL_EXPORT,
        tables.REPORT_REQUEST,
        tables.STORED_FACT_SALES,
        tables.STORED_DIM_PRODUCT,
    )
}


def make_guid(number: int | None) -> str:
    return str(UUID(int=(0xABC << 100) + (number or 0) % 2**64))


def header(
    order_id: int | None, order_date: str | datetime = "2020-01-15", **overrides
) -> dict:
    ordered_at = (
        datetime.fromisoformat(order_date)
        if isinstance(order_date, str)
        else order_date
    )
    return {
        "sales_order_id": order_id,
        "revision_number": 0,
        "order_date": ordered_at,
        "due_date": ordered_at + timedelta(days=12),
        "status": 5,
        "online_order_flag": True,
        "customer_id": 1,
        "bill_to_address_id": 1,
        "ship_to_address_id": 1,
        "ship_method_id": 1,
        "sub_total": 100,
        "tax_amt": 8,
        "freight": 2,
        "rowguid": make_guid(order_id),
        "modified_date": ordered_at,
    } | overrides


def line(line_id: int | None, order_id: int | None, **overrides) -> dict:
    return {
        "sales_order_detail_id": line_id,
        "sales_order_id": order_id,
        "order_qty": 1,
        "product_id": 1,
        "special_offer_id": 1,
        "unit_price": 10,
        "unit_price_discount": 0,
        "rowguid": make_guid(line_id),
        "modified_date": "2020-01-15",
    } | overrides


def make_change_record(
    change_id: int,
    operation: str,
    row_image: dict,
    timestamp: str = "2021-07-01",
    **overrides,
) -> dict:
    cdc_metadata = {
        "change_id": change_id,
        "change_type": operation,
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    return cdc_metadata | row_image | overrides


def write_table(path: Path, table: TableSpec, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema.

    Timestamps may be given as ISO strings, and decimals as numbers or strings.
    """

    def cast_value(field: Field, value):
        if value is not None and isinstance(field.type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and field.type == tables.TIME:
            return datetime.fromisoformat(value)
        return value

    columns = {
        f.name: [cast_value(f, row.get(f.name)) for row in rows] for f in table.stored
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=to_arrow_schema(table.schema)), path)


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    assert set(rows_by_table) <= set(SOURCE_TABLES)
    for name, table in SOURCE_TABLES.items():
        write_table(output_dir / f"{name}.parquet", table, rows_by_table.get(name, ()))
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls first), or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string.

    After an action has run, this includes the final adaptive (AQE) plan.
    """
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
