"""Table specs for the order database, its change feeds, the enlarged tables and the star schema."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from tallystar.functions.amounts import AMOUNT, MONEY, line_total, total_due
from tallystar.functions.identifiers import ascii_lower, is_guid, order_number
from tallystar.sources.specs import Field, ForeignKey, TableSpec, max_length, between

ID = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT, TIME = StringType(), TimestampNTZType()

ORDER_ID = "sales_order_id"
LINE_ID = "sales_order_detail_id"
# Columns of the key mapping tables, which map original IDs to new IDs.
ORIG_ORDER_ID = "orig_sales_order_id"
NEW_ORDER_ID = "new_sales_order_id"
ORIG_LINE_ID = "orig_sales_order_detail_id"
NEW_LINE_ID = "new_sales_order_detail_id"

_ROWGUID = Field(
    "rowguid", TEXT, required=True, unique=True, domain=is_guid, normalize=ascii_lower
)


def _build_keyed_spec(name: str, key_column: str, *fields: Field) -> TableSpec:
    """Build a table spec whose first column is its primary key."""
    return TableSpec(name, key_column, (Field(key_column, ID, required=True), *fields))


def widen_integer_types(table: TableSpec) -> TableSpec:
    """Return the spec with SMALLINT columns widened to INT, so any change feed value fits."""
    fields = tuple(
        replace(f, type=INT) if f.type == SMALLINT else f for f in table.fields
    )
    return replace(table, name=f"{table.name}_unchecked", fields=fields)


def _build_feed_spec(table: TableSpec) -> TableSpec:
    """Build a table's change feed spec: change metadata followed by the full row image."""
    return _build_keyed_spec(
        f"{table.name}_feed",
        "change_id",
        Field("change_type", TEXT, required=True),
        Field("changed_at", TIME, required=True),
        Field("received_at", TIME, required=True),
        *[Field(field.name, field.type) for field in widen_integer_types(table).stored],
    )


ORDER_HEADER = _build_keyed_spec(
    "order_header",
    "sales_order_id",
    Field("revision_number", SMALLINT, required=True, domain=between(0, 255)),
    Field("order_date", TIME, required=True),
    Field("due_date", TIME, required=True),
    Field("ship_date", TIME),
    Field("status", SMALLINT, required=True, domain=between(0, 255)),
    Field("online_order_flag", BooleanType(), required=True),
    Field("sales_order_number", TEXT, unique=True, computed=order_number),
    Field("purchase_order_number", TEXT),
    Field("account_number", TEXT),
    Field("customer_id", ID, required=True),
    Field("sales_person_id", ID),
    Field("territory_id", ID),
    Field("bill_to_address_id", ID, required=True),
    Field("ship_to_address_id", ID, required=True),
    Field("ship_method_id", ID, required=True),
    Field("credit_card_id", ID),
    Field("credit_card_approval_code", TEXT, domain=max_length(15)),
    Field("currency_rate_id", ID),
    Field("sub_total", MONEY, required=True),
    Field("tax_amt", MONEY, required=True),
    Field("freight", MONEY, required=True),
    Field("total_due", MONEY, computed=total_due),
    Field("comment", TEXT, domain=max_length(128)),
    _ROWGUID,
    Field("modified_date", TIME, required=True),
)

# Status codes for rejected and cancelled orders, which never ship.
CLOSED_STATUSES = (4, 6)

ORDER_DETAIL = TableSpec(
    "order_detail",
    "sales_order_detail_id",
    (
        Field("sales_order_detail_id", ID, required=True),
        Field("sales_order_id", ID, required=True),
        Field("carrier_tracking_number", TEXT, domain=max_length(25)),
        Field("order_qty", SMALLINT, required=True, domain=between(-32768, 32767)),
        Field("product_id", ID, required=True),
        Field("special_offer_id", ID, required=True),
        Field("unit_price", MONEY, required=True),
        Field("unit_price_discount", MONEY, required=True),
        Field("line_total", AMOUNT, computed=line_total),
        _ROWGUID,
        Field("modified_date", TIME, required=True),
    ),
    composite_key=("sales_order_id", "sales_order_detail_id"),
)

SALES_CUSTOMER = _build_keyed_spec(
    "sales_customer",
    "customer_id",
    Field("customer_name", TEXT),
    Field("segment", TEXT),
    Field("territory_id", ID),
    Field("parent_customer_id", ID),
)
SALES_PRODUCT = _build_keyed_spec(
    "sales_product",
    "product_id",
    Field("product_name", TEXT),
    Field("subcategory_id", ID),
    Field("list_price", MONEY),
)
PRODUCT_SUBCATEGORY = _build_keyed_spec(
    "product_subcategory",
    "subcategory_id",
    Field("category_id", ID),
    Field("subcategory", TEXT),
)
PRODUCT_CATEGORY = _build_keyed_spec(
    "product_category", "category_id", Field("category", TEXT)
)
SALES_TERRITORY = _build_keyed_spec(
    "sales_territory",
    "territory_id",
    Field("territory_name", TEXT),
    Field("region", TEXT),
)

SNAPSHOT_TABLES = (
    ORDER_HEADER,
    ORDER_DETAIL,
    SALES_CUSTOMER,
    SALES_PRODUCT,
    PRODUCT_SUBCATEGORY,
    PRODUCT_CATEGORY,
    SALES_TERRITORY,
)

ORDER_HEADER_FEED = _build_feed_spec(ORDER_HEADER)
ORDER_DETAIL_FEED = _build_feed_spec(ORDER_DETAIL)
SALES_CUSTOMER_FEED = _build_feed_spec(SALES_CUSTOMER)

ORDER_DETAIL_EXPORT = _build_keyed_spec(
    "order_detail_export",
    "export_line_id",
    Field("file_name", TEXT, required=True),
    Field("line_text", TEXT),
)
REPORT_REQUEST = _build_keyed_spec(
    "report_request",
    "request_id",
    Field("from_date_key", INT),
    Field("to_date_key", INT),
    Field("customer_id", ID),
    Field("sales_person_id", ID),
    Field("product_id", ID),
)

# The enlarged and imported detail tables put the primary key first: order ID, then line ID.
_LINE_FIELDS_KEY_FIRST = (
    *map(ORDER_DETAIL.field, ORDER_DETAIL.primary_key),
    *ORDER_DETAIL.fields[2:],
)
ORDER_HEADER_ENLARGED = replace(ORDER_HEADER, name="order_header_enlarged")
ORDER_DETAIL_ENLARGED = replace(
    ORDER_DETAIL, name="order_detail_enlarged", fields=_LINE_FIELDS_KEY_FIRST
)
ORDER_DETAIL_IMPORTED = replace(ORDER_DETAIL_ENLARGED, name="order_detail_imported")

TABLES_WITH_COMPUTED_COLUMNS = {
    table.name: table
    for table in (
        ORDER_HEADER,
        ORDER_DETAIL,
        ORDER_HEADER_ENLARGED,
        ORDER_DETAIL_ENLARGED,
    )
}

FACT_NAMESPACE, DIM_NAMESPACE = "fact", "dim"

DIM_DATE = TableSpec(
    "dim.date",
    "date_key",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DateType()),
        Field("calendar_year", INT),
        Field("calendar_quarter", INT),
        Field("calendar_month", INT),
        Field("day_of_month", INT),
    ),
)
DIM_CUSTOMER = _build_keyed_spec(
    "dim.customer", "customer_id", Field("customer_name", TEXT), Field("segment", TEXT)
)
DIM_PRODUCT = _build_keyed_spec(
    "dim.product",
    "product_id",
    Field("product_name", TEXT),
    Field("category", TEXT),
    Field("subcategory", TEXT),
)
DIM_TERRITORY = replace(SALES_TERRITORY, name="dim.territory")
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_TERRITORY)

FACT_SALES = TableSpec(
    "fact.sales",
    "sales_order_detail_id",
    (
        Field("sales_order_detail_id", ID, required=True),
        Field("sales_order_id", ID),
        Field("order_date_key", INT),
        Field("customer_id", ID),
        Field("product_id", ID),
        Field("territory_id", ID),
        Field("order_qty", SMALLINT),
        Field("sales_amount", AMOUNT),
    ),
    foreign_keys=(
        ForeignKey("order_date_key", DIM_DATE.name, "date_key"),
        ForeignKey("customer_id", DIM_CUSTOMER.name, "customer_id"),
        ForeignKey("product_id", DIM_PRODUCT.name, "product_id"),
        ForeignKey("territory_id", DIM_TERRITORY.name, "territory_id"),
    ),
)

STORED_FACT_SALES = replace(FACT_SALES, name="stored_fact_sales")
STORED_DIM_PRODUCT = replace(DIM_PRODUCT, name="stored_dim_product")

CURRENT_CUSTOMERS = _build_keyed_spec(
    "customer_current",
    "customer_id",
    Field("customer_key", ID, required=True, unique=True),
    Field("customer_name", TEXT),
    Field("segment", TEXT),
    Field("territory_id", ID),
    Field("is_deleted", BooleanType(), required=True),
    Field("last_change_id", ID),
)
