"""Strict parsing of unquoted, delimited text lines against a table's schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, TimestampNTZType

from tallystar.functions.identifiers import is_full_match
from tallystar.sources.specs import Field, TableSpec

# The earliest year a source system can store; anything earlier is a data entry error.
MIN_YEAR = 1753

_INTEGER_PATTERN = "-?[0-9]+"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?"
)


def parse_lines(
    df: DataFrame, text_col: str, table: TableSpec, separator: str = "|"
) -> DataFrame:
    """Parse each line, adding `outcome`, `reason` and the table's stored columns.

    Empty lines and header rows are 'skipped'. Malformed lines are 'rejected', with `reason` set to
    'field_count' or the name of the first invalid field. The parsed columns are null unless the
    line is 'loaded'.
    """
    line, tokens = F.col(text_col), F.col("_fields")
    raw_values = {
        field.name: F.get(tokens, index) for index, field in enumerate(table.stored)
    }
    parsed_df = df.withColumn(
        "_fields", F.split(line, re.escape(separator))
    ).withColumns(
        {
            field.name: _parse_field(raw_values[field.name], field)
            for field in table.stored
        }
    )

    def check_field(field: Field) -> Column:
        needs_value = F.lit(field.required) | (raw_values[field.name] != "")
        return F.when(needs_value & F.col(field.name).isNull(), field.name)

    is_skipped = (
        line.isNull() | (line == "") | line.startswith(table.columns[0] + separator)
    )
    field_count_error = F.when(F.size(tokens) != len(raw_values), "field_count")
    reason = F.when(
        ~is_skipped, F.coalesce(field_count_error, *map(check_field, table.stored))
    )
    parse_status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    outcome = F.when(is_skipped, "skipped").otherwise(parse_status)
    is_loaded = F.col("outcome") == "loaded"
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .select(
            *df.columns,
            "outcome",
            "reason",
            *[F.when(is_loaded, F.col(name)).alias(name) for name in table.columns],
        )
    )


def _parse_field(text: Column, field: Field) -> Column:
    """Cast text to the field's type, returning null if it is empty, malformed or out of range."""
    value = text.try_cast(field.type)
    match field.type:
        case IntegralType():
            is_valid = is_full_match(text, _INTEGER_PATTERN)
        case DecimalType(scale=scale):
            is_valid = is_full_match(
                text, rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{scale}}})?"
            )
        case TimestampNTZType():
            is_valid = is_full_match(text, _TIMESTAMP_PATTERN) & (
                F.year(value) >= MIN_YEAR
            )
        case StringType():
            is_valid = text != ""
        case _:
            raise TypeError(
                f"{field.name}: {field.type.simpleString()} has no text form"
            )
    if field.domain:
        is_valid &= field.domain(value)
    return F.when(is_valid, field.normalize(value) if field.normalize else value)
