"""Read and write portable CSV files that round-trip losslessly.

Files follow RFC 4180 and use UTF-8. Nulls are written as empty fields and empty strings as `""`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would be dropped from strings that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str, folder_per: str) -> None:
    """Write `rows` as CSV to a new directory, partitioned by the column `folder_per`."""
    writer = rows.write.options(**_CSV_OPTIONS).option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.partitionBy(folder_per).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on records that do not match the schema."""
    # Spark parses any field equal to nullValue as null, so use a sentinel that is not in the data.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(folder, multiLine=True, mode="FAILFAST").select(*schema.names)
