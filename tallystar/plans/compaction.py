"""Compact tables fragmented by many small appends, restoring key order and target file sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total
from tallystar.functions.dates import date_key
from tallystar.operators.changes import get_distinct_inserts
from tallystar.operators.frames import from_records, union_labelled
from tallystar.operators.layout import range_partition_and_sort
from tallystar.sources.database import Database
from tallystar.sources.tables import (
    ORDER_DETAIL,
    ORDER_DETAIL_FEED,
    widen_integer_types,
)
from tallystar.sources.warehouse import Warehouse

APPENDED_LINES_TABLE = "order_detail_appended"
COMPACTION_LOG_TABLE = "compactions"
TARGET_FILE_BYTES = 128 * 2**20
_MIN_FILE_BYTES = 4 * 2**20


def compact_table(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite a table in key order as evenly sized files of up to `file_bytes`; log file counts.

    A table too small to produce one such file per core is split into smaller files. Readers keep
    using the old files until the new ones are complete.
    """
    with warehouse.release() as release:
        df = release.read(table)
        total_bytes = sum(map(warehouse.files.size, release.folders(table)))
        # Keys may repeat, so break ties on a hash of the row's position to split hot keys across files.
        salted = df.withColumn(
            "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        num_cores = warehouse.spark.sparkContext.defaultParallelism
        num_files = max(
            math.ceil(total_bytes / file_bytes),
            min(num_cores, total_bytes // _MIN_FILE_BYTES),
            1,
        )
        release.replace(
            table,
            range_partition_and_sort(salted, keys, "_place", num_files).drop("_place"),
        )
        record = {
            "table_name": table,
            "files_before": len(df.inputFiles()),
            "files_after": len(release.read(table).inputFiles()),
        }
        schema = "table_name string, files_before bigint, files_after bigint"
        release.append(
            COMPACTION_LOG_TABLE, from_records(warehouse.spark, [record], schema)
        )


def compact_appended_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append line inserts by arrival day, compact, and return product totals for both stages."""
    database = Database(spark, source)
    warehouse = Warehouse(spark, target)
    table = widen_integer_types(ORDER_DETAIL)
    arrival_day = date_key("received_at")
    inserts = get_distinct_inserts(
        database.read(ORDER_DETAIL_FEED).dropna(subset=list(table.primary_key))
    )
    with warehouse.release() as release:
        release.replace(
            APPENDED_LINES_TABLE, table.conform(database.read(ORDER_DETAIL))
        )
        inserts_by_day = inserts.repartitionByRange(arrival_day, "change_id")
        release.append(APPENDED_LINES_TABLE, inserts_by_day, part_by=arrival_day)
    stages = {"appended": _aggregate_by_product(warehouse.read(APPENDED_LINES_TABLE))}
    compact_table(warehouse, APPENDED_LINES_TABLE, table.primary_key, file_bytes)
    stages["compacted"] = _aggregate_by_product(warehouse.read(APPENDED_LINES_TABLE))
    return union_labelled("stage", stages)


def _aggregate_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("sales_order_id").alias("order_count"),
        F.sum(line_total()).alias("total_sales"),
    )
