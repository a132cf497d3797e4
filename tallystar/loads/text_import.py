"""Load order lines from a text export produced by another shop's system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import ORDER_DETAIL_EXPORT, ORDER_DETAIL_IMPORTED
from tallystar.sources.text_lines import parse_lines
from tallystar.sources.warehouse import Warehouse

REJECTED_LINES = "order_detail_export_quarantine"


def load_detail_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse and load exported text lines using the declared schema, quarantining invalid ones."""
    export = Database(spark, source).read(ORDER_DETAIL_EXPORT)
    is_rejected = F.col("outcome") == "rejected"
    parsed = materialize(
        parse_lines(export, "line_text", ORDER_DETAIL_IMPORTED).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    )
    loaded = ORDER_DETAIL_IMPORTED.conform(parsed.filter(F.col("outcome") == "loaded"))
    rejected = parsed.filter(is_rejected).select(*export.columns, "reason")
    with Warehouse(spark, target).release() as release:
        run_concurrently(
            spark,
            lambda: release.replace(ORDER_DETAIL_IMPORTED.name, loaded),
            lambda: release.replace(REJECTED_LINES, rejected),
        )
    return parsed.drop("file_name", "line_text")
