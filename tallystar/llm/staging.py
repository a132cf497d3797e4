"""Materialize intermediate results in the shared checkpoint directory and clean them up early."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_staging_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as a Parquet staging table and delete its upstream shuffle files.

    Spark otherwise keeps them until garbage collection, so disk usage would grow with every step.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the context's scratch data on exit, except one result saved by the yielded function."""
    result_path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        yield lambda df: write_staging_table(df, result_path)
