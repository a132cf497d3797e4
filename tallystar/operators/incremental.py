"""Incremental table updates that rewrite only the partitions affected by a batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import sum_columns
from tallystar.sources.scratch import materialize_with_metrics
from tallystar.sources.warehouse import Release, Version, to_partition_name

# Each block of 2^14 consecutive ids maps to one partition, so recent ids are co-located. Partition
# numbers wrap around, which caps the partition count however sparse the ids are.
_RUN_BITS, _PARTS = 14, 4096


def id_partition(key: str) -> Column:
    return F.pmod(F.shiftright(key, _RUN_BITS), F.lit(_PARTS))


def repartition_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance by id partition to write few files while splitting large partitions over tasks."""
    return (
        rows.withColumn("_part", id_partition(key))
        .hint("rebalance", "_part")
        .drop("_part")
    )


def materialize_with_partitions(
    rows: DataFrame, partition_by: Column
) -> tuple[DataFrame, list[str]]:
    """Materialize the rows to a scratch table and collect their partition names in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, parts=F.collect_set(to_partition_name(partition_by))
    )
    return materialized_df, sorted(metrics["parts"])


class AffectedIds:
    """The ids affected by a batch, used to read and update tables partitioned by `id_partition`."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.ids, self.parts = materialize_with_partitions(
            rows.select(key).dropna().distinct(), id_partition(key)
        )

    def rows_in(
        self, version: Version, table: str, template_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows with these ids; `template_df` gives the schema if the table may not exist yet."""
        return version.read_like(table, template_df, self.parts).join(
            self.ids, self.key, "left_semi"
        )

    def replace_in(self, release: Release, table: str, rows: DataFrame) -> None:
        """Replace the table's rows for these ids with `rows`. Rows with a null id are appended."""
        unaffected_df = release.read_like(table, rows, self.parts).join(
            self.ids, self.key, "left_anti"
        )
        merged_df = repartition_by_id(rows.unionByName(unaffected_df), self.key)
        release.replace_parts(table, self.parts, merged_df, id_partition(self.key))


def add_to_totals(
    release: Release,
    table: str,
    deltas: DataFrame,
    group_by: Sequence[str],
    count_column: str,
) -> None:
    """Add signed `deltas` to a summary table and drop groups whose `count_column` reaches 0."""
    measures = [name for name in deltas.columns if name not in group_by]
    combined_df = release.read_like(table, deltas).unionByName(deltas)
    totals = combined_df.groupBy(*group_by).agg(*sum_columns(*measures))
    release.replace(table, totals.filter(F.col(count_column) != 0))
