"""Micro-batch runner for change feeds, with exactly-once commits.

Streaming state is managed by Spark's stateful operators. Changes can arrive weeks late and must
still be processed, so there is no watermark and the state grows with the feed. It is therefore
stored in RocksDB on executor disks, with changelog checkpointing so each batch saves only a delta.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystar.operators.skew import get_shuffle_partitions
from tallystar.session import with_settings
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Release, Version, Warehouse

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    target: str | None,
    name: str,
    apply_batch: Callable[[Release, DataFrame], None],
    output_mode: str = "update",
) -> Version:
    """Process all files that have arrived since the last run, and return the resulting version.

    Everything `apply_batch` writes is committed atomically with the batch ID, so replaying a batch
    after a crash is idempotent. Files superseded by a later batch of the same run are deleted.
    """
    spark = stream_df.sparkSession
    warehouse = Warehouse(spark, target)
    checkpoint_dir = f"{warehouse.root}/_checkpoints/{name}"
    if name in warehouse.current().marks and not warehouse.files.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is lost; replay the feed into a new target"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.release() as release:
            # Evaluate every batch exactly once, even on replay, so that Spark commits its state.
            materialized_df = materialize(batch_df, spark)
            if name not in release.marks or release.marks[name] < batch_id:
                apply_batch(release, materialized_df)
                release.marks[name] = batch_id
        warehouse.discard_superseded()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    # Cap the partition count: every batch opens and commits one state store per partition, and
    # Spark never coalesces them.
    num_partitions = min(
        get_shuffle_partitions(stream_df), 2 * spark.sparkContext.defaultParallelism
    )
    with with_settings(
        spark,
        _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in warehouse.current().marks:
        # No input files yet; commit an empty batch so readers find empty tables, not missing ones.
        commit_batch(spark.createDataFrame([], stream_df.schema), -1)
    return warehouse.current()
