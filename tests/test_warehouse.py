import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallystar.operators.incremental import AffectedIds
from tallystar.session import run_concurrently
from tallystar.sources.catalog import Catalog
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.warehouse import ConcurrentPublishError, Warehouse
from tests.rows import values


@pytest.fixture
def warehouse(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.replace("a", spark.range(2))
    return warehouse


def test_release_commits_tables_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.append("a", spark.range(2, 3))
        release.replace("b", spark.range(1))
        assert values(release.read("a")) == [0, 1, 2]
        assert values(warehouse.read("a")) == [0, 1] and "b" not in warehouse.current()
    assert values(warehouse.read("a")) == [0, 1, 2] and values(warehouse.read("b")) == [
        0
    ]


def test_failed_release_rolls_back_rows_and_files(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("a", spark.range(9))
        release.marks["done"] = 1 / 0
    assert values(warehouse.read("a")) == [0, 1]
    assert warehouse.unused_folders() == []


def test_snapshot_is_isolated_from_table_overwrite(spark, warehouse):
    snapshot = warehouse.current()
    with warehouse.release() as release:
        release.replace("a", spark.range(7, 8))
    assert values(snapshot.read("a")) == [0, 1] and values(warehouse.read("a")) == [7]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentPublishError), warehouse.release() as stale_release:
        stale_release.drop("a")
        with Warehouse(spark, warehouse.root).release() as concurrent_release:
            concurrent_release.marks["first"] = True
    assert "a" in warehouse.current()


def test_cleanup_only_deletes_folders_from_current_run(spark, warehouse):
    previous_run_folders = warehouse.current().folders("a")
    current_warehouse = Warehouse(spark, warehouse.root)
    for row_count in (3, 4):
        with current_warehouse.release() as release:
            release.replace("a", spark.range(row_count))
    assert len(current_warehouse.unused_folders()) == 2
    current_warehouse.discard_superseded()
    assert current_warehouse.unused_folders() == previous_run_folders
    assert current_warehouse.read("a").count() == 4


def test_partitions_are_overwritten_and_cleared_independently(spark, warehouse):
    partition_expr = F.nullif(F.floor(F.col("id") / 10), F.lit(0))
    with warehouse.release() as release:
        release.replace("t", spark.range(5, 35, 10), part_by=partition_expr)
        unchanged_folders = release.folders("t", ["2"])
        release.replace_parts("t", ["none", "1"], spark.range(3, 4), partition_expr)
    assert values(release.read("t")) == [3, 25]
    assert (
        release.folders("t", ["2"]) == unchanged_folders
        and release.read("t", ["1"]).isEmpty()
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(TypeError, match="id:bigint"), warehouse.release() as release:
        release.append("a", spark.range(1).select(F.col("id").cast("int")))


def test_catalog_enforces_namespace_and_foreign_key_constraints(spark, warehouse):
    with warehouse.release() as release:
        release.replace("n.t", spark.range(1))
        release.append("a", spark.range(2, 5), F.col("id") % 2)
    catalog = Catalog(warehouse)
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND"):
        catalog.register(release, "n.t")
    for namespace, table in (("n", "n.t"), ("", "a")):
        catalog.create_namespace(namespace)
        catalog.register(release, table)
    assert values(catalog.read("a")) == [0, 1, 2, 3, 4]
    catalog.declare_foreign_keys("a", {"id": "n.t"})
    with pytest.raises(ValueError, match="foreign key"):
        catalog.drop_tables("n.t")
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_EMPTY"):
        catalog.drop_namespace("n")


def test_incremental_update_rewrites_only_affected_partitions(spark, warehouse):
    def apply_update(ids, keep_condition, version):
        df = spark.range(1).select(
            F.explode(F.lit(ids)).alias("id"), F.lit(version).alias("v")
        )
        with warehouse.release() as release:
            AffectedIds(df, "id").replace_in(
                release, "state", df.filter(keep_condition)
            )
        return set(release.folders("state"))

    before = apply_update([1, 2, 3, 10**6], "true", 1)
    after = apply_update([2, 3, 4], "id <> 3", 2)
    assert values(warehouse.read("state")) == [(1, 1), (2, 2), (4, 2), (10**6, 1)]
    assert len(before) == len(after) == 2 and len(before & after) == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))
