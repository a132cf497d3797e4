"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so a job writes its output to new directories and then appends a small
JSON entry, listing every table's directories, to a commit log. Readers use the latest entry:

    <root>/_log/000000000007.json
    <root>/fact/sales/<write id>/part-*.parquet

Output from a failed or interrupted job is therefore never visible, and readers of an earlier
version are unaffected. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.session import sparing_disk, with_settings
from tallystar.sources.filesystem import FileSystem
from tallystar.sources.scratch import new_scratch_path, scratch_scope

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARTITION_COLUMN = "part"
# Name of the single partition of an unpartitioned table.
DEFAULT_PARTITION = "all"
# Parquet v2 delta-encodes IDs, timestamps and strings, which compresses sorted tables well.
_DELTA_ENCODING = {"parquet.writer.version": "v2"}


class ConcurrentPublishError(RuntimeError):
    """Raised when another writer commits while a release is in progress."""


@dataclass
class TableEntry:
    """A table's schema and paths. Each partition (e.g. a month) can be read or replaced alone."""

    schema: dict | None
    parts: dict[str, list[str]] = field(default_factory=dict)


def to_partition_name(value: Column) -> Column:
    """Convert a nullable numeric or date value to a partition name."""
    return F.coalesce(value.cast("string"), F.lit("none"))


def list_partition_names(df: DataFrame, part_by: Column) -> list[str]:
    """Collect the distinct partition names in `df`: at most one per table directory."""
    return sorted(
        row[0] for row in df.select(to_partition_name(part_by)).distinct().collect()
    )


class Version:
    """A snapshot of all warehouse tables as of one commit log entry.

    `marks` holds progress markers, such as completed stages or a stream's last batch ID. They are
    committed atomically with the data they describe, so a restart resumes at exactly that point.
    """

    def __init__(self, warehouse: Warehouse, number: int, content: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = {
            name: TableEntry(entry["schema"], entry["parts"])
            for name, entry in content.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = content.get("marks", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with `prefix`."""
        return [name for name in sorted(self.tables) if name.startswith(prefix)]

    def holds_parquet(self, table: str) -> bool:
        """Return whether the entry is a table that `read` can open, not an export or a model."""
        return self._entry(table).schema is not None

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table).schema)

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        paths = self._entry(table).parts
        names = paths if partitions is None else partitions
        return [
            f"{self.warehouse.root}/{path}"
            for name in names
            for path in paths.get(name, ())
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        schema = self.schema(table)
        paths = self.folders(table, partitions)
        if not paths:
            nulls = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(*nulls).filter(F.lit(False))
        # Cap file listing parallelism; by default Spark launches one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with with_settings(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return self.spark.read.schema(schema).parquet(*paths)

    def read_like(
        self,
        table: str,
        template_df: DataFrame | None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Like `read`, but a missing table gives an empty DataFrame with `template_df`'s schema."""
        if table in self or template_df is None:
            return self.read(table, partitions)
        return template_df.filter(F.lit(False))

    def to_json(self) -> str:
        tables = {name: asdict(entry) for name, entry in self.tables.items()}
        return json.dumps({"tables": tables, "marks": self.marks})

    def _entry(self, table: str) -> TableEntry:
        if table not in self.tables:
            raise LookupError(f"{self.warehouse.root} has no table {table}")
        return self.tables[table]


class Release(Version):
    """The next, uncommitted version. Threads may write to different tables concurrently."""

    def __init__(
        self, warehouse: Warehouse, number: int, content: dict, bulk: bool = False
    ):
        super().__init__(warehouse, number, content)
        self._options = _DELTA_ENCODING if bulk else {}

    def replace(self, table: str, df: DataFrame, part_by: Column | None = None) -> None:
        """Overwrite the table with `df`, creating it if it does not exist."""
        partitions = self._write(table, df, df.columns, part_by)
        entry = self._declare(table, df.schema)
        entry.schema, entry.parts = df.schema.jsonValue(), partitions

    def replace_in_passes(self, table: str, batches: Iterable[DataFrame]) -> None:
        """Overwrite the table with one or more batches, written sequentially."""
        first_df, *remaining_dfs = batches
        self.replace(table, first_df)
        for df in remaining_dfs:
            self.append(table, df)

    def append(self, table: str, df: DataFrame, part_by: Column | None = None) -> None:
        """Append `df` as new files, dropping extra columns. A new table takes `df`'s schema."""
        columns = self._accept(table, df.schema)
        self._add_parts(table, self._write(table, df, columns, part_by))

    def replace_parts(
        self, table: str, partitions: Iterable[str], df: DataFrame, part_by: Column
    ) -> None:
        """Overwrite the given partitions with `df`, clearing any that receive no rows."""
        if table in self:
            for name in partitions:
                self.tables[table].parts.pop(name, None)
        self.append(table, df, part_by)

    def replace_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Register a new directory as `name`, write it with `write_fn` and return its path.

        The files can be in any format.
        """
        self.tables[name] = TableEntry(
            None, {DEFAULT_PARTITION: [self._new_path(name)]}
        )
        (output_dir,) = self.folders(name)
        write_fn(output_dir)
        return output_dir

    def merge_into(self, table: str, staging_table: str) -> None:
        """Reassign all files of `staging_table` to `table` without copying any data."""
        self._accept(table, self.schema(staging_table))
        self._add_parts(table, self.tables.pop(staging_table).parts)

    def drop(self, table: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(table, None)

    def _write(
        self, table: str, df: DataFrame, columns: list[str], part_by: Column | None
    ) -> dict[str, list[str]]:
        path = self._new_path(table)
        output_dir = f"{self.warehouse.root}/{path}"
        if part_by is None:
            df.select(*columns).write.options(**self._options).parquet(output_dir)
            return {DEFAULT_PARTITION: [path]}
        output_df = df.select(
            *columns, to_partition_name(part_by).alias(_PARTITION_COLUMN)
        )
        output_df.write.options(**self._options).partitionBy(_PARTITION_COLUMN).parquet(
            output_dir
        )
        subdirs = self.warehouse.files.names(f"{output_dir}/{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{path}/{name}"]
            for name in subdirs
        }

    def _new_path(self, table: str) -> str:
        return self.warehouse.claim(table.replace(".", "/"))

    def _declare(self, table: str, schema: StructType) -> TableEntry:
        return self.tables.setdefault(table, TableEntry(schema.jsonValue()))

    def _accept(self, table: str, schema: StructType) -> list[str]:
        """Check that `schema` has every table column with the same type, and return their names."""
        self._declare(table, schema)
        table_schema = self.schema(table)
        missing = {c.simpleString() for c in table_schema} - {
            c.simpleString() for c in schema
        }
        if missing:
            raise TypeError(f"rows for {table} lack {', '.join(sorted(missing))}")
        return table_schema.names

    def _add_parts(self, table: str, partitions: dict[str, list[str]]) -> None:
        for name, paths in partitions.items():
            self.tables[table].parts.setdefault(name, []).extend(paths)


class Warehouse:
    """A directory of versioned tables. `root` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._claimed: set[str] = set()

    def current(self) -> Version:
        """Return the latest committed version."""
        return Version(self, *self._last_entry())

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def release(self, bulk: bool = False) -> Iterator[Release]:
        """Open a transaction for the next version, and commit it if the block succeeds.

        Scratch tables created inside the block are cleaned up on exit. Use `bulk` for tables much
        larger than their source: it enables delta encoding and does not retain shuffle files
        between actions.
        """
        release = Release(self, *self._last_entry(), bulk)
        initial_json = release.to_json()
        existing_paths = set(self._claimed)
        try:
            with scratch_scope(self.spark), (
                sparing_disk(self.spark) if bulk else nullcontext()
            ):
                yield release
        except Exception:
            self._discard(self._claimed - existing_paths)
            raise
        if release.to_json() != initial_json:
            self._publish(release)

    def claim(self, parent: str) -> str:
        """Allocate a new root-relative path under `parent`. Only such paths are ever deleted."""
        path = f"{parent}/{uuid4().hex}"
        self._claimed.add(path)
        return path

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a staging directory with `write_fn`, then rename it to `<root>/<name>/current`.

        Intended for tools that cannot read the commit log. Any previous export is renamed to a
        sibling directory, which is listed by `unused_folders`.
        """
        current_dir = f"{self.root}/{name}/current"
        staging_dir = f"{self.root}/{self.claim(name)}"
        write_fn(staging_dir)
        if self.files.exists(current_dir):
            self.files.rename_if_absent(
                current_dir, f"{self.root}/{name}/{uuid4().hex}"
            )
        if not self.files.rename_if_absent(staging_dir, current_dir):
            raise ConcurrentPublishError(f"{current_dir} was written by someone else")
        return current_dir

    def discard_superseded(self) -> None:
        """Delete directories written by this instance that the current version does not reference.

        Directories from earlier runs are left to the owner's retention policy, since they may
        still have active readers.
        """
        self._discard(self._claimed - self._paths_in_use())

    def unused_folders(self) -> list[str]:
        """List the directories from any run that the current version does not reference."""
        write_id_glob = "[0-9a-f]" * 32
        all_paths = [
            "/".join(path.split("/")[-depth - 1 :])
            for depth in (1, 2)
            for path in self.files.paths(f"{self.root}{'/*' * depth}/{write_id_glob}")
        ]
        return [
            f"{self.root}/{path}"
            for path in sorted(set(all_paths) - self._paths_in_use())
        ]

    def _paths_in_use(self) -> set[str]:
        return {
            path.partition(f"/{_PARTITION_COLUMN}=")[0]
            for entry in self.current().tables.values()
            for paths in entry.parts.values()
            for path in paths
        }

    def _discard(self, paths: set[str]) -> None:
        for path in paths:
            self.files.delete(f"{self.root}/{path}")
        self._claimed -= paths

    def _last_entry(self) -> tuple[int, dict]:
        name = self.files.last_name(f"{self.root}/_log/*.json")
        if name is None:
            return 0, {}
        content = json.loads(self.files.read_text(f"{self.root}/_log/{name}"))
        return int(name.removesuffix(".json")), content

    def _publish(self, release: Release) -> None:
        temp_path = f"{self.root}/_log/{uuid4().hex}.draft"
        self.files.write_text(temp_path, release.to_json())
        commit_path = f"{self.root}/_log/{release.number + 1:012d}.json"
        if not self.files.rename_if_absent(temp_path, commit_path):
            raise ConcurrentPublishError(f"{commit_path} was written by someone else")
