"""Register a warehouse's published tables as external tables in the Spark catalog.

Dropping an external table leaves its files in place, but dropping a schema deletes its directory.
Each schema is therefore located in a new, empty scratch directory.
"""

from hashlib import sha256

from pyspark.sql import DataFrame

from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.warehouse import Version, Warehouse

_FOLDER_PROPERTY = "_folder"
_FOREIGN_KEY_PREFIX = "references."


class Catalog:
    """Maps warehouse namespaces to Spark catalog schemas.

    Schema names include a hash of the warehouse root to avoid collisions between warehouses.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._prefix = f"tallystar_{sha256(warehouse.root.encode()).hexdigest()[:16]}"

    def schema_name(self, namespace: str) -> str:
        return f"{self._prefix}_{namespace}" if namespace else self._prefix

    def table_name(self, table: str) -> str:
        namespace, _, name = table.rpartition(".")
        return f"{self.schema_name(namespace)}.`{name}`"

    def has_namespace(self, namespace: str) -> bool:
        return self.spark.catalog.databaseExists(self.schema_name(namespace))

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(table))

    def holds_tables(self, namespace: str) -> bool:
        return bool(self._tables(self.schema_name(namespace)))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.table_name(table)).drop(_FOLDER_PROPERTY)

    def create_namespace(self, namespace: str) -> None:
        if not self.has_namespace(namespace):
            location = _quote_sql_string(new_scratch_path(self.spark, "schema"))
            self.spark.sql(
                f"CREATE SCHEMA {self.schema_name(namespace)} LOCATION {location}"
            )

    def register(self, version: Version, table: str) -> None:
        """Sync a table's catalog entry with `version`, adding one partition per data directory.

        The entry is dropped if `version` does not contain the table.
        """
        qualified_name = self.table_name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        if table not in version:
            return
        # Use an absolute path: Spark would resolve a relative one against the schema location.
        (root,) = self.warehouse.files.paths(self.warehouse.root)
        columns_ddl = version.schema(table).toNullable().toDDL()
        table_dir = table.replace(".", "/")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}, {_FOLDER_PROPERTY} int) USING parquet "
            f"PARTITIONED BY ({_FOLDER_PROPERTY}) LOCATION {_quote_sql_string(f'{root}/{table_dir}')}"
        )
        paths = [
            root + path.removeprefix(self.warehouse.root)
            for path in version.folders(table)
        ]
        partition_specs = [
            f"PARTITION ({_FOLDER_PROPERTY} = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in enumerate(paths)
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD {' '.join(partition_specs)}"
            )

    def declare_foreign_keys(
        self, table: str, parent_by_column: dict[str, str]
    ) -> None:
        """Store foreign keys as table properties, since Parquet tables do not support constraints."""
        properties = ", ".join(
            f"{_quote_sql_string(_FOREIGN_KEY_PREFIX + column)} = {_quote_sql_string(parent)}"
            for column, parent in parent_by_column.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.table_name(table)} SET TBLPROPERTIES ({properties})"
        )

    def drop_foreign_keys(self, table: str) -> None:
        qualified_name = self.table_name(table)
        if self.has_table(table) and (
            keys := ", ".join(
                map(_quote_sql_string, self._foreign_keys(qualified_name))
            )
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} UNSET TBLPROPERTIES ({keys})")

    def drop_tables(self, *tables: str) -> None:
        """Drop the given tables in order, skipping any that do not exist.

        Raises ValueError before dropping anything if a foreign key references one of them.
        """
        for qualified_name in self._tables(f"{self._prefix}*"):
            if referenced_tables := set(tables) & set(
                self._foreign_keys(qualified_name).values()
            ):
                raise ValueError(
                    f"cannot drop {min(referenced_tables)}: {qualified_name} has a foreign key to it"
                )
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(table)}")

    def drop_namespace(self, namespace: str) -> None:
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.schema_name(namespace)} RESTRICT")

    def _tables(self, schema_pattern: str) -> list[str]:
        return [
            f"{schema}.`{row.tableName}`"
            for (schema,) in self.spark.sql(
                f"SHOW SCHEMAS LIKE {_quote_sql_string(schema_pattern)}"
            ).collect()
            for row in self.spark.sql(f"SHOW TABLES IN {schema}").collect()
            if not row.isTemporary
        ]

    def _foreign_keys(self, qualified_name: str) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        return {
            key: value
            for key, value in properties
            if key.startswith(_FOREIGN_KEY_PREFIX)
        }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
