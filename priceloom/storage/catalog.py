"""Register stored tables in the Spark catalog, which is shared across sessions and, with a metastore, applications.

Each snapshot is registered as an immutable external table, so no session can cache a stale file listing
for it. The catalog holds only metadata: creating or dropping an entry does not modify any data files.
"""

import json
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from priceloom.storage.folders import Folder
from priceloom.storage.tables import StoredTable

SNAPSHOT_DATABASE = "priceloom_copies"
# Number of snapshots to keep registered per table, so in-flight queries can still resolve older ones.
_MAX_REGISTERED_SNAPSHOTS = 8


def register_snapshot(table: StoredTable) -> str:
    """Register a partitioned table's current snapshot, including its bucket spec, and return the qualified name."""
    if table.has_tombstones:
        raise ValueError(
            f"purge {table.path} first, or the catalog would serve its deleted rows"
        )
    spark = table.spark
    layout = table.layout
    table_id = _hash_values(table.root.qualified())
    snapshot_name = f"copy_{table_id}_{table.version:012d}_{_hash_values(table.schema.json(), table.folders)}"
    qualified_name = f"{SNAPSHOT_DATABASE}.{snapshot_name}"
    bucket_columns = ", ".join(layout.order)
    bucket_clause = (
        f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {layout.buckets} BUCKETS"
        if layout.buckets
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SNAPSHOT_DATABASE}")
    root = table.root.qualified()
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toNullable().toDDL()}, part STRING, piece INT)
            USING parquet PARTITIONED BY (part, piece) {bucket_clause} LOCATION {_quote_sql_string(root)}"""
    )
    partition_specs = [
        f"PARTITION (part = {_quote_sql_string(partition)}, piece = {folder_index}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"
        for partition, folders in table.folders.items()
        for folder_index, folder in enumerate(folders)
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

    registered_snapshots = {
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES IN {SNAPSHOT_DATABASE} LIKE 'copy_{table_id}_*'"
        ).collect()
    }
    for expired_snapshot in sorted(
        registered_snapshots - {snapshot_name}, reverse=True
    )[_MAX_REGISTERED_SNAPSHOTS - 1 :]:
        spark.sql(f"DROP TABLE IF EXISTS {SNAPSHOT_DATABASE}.{expired_snapshot}")
    return qualified_name


class ServingViews:
    """Views over the group of tables at ``path`` that switch to new snapshots atomically.

    The catalog can only update one view at a time, so the public views stay fixed and select from a single
    *switch* view, a union of the current snapshots. Spark prunes the union branches that a query does not need.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._switch = f"{SNAPSHOT_DATABASE}.switch_{_hash_values(Folder(spark, path).qualified())}"

    def exist(self) -> bool:
        return self.spark.catalog.databaseExists(
            SNAPSHOT_DATABASE
        ) and self.spark.catalog.tableExists(self._switch)

    def switch_to(self, tables: Mapping[str, StoredTable]) -> None:
        """Atomically point the switch view at the current snapshots of ``tables``."""
        fields = [
            (name, field) for name, table in tables.items() for field in table.schema
        ]
        branches = []
        for branch_name, table in tables.items():
            columns = (
                f"CAST({field.name if name == branch_name else 'NULL'} AS {field.dataType.simpleString()}) "
                f"AS {name}__{field.name}"
                for name, field in fields
            )
            # Always true, but lets Spark prune partitions when a query filters on the partition expression's column.
            partition_predicate = f"part = string({table.layout.partition})"
            branches.append(
                f"SELECT '{branch_name}' AS served, {', '.join(columns)} FROM {register_snapshot(table)} WHERE {partition_predicate}"
            )
        self.spark.sql(
            f"{'ALTER' if self.exist() else 'CREATE'} VIEW {self._switch} AS {' UNION ALL '.join(branches)}"
        )

    def define(self, view_name: str, table_name: str, columns: list[str]) -> None:
        """Create or alter ``view_name`` to select ``columns`` from the currently served snapshot of ``table_name``."""
        select_list = ", ".join(
            f"{table_name}__{column} AS {column}" for column in columns
        )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {view_name} AS SELECT {select_list} FROM {self._switch} WHERE served = '{table_name}'"
        )


def _hash_values(*values: object) -> str:
    return sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:16]


def _quote_sql_string(text: str) -> str:
    return "'" + "".join(f"\\{char}" if char in "\\'{" else char for char in text) + "'"
