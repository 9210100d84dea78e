"""Stored tables with atomic full and partial overwrites, so readers never see an incomplete write."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from priceloom.functions.frames import derive_columns
from priceloom.functions.joins import lookup_join
from priceloom.session import run_concurrently
from priceloom.storage.commits import Commits
from priceloom.storage.folders import Folder
from priceloom.storage.layouts import SINGLE_PARTITION, Layout


class StoredTable:
    """A Parquet table. ``layout`` is only used to create it, and ``commits`` is its group's commit log, if any."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        commits: Commits | None = None,
    ):
        self.spark = spark
        self.path = path
        self.root = Folder(spark, path)
        self._commits = commits or Commits(spark, path)
        self._name = self.root.path.removeprefix(self._commits.root.path).lstrip("/")
        self.layout = Layout(**self._state["layout"]) if self.exists() else layout

    def exists(self) -> bool:
        return bool(self._state)

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return StructType.fromJson(self._state["schema"])

    @property
    def version(self) -> int:
        """The table version, incremented on every change."""
        return self._state.get("version", 0)

    @property
    def folders(self) -> dict[str, list[str]]:
        """The current data directories of each partition, relative to the table root."""
        return self._state.get("folders", {})

    @property
    def partitions(self) -> list[str]:
        """Names of all written partitions, including empty ones."""
        return sorted(self.folders)

    @property
    def has_tombstones(self) -> bool:
        """Whether the data files contain soft-deleted rows, which only :meth:`read` filters out."""
        return bool(self._deletions)

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest JSON metadata value committed under ``name`` as part of a write."""
        return self._state.get("notes", {}).get(name, default)

    def fragmented(self, writes: int) -> list[str]:
        """Return the partitions whose data is spread over at least ``writes`` separate writes."""
        return [
            name for name, folders in self.folders.items() if len(folders) >= writes
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition names for ``rows``. Layouts have few partitions, so collecting them is safe."""
        partitions_df = rows.selectExpr(f"string({self.layout.partition})").distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions. Later writes do not affect the result."""
        selected_partitions = self.partitions if partitions is None else partitions
        folders = [
            folder
            for name in selected_partitions
            for folder in self.folders.get(name, [])
        ]
        if not self._deletions:
            return self._scan(self.schema, folders)
        df = self._scan(self.schema.add("_epoch", "integer"), folders)
        is_deleted = expr("id = _deleted_id AND coalesce(_epoch, 0) <= _deleted_in")
        return df.join(self._tombstones(), is_deleted, "left_anti").drop("_epoch")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        with self._commits.lock:
            if not self.exists():
                self._update(schema=schema.jsonValue(), folders={})

    def replace(
        self, rows: DataFrame, partitions: Iterable[str] | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which must cover all of ``rows``."""
        if partitions is None:
            folders = {
                name: [folder]
                for name, folder in self.layout.write(rows, self.root).items()
            }
            with self._commits.lock:
                self._update(
                    notes, schema=rows.schema.jsonValue(), folders=folders, deletions=[]
                )
            return
        written_dirs = self._write(rows)
        replaced = set(partitions)
        if unexpected_partitions := written_dirs.keys() - replaced:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        self._add(rows.schema, written_dirs, replaced, notes)

    def append(
        self, rows: DataFrame, replacing: Iterable[str] = (), **notes: Any
    ) -> None:
        """Append ``rows`` without rewriting existing data. Partitions in ``replacing`` are overwritten instead."""
        self._add(rows.schema, self._write(rows), replacing, notes)

    def replace_groups(self, groups: DataFrame, rows: DataFrame, **notes: Any) -> None:
        """Replace the stored rows whose keys are in ``groups`` with ``rows``. A group may end up empty."""
        affected_partitions = self.partitions_of(groups)
        unchanged_df = lookup_join(
            self.read(affected_partitions), groups, groups.columns, "left_anti"
        )
        self.replace(rows.unionByName(unchanged_df), affected_partitions, **notes)

    def delete(self, ids_df: DataFrame) -> None:
        """Soft-delete the rows whose ``id`` is in ``ids_df`` by writing tombstones, which are applied on read.

        Each delete ends an epoch. Rows record the epoch they were written in, so a deleted id can be reused.
        """
        tombstones_df = ids_df.selectExpr(
            "id AS _deleted_id", f"{len(self._deletions)} AS _deleted_in"
        )
        written_dirs = Layout().write(
            tombstones_df.to(self._tombstone_schema), self.root
        )
        with self._commits.lock:
            self._update(deletions=[*self._deletions, written_dirs[SINGLE_PARTITION]])

    def purge(self, deleted_share: float) -> None:
        """Rewrite the table without soft-deleted rows if they make up at least ``deleted_share`` of the rows on disk."""
        if self._deletions:
            on_disk_df = self._scan(
                self.schema,
                [folder for folders in self.folders.values() for folder in folders],
            )
            if self._tombstones().count() >= deleted_share * on_disk_df.count():
                self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the data directories that the current table version does not reference."""
        referenced_dirs = {
            *self._deletions,
            *(folder for folders in self.folders.values() for folder in folders),
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced_dirs}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in (self.root / parent).names():
                folder = f"{parent}/{name}"
                if folder in referenced_parents:
                    yield from find_unreferenced(folder)
                elif folder not in referenced_dirs:
                    yield (self.root / folder).path

        return list(find_unreferenced("data"))

    @property
    def _state(self) -> dict:
        return self._commits.current.get(self._name, {})

    @property
    def _deletions(self) -> list[str]:
        return self._state.get("deletions", [])

    @property
    def _tombstone_schema(self) -> StructType:
        return (
            StructType()
            .add("_deleted_id", self.schema["id"].dataType)
            .add("_deleted_in", "integer")
        )

    def _tombstones(self) -> DataFrame:
        return self._scan(self._tombstone_schema, self._deletions)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *((self.root / folder).path for folder in folders)
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        epoch = len(self._deletions)
        return self.layout.write(
            derive_columns(rows, _epoch=str(epoch)) if epoch else rows, self.root
        )

    def _add(
        self,
        schema: StructType,
        written_dirs: dict[str, str],
        replaced: Iterable[str],
        notes: dict,
    ) -> None:
        with self._commits.lock:
            folders = self.folders | {name: [] for name in replaced}
            folders |= {
                name: [*folders.get(name, []), folder]
                for name, folder in written_dirs.items()
            }
            self._update(notes, schema=schema.jsonValue(), folders=folders)

    def _update(self, notes: dict | None = None, **changes: Any) -> None:
        merged_notes = self._state.get("notes", {}) | (notes or {})
        changes |= {
            "layout": vars(self.layout),
            "version": self.version + 1,
            "notes": merged_notes,
        }
        self._commits.update(self._name, self._state | changes)


class TableGroup:
    """Related tables that share a commit log, so they can be updated in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Commits(spark, path)

    def __iter__(self) -> Iterator[str]:
        return iter(self._commits.current)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str, layout: Layout = Layout()) -> StoredTable:
        """Return the named table, which may not exist yet."""
        return StoredTable(
            self.spark, (self._commits.root / name).path, layout, self._commits
        )

    def together(self) -> AbstractContextManager[None]:
        """Return a transaction context that atomically commits all changes to the group's tables on exit."""
        return self._commits.together()

    def create_missing(
        self, names: Iterable[str], get_initial_df: Callable[[str], DataFrame]
    ) -> None:
        """Create any missing tables from ``get_initial_df``, leaving existing tables unchanged."""
        self.replace({name: get_initial_df(name) for name in names if name not in self})

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Give the named tables these rows instead of their present ones."""
        self.commit(replaced=tables, appended={})

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to the named tables without rewriting existing data."""
        self.commit(replaced={}, appended=tables)

    def commit(
        self, replaced: Mapping[str, DataFrame], appended: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite the ``replaced`` tables and append to the ``appended`` tables in one atomic commit."""
        conformed_dfs = {
            name: df.to(self[name].schema) if name in self else df
            for name, df in appended.items()
        }
        with self.together():
            run_concurrently(
                self.spark,
                *(
                    partial(self.table(name).replace, df)
                    for name, df in replaced.items()
                ),
                *(
                    partial(self.table(name).append, df)
                    for name, df in conformed_dfs.items()
                ),
            )


def list_unreferenced_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the unreferenced data directories of all tables and groups at or under ``path``.

    Readers may still be using them and a running job may be about to commit one, so removing them
    is left to the owner's retention policy.
    """
    root = Folder(spark, path)
    group = TableGroup(spark, path)
    children = (
        root / name
        for name in root.names()
        if name not in (*group, "checkpoint", "commits", "data")
    )
    nested_dirs = (
        dir_path
        for child in children
        if not child.is_file()
        for dir_path in list_unreferenced_dirs(spark, child.path)
    )
    return [
        *(dir_path for name in group for dir_path in group.table(name).superseded()),
        *nested_dirs,
    ]
