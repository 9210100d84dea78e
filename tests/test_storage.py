"""Tests for atomic writes to stored tables."""

from pathlib import Path

import pytest

from priceloom.storage import catalog
from priceloom.storage.folders import Folder
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Scratch, new_scratch_path, materialize
from priceloom.storage.tables import StoredTable, TableGroup, list_unreferenced_dirs
from tests.comparison import assert_same_rows

PARITY_LAYOUT = Layout("id % 2", ["id"])


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), PARITY_LAYOUT)
    stored_table.replace(spark.range(4))
    return stored_table


def test_replace_publishes_new_snapshot_without_affecting_existing_readers(
    spark, table
):
    previous_df = table.read()
    table.replace(spark.range(10, 11))
    assert ids(StoredTable(spark, table.path).read()) == [10]
    assert ids(previous_df) == [0, 1, 2, 3]
    (old_dir,) = list_unreferenced_dirs(spark, table.path)
    assert all(old_dir in file for file in previous_df.inputFiles())


def test_replace_groups_rewrites_only_affected_partitions(spark, table):
    even_files = table.read(["0"]).inputFiles()
    table.replace_groups(spark.range(3, 8, 2), spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 2, 5]
    assert table.read(["0"]).inputFiles() == even_files
    assert [
        Path(directory).name for directory in list_unreferenced_dirs(spark, table.path)
    ] == ["part=1"]


def test_append_keeps_existing_files_until_compaction(spark, table):
    original_files = set(table.read().inputFiles())
    table.append(spark.range(5, 6), batch=1)
    assert original_files < set(table.read().inputFiles())
    assert table.fragmented(writes=2) == ["1"]
    table.append(table.read(["1"]).union(spark.range(6, 8)), replacing=["1"])
    assert (ids(table.read()), table.fragmented(writes=2), table.note("batch")) == (
        [0, 1, 2, 3, 5, 6, 7],
        ["0"],
        1,
    )


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(spark.range(2), ["0"])


def test_empty_table_preserves_schema(spark, table):
    table.replace(spark.range(0))
    assert_same_rows(table.read(), spark.range(0))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_transaction_isolates_writes_and_rolls_back_on_error(spark, tmp_path):
    group = TableGroup(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), group.together():
        group.table("a", PARITY_LAYOUT).replace(spark.range(2))
        assert ids(group["a"]) == [0, 1] and "a" not in TableGroup(spark, str(tmp_path))
        raise ZeroDivisionError
    assert "a" not in group and "a" not in TableGroup(spark, str(tmp_path))


def test_tombstones_hide_deleted_rows_and_allow_id_reuse(spark, table):
    original_files = set(table.read().inputFiles())
    table.delete(spark.range(1, 2))
    assert ids(table.read()) == [0, 2, 3]
    table.append(spark.range(1, 2))
    table.delete(spark.range(2, 3))
    table.purge(deleted_share=0.5)
    assert ids(StoredTable(spark, table.path).read()) == [0, 1, 3]
    assert original_files < set(
        table.read().inputFiles()
    ) and not list_unreferenced_dirs(spark, table.path)
    with pytest.raises(ValueError, match="deleted rows"):
        catalog.register_snapshot(table)

    table.delete(spark.range(1, 2))
    table.purge(deleted_share=0.5)
    assert (
        ids(table.read())
        == ids(spark.read.parquet(*table.read().inputFiles()))
        == [0, 3]
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        (scratch_file,) = scratch.keep(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert str(Path(new_scratch_path(spark, "other")).parent) in scratch_file
    assert not Folder(spark, scratch_file).exists()
    assert ids(materialized_df) == [0, 1, 2]
