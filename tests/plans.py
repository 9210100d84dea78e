"""Helpers for inspecting Spark query plans, execution metrics and output files."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Simulate large inputs with a few thousand rows: disable broadcast joins and spread the work across tasks.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def collect_scan_metrics(df: DataFrame, path: str) -> list[dict]:
    """Execute ``df`` and return ``files``, ``rows`` and ancestor operators (``above``) for each scan under ``path``."""

    def walk_plan(node, ancestors: list[str]) -> Iterator[dict]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan(), ancestors)
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan(), ancestors)
        elif (
            node_type == "FileSourceScanExec"
            and path in node.relation().location().rootPaths().toString()
        ):
            num_files, num_rows = (
                node.metrics().apply(name).value()
                for name in ("numFiles", "numOutputRows")
            )
            yield {"files": num_files, "rows": num_rows, "above": ancestors}
        for i in range(node.children().size()):
            yield from walk_plan(
                node.children().apply(i), [*ancestors, node.nodeName()]
            )

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan(), []))


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def walk_plan(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_rows_on_disk(path: Path | str) -> int:
    """Count the rows in all Parquet files under ``path``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*.parquet")
    )
