"""Cluster utilities for shipping code to executors and materializing intermediate results."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from priceloom.storage.folders import Folder
from priceloom.storage.scratch import Materializer, ScratchSpace, new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[2]
_ROWS_PER_FILE = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python tasks can import it even if it is not installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    target = Folder(spark, f"{new_scratch_path(spark, 'library')}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def broadcast_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast ``value`` to the Python workers. Its size must not depend on the data."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def stored(frame: DataFrame) -> DataFrame:
    """Eagerly materialize ``frame`` and read it back, so that it outlives the scratch space it was computed from."""
    return ScratchSpace(frame.sparkSession).keep(frame)


def with_compaction(materialize: Materializer, num_rows: int) -> Materializer:
    """Wrap ``materialize`` to repartition narrow tables of about ``num_rows`` rows first.

    They would otherwise inherit the corpus's partitioning and be written as many small files.
    """

    def compact_and_materialize(frame: DataFrame) -> DataFrame:
        parallelism = frame.sparkSession.sparkContext.defaultParallelism
        return materialize(
            frame.repartition(max(parallelism, num_rows // _ROWS_PER_FILE))
        )

    return compact_and_materialize
