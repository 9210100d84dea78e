"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from priceloom.storage.folders import Folder

# Materialization strategy for a reused DataFrame: :func:`materialize`, :meth:`Scratch.keep` or :func:`lazily`.
Materializer = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are never read again, and they can be as large as the input.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the ``spark.checkpoint.dir`` directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/priceloom-{sc.applicationId}/{prefix}-{uuid4().hex}"


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="priceloom-")


def lazily(frame: DataFrame) -> DataFrame:
    """Return ``frame`` without materializing it, so it is recomputed on every use."""
    return frame


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` and read it back. The files are kept until Spark exits, as lazy results may depend on them."""
    return Scratch(frame.sparkSession).keep(frame)


class Scratch:
    """A temporary directory for intermediate results, deleted when its ``with`` block ends or when Spark exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, "scratch"))

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet and read it back."""
        path = (self._folder / uuid4().hex).path
        frame.write.parquet(path, compression="zstd")
        self._folder.remove_at_exit()
        return self._spark.read.schema(frame.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


class ScratchSpace(Scratch):
    """Scratch space for large sequential steps, which cleans up shuffle files after each step."""

    def keep(self, frame: DataFrame) -> DataFrame:
        with frugally(frame.sparkSession):
            return super().keep(frame)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to clean up shuffle files after each write and compress Parquet with zstd."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    for key, value in _LOW_DISK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
