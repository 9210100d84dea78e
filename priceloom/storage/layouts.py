"""Physical layout of stored tables: partitioning, bucketing, sort order and row groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from priceloom.functions.frames import derive_columns
from priceloom.storage.folders import Folder

# Partition name used for unpartitioned tables.
SINGLE_PARTITION = "all"
# Each range of 2**_ID_RANGE_BITS consecutive ids shares a bucket, so changes to recent rows touch few buckets.
_ID_RANGE_BITS = 20


@dataclass(frozen=True)
class Layout:
    """A table layout, partitioned by the low-cardinality SQL expression ``partition`` and sorted by ``order``.

    If ``lookup_keys`` is set, row groups are small and have Bloom filters on those columns. If ``buckets`` is set,
    each partition is written as that many Spark buckets on the ``order`` columns.
    """

    partition: str | None = None
    order: Sequence[str] = ()
    lookup_keys: Sequence[str] = ()
    buckets: int = 0

    @classmethod
    def by_seller(
        cls, spark: SparkSession, order: Sequence[str], lookup_keys: Sequence[str] = ()
    ) -> "Layout":
        """Hash buckets of sellers, as many as ``spark.priceloom.sellerBuckets`` says."""
        return cls(
            f"pmod(xxhash64(user_id), {get_int_conf(spark, 'sellerBuckets', 16)})",
            order,
            lookup_keys,
        )

    @classmethod
    def by_week(
        cls, spark: SparkSession, column: str, order: Sequence[str]
    ) -> "Layout":
        """Partition by week, splitting each week into ``spark.priceloom.bucketsPerWeek`` seller hash buckets."""
        bucket_expr = (
            f"pmod(xxhash64(user_id), {get_int_conf(spark, 'bucketsPerWeek', 1)})"
        )
        return cls(f"concat(trunc({column}, 'WEEK'), '_', {bucket_expr})", order)

    @classmethod
    def by_id(cls, spark: SparkSession) -> "Layout":
        """Distribute id ranges round-robin over ``spark.priceloom.idBuckets`` buckets, optimized for id lookups."""
        return cls(
            f"pmod(shiftright(id, {_ID_RANGE_BITS}), {get_int_conf(spark, 'idBuckets', 64)})",
            ["id"],
            ["id"],
        )

    def write(self, rows: DataFrame, root: Folder) -> dict[str, str]:
        """Write ``rows`` to a new directory under ``root`` and return each partition's path relative to ``root``."""
        data_dir = f"data/{uuid4().hex}"
        target = root / data_dir
        if self.partition is None:
            rows.write.parquet(target.path)
            return {SINGLE_PARTITION: data_dir}
        with_partition_df = derive_columns(rows, part=self.partition)
        if self.buckets:
            self._write_buckets(with_partition_df, target)
        else:
            # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
            sorted_df = with_partition_df.hint(
                "rebalance", "part"
            ).sortWithinPartitions("part", *self.order)
            writer = sorted_df.write.options(**self._options(rows.sparkSession))
            writer.parquet(target.path, partitionBy="part", compression="zstd")
        return {
            name.removeprefix("part="): f"{data_dir}/{name}" for name in target.names()
        }

    def _write_buckets(self, rows: DataFrame, target: Folder) -> None:
        # Spark only supports bucketed writes to catalog tables. This one is external, so dropping it keeps its files.
        temp_table = f"priceloom_buckets_{uuid4().hex}"
        writer = rows.repartition(self.buckets, *self.order).write.bucketBy(
            self.buckets, *self.order
        )
        writer.sortBy(*self.order).saveAsTable(
            temp_table, "parquet", partitionBy="part", path=target.qualified()
        )
        rows.sparkSession.sql(f"DROP TABLE {temp_table}")

    def _options(self, spark: SparkSession) -> dict[str, int]:
        if not self.lookup_keys:
            return {}
        row_group_rows = get_int_conf(spark, "rowGroupRows", 1 << 16)
        bloom_options = {
            f"parquet.bloom.filter.expected.ndv#{column}": row_group_rows
            for column in self.lookup_keys
        }
        return bloom_options | {"parquet.block.row.count.limit": row_group_rows}


def get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    """Return the session config ``spark.priceloom.<name>`` as an integer."""
    return int(spark.conf.get(f"spark.priceloom.{name}", str(default)))
