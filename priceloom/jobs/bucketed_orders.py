"""Order lines bucketed by product, so that costs can be joined without shuffling the lines.

The cost table grows with the number of products. Once it is too large to broadcast, a join with unbucketed files
shuffles every line on every run. Here the lines are shuffled once, at write time. A join then only shuffles the costs
into the same buckets, so cost updates are picked up without shuffling the lines again.

Skewed products that would overload a bucket are split across several ``salt`` values, with costs replicated for each.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from priceloom.functions.formulas import day
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.operators.costs import HAS_COMPLETE_COSTS, COST_COLUMNS
from priceloom.operators.orders import line_economics, valid_orders
from priceloom.sources.tables import conform_to_schema
from priceloom.storage import catalog
from priceloom.storage.layouts import Layout, get_int_conf
from priceloom.storage.tables import TableGroup

_BUCKET_KEY = (*PRODUCT_KEY, "salt")
_PRODUCT_HASH = f"xxhash64({', '.join(PRODUCT_KEY)})"
# Products are salted into splits small enough that at least this many fit in an average bucket.
_SPLITS_PER_BUCKET = 8


class BucketedOrders:
    """Daily batches of order lines under ``path``, with the bucket count set by ``spark.priceloom.productBuckets``."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TableGroup(spark, path)
        num_buckets = get_int_conf(spark, "productBuckets", 16)
        self._lines = self._tables.table(
            "lines", Layout("delivered_on", _BUCKET_KEY, buckets=num_buckets)
        )
        self._spreads = self._tables.table("spreads")

    def add(self, order_lines: DataFrame, delivered_on: date) -> None:
        """Write one day's batch, overwriting that day's partition. Other partitions are neither read nor written."""
        lines = derive_columns(
            conform_to_schema(order_lines, "order_lines"),
            product_hash=_PRODUCT_HASH,
            delivered_on=day(delivered_on),
        )
        rows_per_split = max(
            1.0, lines.count() / (_SPLITS_PER_BUCKET * self._lines.layout.buckets)
        )
        salt_counts = aggregate_by(
            lines, ["product_hash"], salts=f"int(ceil(count(*) / {rows_per_split}D))"
        ).where("salts > 1")
        if self._spreads.exists():
            salt_counts = aggregate_by(
                salt_counts.union(self._spreads.read()),
                ["product_hash"],
                salts="max(salts)",
            )
        with self._tables.together():
            self._spreads.replace(salt_counts)
            salted = derive_columns(
                self._with_salts(lines), salt="int(pmod(xxhash64(id), salts))"
            )
            self._lines.replace(
                salted.drop("product_hash", "salts"), [delivered_on.isoformat()]
            )

    def lines(self) -> DataFrame:
        """Read all lines through the catalog, so that Spark can use the bucketing metadata."""
        return self._tables.spark.table(catalog.register_snapshot(self._lines))

    def order_economics(self, unit_costs: DataFrame) -> DataFrame:
        """Compute revenue, marketplace fee and profit before ads for every valid line, using ``unit_costs``."""
        costs_with_salts = self._with_salts(
            derive_columns(unit_costs, product_hash=_PRODUCT_HASH)
        )
        replicated_costs = costs_with_salts.selectExpr(
            *PRODUCT_KEY, "explode(sequence(0, salts - 1)) AS salt", *COST_COLUMNS
        )
        # Each bucket has far fewer cost rows than lines. A shuffled hash join also avoids sorting the lines.
        lines_with_costs = valid_orders(self.lines()).join(
            replicated_costs.hint("shuffle_hash"), list(_BUCKET_KEY), "left"
        )
        return line_economics(
            derive_columns(lines_with_costs, has_complete_costs=HAS_COMPLETE_COSTS)
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: regardless of its size, a batch salts fewer products than there are splits across all buckets.
        joined = df.join(broadcast(self._spreads.read()), "product_hash", "left")
        return derive_columns(joined, salts="coalesce(salts, 1)")
