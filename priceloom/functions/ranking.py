"""Running totals, rankings and row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.formulas import over
from priceloom.functions.frames import derive_columns, aggregate_by
from priceloom.storage.scratch import materialize

_NUM_SHARDS = 4096


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **measures: str
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` columns for each measure within each ``group_by`` group.

    ``order_by`` holds ascending sort expressions that must leave no ties. Rows are range-partitioned, so a large
    group spans many partitions; each computes a local running sum and adds the totals of the preceding ones.
    Range bounds are sampled, so the partitions are materialized to keep them stable.
    """
    repartitioned = df.repartitionByRange(*group_by, *map(F.expr, order_by))
    materialized = materialize(
        derive_columns(repartitioned, _slice="spark_partition_id()")
    )
    partition_key = (*group_by, "_slice")
    preceding_window = over(
        group_by, "_slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    running_window = over(
        partition_key, ", ".join(order_by), "ROWS UNBOUNDED PRECEDING"
    )

    subtotals = aggregate_by(
        materialized,
        partition_key,
        **{name: f"sum({expr})" for name, expr in measures.items()},
    )
    offsets = subtotals.selectExpr(
        *partition_key,
        *(
            f"coalesce(sum({name}) {preceding_window}, 0) AS running_{name}"
            for name in measures
        ),
        *(f"sum({name}) {over(group_by)} AS total_{name}" for name in measures),
    )
    running_exprs = {
        f"running_{name}": f"running_{name} + sum({expr}) {running_window}"
        for name, expr in measures.items()
    }
    return derive_columns(
        materialized.join(offsets, list(partition_key)), **running_exprs
    ).drop("_slice")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    limit: int,
    measure: str,
    shard_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank (``place``) and the whole group's ``total``.

    Each group is first hash-sharded on the ``shard_by`` column, then the per-shard top rows and subtotals are merged.
    """
    shard_key = (*group_by, "_shard")
    shard_ranked = derive_columns(
        derive_columns(df, _shard=f"pmod(xxhash64({shard_by}), {_NUM_SHARDS})"),
        _heat_place=f"row_number() {over(shard_key, order_by)}",
        _subtotal=f"sum({measure}) {over(shard_key)}",
    )
    group_ranked = derive_columns(
        shard_ranked.where(f"_heat_place <= {limit}"),
        place=f"row_number() {over(group_by, order_by)}",
        total=f"sum(if(_heat_place = 1, _subtotal, 0)) {over(group_by)}",
    )
    return group_ranked.where(f"place <= {limit}").drop(
        "_shard", "_heat_place", "_subtotal"
    )


def with_surrogate_ids(df: DataFrame, keys: Sequence[str], after: int) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``after``. ``keys`` must uniquely identify a row.

    Rows are numbered within hash shards and the ids are interleaved, which leaves gaps but avoids a global sort.
    The ids are deterministic across task retries.
    """
    key_columns = ", ".join(keys)
    sharded = derive_columns(df, _shard=f"pmod(xxhash64({key_columns}), {_NUM_SHARDS})")
    row_index = f"bigint(row_number() {over(['_shard'], key_columns)} - 1)"
    return derive_columns(
        sharded, id=f"{after}L + 1 + _shard + {_NUM_SHARDS} * {row_index}"
    ).drop("_shard")
