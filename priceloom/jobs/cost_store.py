"""The stored cost table and the job that merges sellers' edits into it."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.costs import (
    accepted_edits,
    apply_edits,
    rejected_edits,
    unit_costs,
)
from priceloom.sources.tables import Tables
from priceloom.storage.tables import TableGroup

MERGED_COSTS = "product_costs"
INITIAL_COSTS = "initial_costs"
ACCEPTED_EDITS = "accepted_edits"
REJECTED_EDITS = "refused_edits"


class CostStore:
    """Unit costs stored at ``path``. Falls back to the costs in ``initial`` until the first merge."""

    def __init__(self, spark: SparkSession, path: str, initial: Tables):
        self.tables = TableGroup(spark, path)
        self._initial = initial

    def costs(self) -> DataFrame:
        """Return the current costs, with all merged edits applied."""
        return (
            self.tables[MERGED_COSTS]
            if MERGED_COSTS in self.tables
            else self._initial[MERGED_COSTS]
        )

    def merge(self, cost_edits: DataFrame) -> DataFrame:
        """Merge a batch of edits, quarantine those that identify no product, and return the merged costs.

        The edit history is stored with the costs, so late or duplicate edits give the same result as if all
        edits had arrived in one batch.
        """
        base_costs = (
            self.tables[INITIAL_COSTS]
            if INITIAL_COSTS in self.tables
            else unit_costs(self.costs())
        )
        edit_logs = {
            ACCEPTED_EDITS: accepted_edits(cost_edits),
            REJECTED_EDITS: rejected_edits(cost_edits),
        }
        if INITIAL_COSTS in self.tables:
            new_rows = {
                name: edits.join(self.tables[name], "edit_id", "left_anti")
                for name, edits in edit_logs.items()
            }
            cost_edits = cost_edits.unionByName(self.tables[ACCEPTED_EDITS])
        else:
            new_rows = edit_logs | {INITIAL_COSTS: base_costs}
        self.tables.commit(
            replaced={MERGED_COSTS: apply_edits(base_costs, cost_edits)},
            appended=new_rows,
        )
        return self.costs()
