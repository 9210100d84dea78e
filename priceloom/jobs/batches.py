"""The history of scored price points, stored as one batch per date."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceloom.analytics import Analytics
from priceloom.functions.formulas import utc_midnight, utc_date
from priceloom.functions.frames import derive_columns
from priceloom.functions.keys import PRODUCT_KEY
from priceloom.functions.ranking import with_surrogate_ids
from priceloom.operators.ledger import compact_ledger_entries
from priceloom.plans.history import get_latest_records, price_point_records
from priceloom.session import run_concurrently
from priceloom.storage.layouts import Layout
from priceloom.storage.scratch import Scratch
from priceloom.storage.tables import StoredTable

# Each date has a reserved id range of this size, so batches can assign ids independently.
_IDS_PER_DATE = 10**12
_PRICE_POINT_KEY = (*PRODUCT_KEY, "price")


class PricePointHistory:
    """Daily snapshots of scored price points. Each row has a unique id and is timestamped at midnight UTC."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, Layout(utc_date("calculated_at"), _PRICE_POINT_KEY)
        )

    def record(self, analytics: Analytics) -> DataFrame:
        """Write and return the batch for ``analytics.today``, overwriting any existing batch for that date."""
        records = price_point_records(analytics.price_points, analytics.unit_costs)
        today = analytics.today
        with_ids = with_surrogate_ids(
            records, _PRICE_POINT_KEY, after=today.toordinal() * _IDS_PER_DATE
        )
        batch = with_ids.selectExpr(
            "id", *records.columns, f"{utc_midnight(today)} AS calculated_at"
        )
        self.table.replace(batch, [today.isoformat()])
        return self.table.read([today.isoformat()])

    def record_dates(self, analytics: Analytics, dates: Iterable[date]) -> None:
        """Write the batches for several dates from a single scan of the order lines."""
        spark = self.table.spark
        # The history uses neither cancelled lines nor these string columns, which would make up much of the shuffle.
        sales = derive_columns(
            analytics.sales,
            cancelled="false",
            seller_connection_id="''",
            marketplace_id="''",
        )
        with Scratch(spark) as scratch:
            shared_analytics = replace(
                analytics,
                stored_ledger=scratch.keep(compact_ledger_entries(sales)),
                keep=scratch.keep,
            )
            run_concurrently(
                spark,
                *(
                    partial(self.record, replace(shared_analytics, today=today))
                    for today in dates
                ),
            )

    def latest(self) -> DataFrame:
        """Return each product's rows from the latest batch that contains it."""
        return get_latest_records(self.table.read(), PRODUCT_KEY, "calculated_at")
