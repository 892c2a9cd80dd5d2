"""Update the rollups incrementally by adding each micro-batch to the stored aggregates.

The target table is the only state, so executor memory doesn't grow with history, and each batch
reads and rewrites only the month and bucket partitions that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tankbook.operators import rollups
from tankbook.plans.increments import upsert_aggregates
from tankbook.schemas import DAILY_KEY
from tankbook.sources.warehouse import Warehouse
from tankbook.streaming.batches import start


def follow_sales(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_daily_sales``, updating past days when late invoices arrive."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        upsert_aggregates(
            warehouse.live_daily_sales, rollups.daily_sales(batch_df), tag
        )

    stream_df = sales.select(*DAILY_KEY, "shift", "litres", "unit_price", "total")
    return start(warehouse, "daily-sales", stream_df, process_batch, every)


def follow_purchases(
    warehouse: Warehouse, purchases: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_weekly_purchases``, updating past weeks when late invoices arrive."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        upsert_aggregates(
            warehouse.live_weekly_purchases, rollups.weekly_purchases(batch_df), tag
        )

    stream_df = purchases.select(*DAILY_KEY, "litres", "unit_cost", "total")
    return start(warehouse, "weekly-purchases", stream_df, process_batch, every)
