"""Live stock levels and alerts from the sales and purchases streams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tankbook.frames import create_empty_df
from tankbook.operators import catalogue, ledger, rollups
from tankbook.period import Period
from tankbook.plans.increments import sync_alerts
from tankbook.plans.progress import read_checkpoint, make_checkpoint_tag
from tankbook.plans.restating import IncrementalLedger
from tankbook.schemas import DAILY_KEY
from tankbook.sources.books import Books
from tankbook.sources.warehouse import Warehouse
from tankbook.streaming.batches import start


def start_stock_stream(
    warehouse: Warehouse,
    sources: Books,
    sales: DataFrame,
    purchases: DataFrame,
    opening_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_stock`` as the last snapshot before ``opening_date`` plus all movements.

    Spark keeps one running total per station-product pair as streaming state, and each micro-batch
    upserts the pairs that changed.
    """
    active_pairs_df = catalogue.get_active_pairs(sources.stations, sources.products)
    opening_stock_df = ledger.with_opening_stock(
        active_pairs_df, opening_date, sources.snapshots
    )

    def upsert_stock_levels(changes_df: DataFrame, how: str) -> None:
        stock_df = ledger.compute_final_stock(
            opening_stock_df, changes_df, how
        ).withColumnRenamed("closing", "stock")
        warehouse.live_stock.upsert(stock_df)

    def process_batch(changes_df: DataFrame, tag: str) -> None:
        # Spark only commits state for a fully evaluated batch, so replayed batches must run too.
        # The upsert is idempotent because the batch holds totals rather than increments.
        try:
            if changes_df.persist().count():
                upsert_stock_levels(changes_df, "inner")
        finally:
            changes_df.unpersist()

    totals_df = ledger.compute_net_change(rollups.union_movements(sales, purchases))
    if warehouse.live_stock.is_new():
        upsert_stock_levels(create_empty_df(warehouse.spark, totals_df.schema), "left")
    return start(warehouse, "stock", totals_df, process_batch, every)


def start_alert_stream(
    warehouse: Warehouse,
    sources: Books,
    sales: DataFrame,
    purchases: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_inventory`` and ``live_alerts`` from the facts received so far.

    A late invoice changes every subsequent balance, so alerts are also reclassified or removed.
    Each batch's daily totals are stored so that a station-product pair that becomes active can be
    backfilled at the next batch or stream restart.
    """
    inventory_table = warehouse.live_inventory
    movements_table = warehouse.live_movements
    incremental_ledger = IncrementalLedger(inventory_table, warehouse.live_pending_days)

    def read_history(period: Period) -> DataFrame:
        return rollups.merge_daily_movements(
            movements_table.read().filter(period.contains())
        )

    def apply_new_movements() -> None:
        (checkpoint,), latest_version, current_sources = (
            read_checkpoint(inventory_table) or [0],
            movements_table.last_number(),
            sources.reopened(),
        )
        new_movements_df = movements_table.read_between(checkpoint, latest_version)
        if latest_version > checkpoint + 1:
            new_movements_df = rollups.merge_daily_movements(new_movements_df)
        incremental_ledger.add(
            current_sources,
            new_movements_df,
            read_history,
            make_checkpoint_tag(latest_version),
        )
        sync_alerts(warehouse.live_alerts, inventory_table, current_sources.stations)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        movements_table.append(rollups.sum_by_day(batch_df), tag)
        apply_new_movements()

    if not movements_table.is_new():
        apply_new_movements()
    movements_df = rollups.union_movements(sales, purchases).select(
        *DAILY_KEY, "bought", "sold"
    )
    return start(warehouse, "alerts", movements_df, process_batch, every)
