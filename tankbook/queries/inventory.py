"""Book inventory and stock alert queries, with checks against tank readings and staff follow-ups."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tankbook.functions.calendar import date_literal
from tankbook.operators import alerts, ledger, rollups, valuation
from tankbook.period import Period
from tankbook.plans.inventory import (
    NoFactsError,
    Stock,
    backfill_ledger,
    recalculate_balances,
    refresh_ledger,
)
from tankbook.plans.notices import enqueue_notifications
from tankbook.queries.defaults import (
    CLOSED_QUARTER,
    PREVIOUS_NIGHTLY_RUN,
    QUARTER_CLOSE,
)
from tankbook.schemas import BALANCES, DAILY_KEY
from tankbook.sources.books import SourceTablesOrPath, open_source_tables
from tankbook.sources.warehouse import Warehouse


def inventory_ledger(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return the daily closing stock per station and fuel."""
    warehouse = Warehouse.temporary(spark)
    refresh_ledger(warehouse, open_source_tables(spark, data))
    return warehouse.inventory.read()


def inventory_ledger_movement_days(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Write and return a sparse ledger containing only days with purchases or sales."""
    warehouse = Warehouse.temporary(spark)
    with suppress(NoFactsError):
        refresh_ledger(
            warehouse, open_source_tables(spark, data), movement_days_only=True
        )
    return warehouse.inventory.read()


def inventory_range_upsert(
    spark: SparkSession, data: SourceTablesOrPath, period: Period = CLOSED_QUARTER
) -> DataFrame:
    """Upsert book balances for ``period`` into the tank readings and return old and new values."""
    tables = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    recalculate_balances(warehouse, tables, period)
    old_balances = tables.snapshots.to(BALANCES).withColumnRenamed(
        "closing", "old_closing"
    )
    return (
        warehouse.balances.read_audited()
        .join(old_balances, DAILY_KEY, "left")
        .select(*DAILY_KEY, "closing", "old_closing", "action")
    )


def inventory_late_backfill(
    spark: SparkSession, data: SourceTablesOrPath, built_at: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Build the ledger as of ``built_at``, backfill late invoices and return the changed rows."""
    tables = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    warehouse.inventory.upsert(Stock(tables.loaded_before(built_at)).by_day())
    old_ledger = warehouse.inventory.read()
    backfill_period = backfill_ledger(warehouse, tables, loaded_since=built_at)
    new_ledger = warehouse.inventory.read(backfill_period)
    return ledger.find_restatements(
        old_ledger.filter(backfill_period.contains()), new_ledger
    )


def opening_balances(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return each month's opening balances, taken from the latest prior tank readings."""
    stock = Stock(open_source_tables(spark, data))
    return ledger.get_monthly_openings(stock.pairs, stock.books.snapshots, stock.period)


def current_inventory(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the latest stock per station and fuel, with each station's overall status."""
    stock = Stock(open_source_tables(spark, data))
    latest_stock = stock.on_last_day().withColumn(
        "business_date", date_literal(stock.last_day)
    )
    return ledger.with_station_status(latest_stock)


def latest_snapshot(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the latest tank reading and its age per active pair, to identify stale readings."""
    stock = Stock(open_source_tables(spark, data))
    return ledger.compute_reading_ages(stock.pairs, stock.books.snapshots, stock.period)


def low_stock_episodes(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return contiguous periods of low or negative stock, with start, end and minimum balance."""
    stock = Stock(open_source_tables(spark, data))
    return ledger.find_shortage_periods(stock.by_day(), stock.last_day)


def stock_average_cost(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Value daily stock and sales at the moving average purchase cost."""
    return valuation.compute_moving_average_cost(
        Stock(open_source_tables(spark, data)).by_day("spent")
    )


def stock_count_reconciliation(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Reconcile tank readings with invoiced movements to detect leaks and missing invoices."""
    tables = open_source_tables(spark, data)
    movements = rollups.union_movements(tables.sales, tables.purchases)
    return ledger.reconcile_readings(tables.snapshots, movements)


def inventory_alerts(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return daily low or negative stock alerts, with severity, per station and fuel."""
    alerts_table = Warehouse.temporary(spark).alerts
    alerts_table.replace(Stock(open_source_tables(spark, data)).alerts())
    return alerts_table.read()


def alert_notice_outbox(
    spark: SparkSession,
    data: SourceTablesOrPath,
    previous_night: datetime = PREVIOUS_NIGHTLY_RUN,
) -> DataFrame:
    """Return the outbox after two nightly runs. The second enqueues new alerts and severity changes."""
    tables = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    for run_tables in (tables.loaded_before(previous_night), tables):
        enqueue_notifications(warehouse, Stock(run_tables).alerts())
    return warehouse.outbox.read()


def pending_alerts(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the stock alerts still awaiting a response."""
    return Stock(open_source_tables(spark, data)).pending_alerts()


def alert_response_compliance(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Return alert response SLA compliance per station and severity."""
    tables = open_source_tables(spark, data)
    return alerts.compute_response_compliance(Stock(tables).alerts(), tables.followups)
