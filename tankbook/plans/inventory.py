"""Compute and store the inventory ledger, and backfill it for late-arriving invoices."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankbook import labels
from tankbook.frames import union_by_name
from tankbook.operators import alerts, catalogue, ledger, rollups
from tankbook.period import ALL_TIME, EMPTY_PERIOD, Period, add_days
from tankbook.plans.runs import logged_run
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY
from tankbook.sources.books import Books
from tankbook.sources.scratch import materialize, short_lived_folder
from tankbook.sources.tables import WriteMetrics
from tankbook.sources.warehouse import Warehouse


class NoFactsError(RuntimeError):
    """Raised when there are no facts to derive the ledger's date range from."""


class Stock:
    """Stock of all active station-product pairs over the date range of the source facts.

    Opening stock is the last tank reading before that range. Later readings never adjust it.
    Pass precomputed ``daily_movements`` to avoid scanning the facts when building the ledger.
    """

    def __init__(self, books: Books, daily_movements: DataFrame | None = None):
        self.books = books
        self._daily_movements = daily_movements

    @cached_property
    def period(self) -> Period:
        if self._daily_movements is not None:
            return Period.spanning(self._daily_movements)
        return rollups.get_activity_period(self.books.sales, self.books.purchases)

    @property
    def last_day(self) -> date:
        return self.period.end

    @cached_property
    def pairs(self) -> DataFrame:
        return catalogue.get_active_pairs(self.books.stations, self.books.products)

    @cached_property
    def openings(self) -> DataFrame:
        opening_stock = ledger.with_opening_stock(
            self.pairs, self.period.start, self.books.snapshots
        )
        return opening_stock.limit(0) if self.period.is_empty else opening_stock

    def by_day(self, *extra_cols: str) -> DataFrame:
        movements = self._daily_movements
        if movements is None:
            movements = rollups.aggregate_daily_movements(
                self.books.sales, self.books.purchases, *extra_cols
            )
        return ledger.build_daily_ledger(self.openings, movements, self.period)

    def on_last_day(self) -> DataFrame:
        movements = rollups.union_movements(self.books.sales, self.books.purchases)
        return ledger.compute_final_stock(
            self.openings, ledger.compute_net_change(movements)
        )

    def alerts(self) -> DataFrame:
        return alerts.build_alerts(self.by_day())

    def pending_alerts(self) -> DataFrame:
        return alerts.get_pending_alerts(
            self.alerts(), self.books.followups, self.last_day
        )


def refresh_ledger(
    warehouse: Warehouse,
    books: Books,
    period: Period = ALL_TIME,
    movement_days_only: bool = False,
    daily_sales: DataFrame | None = None,
) -> Period:
    """Recompute the stored ledger and return the refreshed date range.

    Missing bounds come from the facts. If a start is given, each pair opens from its last stored
    balance, falling back to a tank reading. Balances are cumulative, so the period is extended to
    leave no gap after the stored range and to reach the last stored date. For the same reason,
    ``movement_days_only`` still recomputes existing rows for days without movements.

    If given, ``daily_sales`` is used instead of scanning the sales facts within ``period``.
    """
    table = warehouse.inventory
    with logged_run(warehouse, labels.INVENTORY_STAGE, heartbeat=True) as run:
        facts = warehouse.with_facts(books)
        if daily_sales is not None:
            facts = facts.replace(
                sales=union_by_name(facts.sales.filter(~period.contains()), daily_sales)
            )
        date_range, stored = _resolve_period(period, facts), table.span()
        balances = [books.snapshots]
        if not (date_range.is_empty or stored.is_empty):
            date_range = Period(
                min(date_range.start, add_days(stored.end, 1)),
                max(date_range.end, stored.end),
            )
            if period.start:
                initial_readings = books.snapshots.filter(
                    ~Period(start=stored.start).contains()
                )
                balances = [table.read(Period(end=date_range.start)), initial_readings]
        movements = _daily_movements(
            warehouse.with_facts(books, date_range), period, daily_sales
        )
        if movement_days_only:
            movements = rollups.merge_daily_movements(
                movements, table.read(date_range).select(*DAILY_KEY)
            )
        opening_stock = _get_opening_stock(books, date_range.start, *balances)
        rows = ledger.build_daily_ledger(
            opening_stock, movements, date_range, quiet_days=not movement_days_only
        )
        run.wrote(table.upsert(rows, date_range))
    return date_range


def backfill_ledger(
    warehouse: Warehouse, books: Books, loaded_since: datetime
) -> Period:
    """Recompute each pair's stored rows from its earliest fact loaded since ``loaded_since``.

    Balances are recomputed from all facts rather than adjusted, so the backfill is idempotent.
    Returns the date range that contains the recomputed rows.
    """
    table = warehouse.inventory
    stored_range = warehouse.inventory.span()
    late_facts = warehouse.with_facts(books, stored_range).loaded_since(loaded_since)
    pairs = catalogue.get_active_pairs(books.stations, books.products)
    by_pair = rollups.union_movements(late_facts.sales, late_facts.purchases).groupBy(
        *STATION_PRODUCT_KEY
    )
    stale_pairs = pairs.join(
        by_pair.agg(F.min("business_date").alias("first_day")), STATION_PRODUCT_KEY
    )
    with (
        logged_run(warehouse, "backfill") as run,
        short_lived_folder(warehouse.spark, "backfill") as temp_dir,
    ):
        stale_pairs = ledger.with_opening_stock(
            stale_pairs, stored_range.start, books.snapshots
        )
        stale_pairs = materialize(stale_pairs, "starts", temp_dir)
        date_range = Period(
            Period.spanning(stale_pairs, "first_day").start, stored_range.end
        )
        if date_range.is_empty:
            return EMPTY_PERIOD
        movements = _daily_movements(warehouse.with_facts(books, date_range))
        rows = ledger.resume_ledger(stale_pairs, table.read(), movements, date_range)
        run.wrote(
            table.upsert(rows, ledger.explode_months(stale_pairs, date_range.end))
        )
    return date_range


def recalculate_balances(
    warehouse: Warehouse, books: Books, period: Period
) -> WriteMetrics:
    """Overwrite the warehouse's copy of the tank readings with computed balances within ``period``.

    Each pair opens from the copy's last balance before the period. Later readings are unchanged.
    """
    table = warehouse.balances
    with logged_run(warehouse, "balances") as run:
        if table.is_new():
            table.upsert(books.snapshots)
        date_range = _resolve_period(period, warehouse.with_facts(books))
        movements = _daily_movements(warehouse.with_facts(books, date_range))
        opening_stock = _get_opening_stock(
            books, date_range.start, table.read(Period(end=date_range.start))
        )
        return run.wrote(
            table.upsert(
                ledger.build_daily_ledger(opening_stock, movements, date_range),
                date_range,
            )
        )


def refresh_inventory(
    warehouse: Warehouse,
    books: Books,
    period: Period = ALL_TIME,
    movement_days_only: bool = False,
    daily_sales: DataFrame | None = None,
) -> WriteMetrics:
    """Refresh the ledger, then insert, update and delete alerts for the same date range."""
    date_range = refresh_ledger(
        warehouse, books, period, movement_days_only, daily_sales
    )
    with logged_run(warehouse, "alerts", unless=labels.RUN_SUCCEEDED):
        balances = catalogue.with_capacity(
            warehouse.inventory.read(date_range), books.stations
        )
        return warehouse.alerts.replace(alerts.build_alerts(balances), date_range)


def _resolve_period(period: Period, books: Books) -> Period:
    if period.start and period.end:
        return period
    activity = rollups.get_activity_period(books.sales, books.purchases)
    if activity.is_empty:
        raise NoFactsError(
            "There are no sales or purchases to take the ledger's date range from."
        )
    return Period(period.start or activity.start, period.end or activity.end)


def _daily_movements(
    facts: Books,
    rollup_period: Period = EMPTY_PERIOD,
    daily_sales: DataFrame | None = None,
) -> DataFrame:
    """Aggregate daily movements, using ``daily_sales``, if given, for sales in ``rollup_period``."""
    if daily_sales is None:
        return rollups.aggregate_daily_movements(facts.sales, facts.purchases)
    remaining = rollups.aggregate_daily_movements(
        facts.sales.filter(~rollup_period.contains()), facts.purchases
    )
    return rollups.merge_daily_movements(
        remaining, daily_sales.selectExpr(*DAILY_KEY, "litres AS sold")
    )


def _get_opening_stock(books: Books, day: date, *balances: DataFrame) -> DataFrame:
    pairs = catalogue.get_active_pairs(books.stations, books.products)
    return ledger.with_opening_stock(pairs, day, *balances)
