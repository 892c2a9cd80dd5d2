"""Frequent dashboard queries, served from the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tankbook.operators import (
    alerts,
    anomalies,
    catalogue,
    ledger,
    management,
    sales_reports,
)
from tankbook.period import Period
from tankbook.plans.audit import audit_results
from tankbook.schemas import STATION_PRODUCT_KEY
from tankbook.sources.books import Books
from tankbook.sources.warehouse import Warehouse


class Views:
    """Dashboard views, one per method, current as of the warehouse's last nightly run."""

    def __init__(self, warehouse: Warehouse, books: Books, today: date):
        self._warehouse = warehouse
        self._books = books
        self._today = today

    def executive_summary(self) -> DataFrame:
        lookback = management.lookback_period(self._today)
        return management.build_pair_summary(
            self._pairs(),
            self._warehouse.daily_sales.read(lookback),
            self._warehouse.weekly_purchases.read(lookback),
            self._last_rows(),
            self._today,
        )

    def current_inventory(self) -> DataFrame:
        return ledger.with_station_status(
            self._pairs().join(self._last_rows(), STATION_PRODUCT_KEY)
        )

    def sales_today(self) -> DataFrame:
        """Summarize today's sales. Reads one day of facts because it needs invoice counts."""
        sources = self._warehouse.with_facts(
            self._books, Period(self._today, self._today)
        )
        return sales_reports.summarize_sales_for_day(
            sources.sales, sources.stations, sources.products, self._today
        )

    def pending_alerts(self) -> DataFrame:
        return alerts.get_pending_alerts(
            self._warehouse.alerts.read(), self._books.followups, self._today
        )

    def price_anomalies(self) -> DataFrame:
        daily_sales = self._warehouse.daily_sales.read()
        return anomalies.unusual_prices(
            daily_sales, self._books.stations, self._books.products
        )

    def pending_days(self) -> DataFrame:
        """Return the dates that incremental runs will recompute when each pair is reactivated."""
        return (
            self._warehouse.pending_days.read()
            .filter("first_day IS NOT NULL")
            .drop("basis")
        )

    def audit(self) -> DataFrame:
        """Diff the stored results against a full rebuild. Unlike other views, it scans all facts."""
        return audit_results(self._warehouse, self._books)

    def run_history(self) -> DataFrame:
        return self._warehouse.run_log.read().orderBy(desc("finished_at"))

    def heartbeats(self) -> DataFrame:
        """Return the last completion time of each process."""
        return self._warehouse.heartbeats.read()

    def _last_rows(self) -> DataFrame:
        """Return each pair's latest ledger row. Earlier days are read only if the last lacks a pair."""
        table = self._warehouse.inventory
        last_day_df = table.read(Period(start=table.span().end))
        has_all_pairs = (
            self._pairs().join(last_day_df, STATION_PRODUCT_KEY, "left_anti").isEmpty()
        )
        return (
            last_day_df if has_all_pairs else ledger.get_latest_balances(table.read())
        )

    def _pairs(self) -> DataFrame:
        return catalogue.get_active_pairs(self._books.stations, self._books.products)
