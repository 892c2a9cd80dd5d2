"""Incrementally apply new facts to stored results without rereading processed facts.

A few invoices always arrive months late, so refreshing from the earliest new fact would rescan
nearly the whole history. Adding to stored aggregates scales with the new data only, but
double-counts if repeated. Every write here is therefore tagged for idempotency.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tankbook.frames import union_by_name
from tankbook.operators import alerts, catalogue, rollups
from tankbook.period import ALL_TIME, Period
from tankbook.plans.progress import follow, read_checkpoint, make_checkpoint_tag
from tankbook.plans.restating import IncrementalLedger
from tankbook.plans.runs import logged_run, run_concurrently
from tankbook.schemas import COUNT, PRICE, TOTAL
from tankbook.sources.books import Books
from tankbook.sources.input_files import with_file_id
from tankbook.sources.scratch import materialize, short_lived_folder
from tankbook.sources.tables import KeyedTable, WriteMetrics
from tankbook.sources.warehouse import Warehouse


def upsert_aggregates(
    table: KeyedTable, aggregates: DataFrame, tag: str
) -> WriteMetrics:
    """Add new totals and counts to the stored ones, rewriting only the affected partitions.

    Mean prices are recomputed from the updated sums to avoid averaging averages.
    """
    value_types = {name: table.schema[name].dataType for name in table.values}

    def merge_aggregates(existing: Column, incoming: Column) -> dict[str, Column]:
        sums = {
            name: existing[name] + incoming[name]
            for name in value_types
            if value_types[name] in (TOTAL, COUNT)
        }
        return sums | {
            name: rollups.unweighted_mean_price(sums["price_sum"], sums["line_count"])
            for name in value_types
            if value_types[name] == PRICE
        }

    with short_lived_folder(table.spark, "increment") as scratch:
        aggregates = materialize(aggregates, "sums", scratch)
        return (
            WriteMetrics()
            if aggregates.isEmpty()
            else table.upsert(aggregates, aggregates, tag, on_match=merge_aggregates)
        )


def sync_alerts(
    alerts_table: KeyedTable, ledger_table: KeyedTable, stations: DataFrame
) -> WriteMetrics:
    """Insert, update and delete alerts for the ledger days restated since the last sync."""

    def derive_alerts(balances: DataFrame) -> DataFrame:
        return alerts.build_alerts(catalogue.with_capacity(balances, stations))

    return follow(alerts_table, ledger_table, derive_alerts)


def process_new_facts(warehouse: Warehouse, books: Books) -> None:
    """Bring both rollups, the ledger and its alerts up to date with all stored facts.

    New facts come from warehouse appends and from files added to the source fact tables. A table is
    fully rebuilt instead if it is new, if another job wrote it last, or if a fact file was modified
    or deleted. Facts supplied in place of the source files are assumed to be unchanged.
    """
    daily_sales = warehouse.daily_sales.pinned()
    weekly_purchases = warehouse.weekly_purchases.pinned()
    inventory = warehouse.inventory.pinned()
    backlog = _Backlog(warehouse, books)

    def update_rollup(
        table: KeyedTable, aggregate_fn: Callable[[Books], DataFrame]
    ) -> WriteMetrics:
        new_facts = backlog.new_for(table)
        if new_facts is None:
            return table.replace(aggregate_fn(backlog.everything()), tag=backlog.tag)
        return upsert_aggregates(table, aggregate_fn(new_facts), backlog.tag)

    def read_movement_history(period: Period) -> DataFrame:
        return _daily_movements(backlog.everything(period))

    def update_ledger(table: KeyedTable) -> WriteMetrics:
        ledger = IncrementalLedger(table, warehouse.pending_days)
        new_facts = backlog.new_for(table)
        with short_lived_folder(warehouse.spark, "increment") as scratch:
            movements = materialize(
                _daily_movements(new_facts or backlog.everything()), "moved", scratch
            )
            if new_facts is None:
                return ledger.rebuild(books, movements, backlog.tag)
            return ledger.add(books, movements, read_movement_history, backlog.tag)

    steps = {
        daily_sales.name: lambda: update_rollup(
            daily_sales, lambda facts: rollups.daily_sales(facts.sales)
        ),
        weekly_purchases.name: lambda: update_rollup(
            weekly_purchases, lambda facts: rollups.weekly_purchases(facts.purchases)
        ),
        inventory.name: lambda: update_ledger(inventory),
    }
    with logged_run(warehouse, "increments") as run:
        for table_name, metrics in zip(
            steps, run_concurrently(warehouse.spark, *steps.values())
        ):
            run.wrote(metrics, table_name)
        run.wrote(
            sync_alerts(warehouse.alerts, inventory, books.stations),
            warehouse.alerts.name,
        )


def _daily_movements(facts: Books) -> DataFrame:
    return rollups.aggregate_daily_movements(facts.sales, facts.purchases)


class _Backlog:
    """A snapshot of the facts, defined by each table's latest append and a source file version.

    A result table's checkpoint tag records the snapshot it includes. Version 0 means the source
    facts are not file-backed.
    """

    def __init__(self, warehouse: Warehouse, books: Books):
        self._tables = (warehouse.sales, warehouse.purchases)
        self._files = warehouse.absorbed_files
        paths = [books.path_of(table.name) for table in self._tables]
        self._version = self._files.look(paths) if all(paths) else 0
        self._books = books.reopened()
        self._latest = [table.last_number() for table in self._tables]
        self.tag = make_checkpoint_tag(self._version, *self._latest)

    def new_for(self, target_table: KeyedTable) -> Books | None:
        """Return the facts not yet applied to ``target_table``, or None if it needs a rebuild."""
        checkpoint = read_checkpoint(target_table)
        if checkpoint is None:
            return None
        version, *append_numbers = checkpoint
        files_changed = version < self._version
        if files_changed and (
            not version or self._files.any_gone(version, self._version)
        ):
            return None
        facts = {}
        for table, last_processed, latest in zip(
            self._tables, append_numbers, self._latest
        ):
            source_dfs = [self._given(table.name, version)] if files_changed else []
            facts[table.name] = union_by_name(
                table.read_between(last_processed, latest), *source_dfs
            )
        return self._books.replace(**facts)

    def everything(self, period: Period = ALL_TIME) -> Books:
        facts = {}
        for table, latest in zip(self._tables, self._latest):
            source_df = self._given(table.name, 0).filter(period.contains())
            facts[table.name] = union_by_name(table.read(period, latest), source_df)
        return self._books.replace(**facts)

    def _given(self, table_name: str, after_version: int) -> DataFrame:
        df = getattr(self._books, table_name)
        if not self._version:
            return df
        return self._files.added_rows(
            with_file_id(df), after_version, self._version
        ).drop("file_id")
