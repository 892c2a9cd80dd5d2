"""Tests that active pairs match a full ledger rebuild across loads, pauses and reactivations."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest

from tankbook import schemas
from tankbook.operators.catalogue import filter_active_pairs
from tankbook.operators.rollups import aggregate_daily_movements
from tankbook.plans.increments import process_new_facts
from tankbook.plans.inventory import Stock
from tankbook.sources.tables import KeyedTable
from tankbook.streaming.stock import start_alert_stream
from tests.builders import (
    LandingZone,
    add_file,
    day,
    create_appendable_sources,
    product,
    purchase,
    sale,
    snapshot,
    station,
)
from tests.comparing import assert_same_rows, collect_rows, values
from tests.faults import stopped_after, stopped_at, unreadable
from tests.settings import LARGE_DATA_CONF, configured

OPENING_SNAPSHOTS = [
    snapshot("2024-12-31", 500, station_id=number) for number in (1, 2)
]
HISTORICAL_SALES = [sale("2025-01-01", 10, station_id=2), sale("2025-03-10", 1)]
LATE_SALES = [sale("2025-03-05", 450, station_id=2), sale("2025-03-06", 1)]


@pytest.fixture
def books_with(books_of):
    base_sources = books_of(sales=HISTORICAL_SALES, snapshots=OPENING_SNAPSHOTS)

    def build_sources(*inactive_ids, capacity=1000):
        stations = [
            station(1, active=1 not in inactive_ids),
            station(2, capacity, 2 not in inactive_ids),
        ]
        return base_sources.replace(stations=books_of(stations=stations).stations)

    return build_sources


def get_latest_balance(table, station_id=2):
    station_df = table.read().filter(f"station_id = {station_id}")
    return values(station_df, "business_date", "closing", "status")[-1][1:]


def test_pending_days_are_applied_exactly_once_after_failures(
    warehouse, books_of, books_with
):
    process_new_facts(warehouse, books_with())
    warehouse.sales.append(books_of(sales=LATE_SALES).sales)
    for table in (warehouse.pending_days, warehouse.inventory):
        with stopped_after(table, "upsert"):
            process_new_facts(warehouse, books_with(2))
    with stopped_at(warehouse.pending_days, "upsert"):
        process_new_facts(warehouse, books_with())
    process_new_facts(warehouse, books_with())

    rebuilt_stock = Stock(warehouse.with_facts(books_with()))
    assert_same_rows(warehouse.inventory.read(), rebuilt_stock.by_day())
    assert_same_rows(warehouse.alerts.read(), rebuilt_stock.alerts())


def test_facts_loaded_while_all_stations_inactive_extend_ledger(
    warehouse, books_of, books_with
):
    process_new_facts(warehouse, books_with())
    warehouse.sales.append(books_of(sales=[sale("2025-04-02", 5, station_id=2)]).sales)
    process_new_facts(warehouse, books_with(1, 2))
    process_new_facts(warehouse, books_with(2))
    assert warehouse.inventory.span().end == day("2025-04-02")


def test_capacity_change_reclassifies_only_its_station_without_fact_scan(
    warehouse, books_with
):
    process_new_facts(warehouse, books_with())
    with unreadable(Path(books_with().path_of("sales"))), stopped_at(
        warehouse.alerts, "replace"
    ):
        process_new_facts(warehouse, books_with(capacity=5000))
    assert get_latest_balance(warehouse.inventory) == (490, "Alerta")
    assert set(values(warehouse.inventory.written_after(1), "station_id")) == {2}

    # A change that is reverted after a failed run must not persist in the ledger.
    with stopped_after(warehouse.inventory, "upsert"):
        process_new_facts(warehouse, books_with(capacity=None))
    process_new_facts(warehouse, books_with(capacity=5000))
    assert_same_rows(warehouse.alerts.read(), Stock(books_with(capacity=5000)).alerts())


def test_external_appends_are_incremental_and_overwrites_rebuild(
    spark, warehouse, tmp_path
):
    def process_and_get_totals():
        process_new_facts(warehouse, sources)
        litres = values(warehouse.daily_sales.read(), "litres")
        return litres, get_latest_balance(warehouse.inventory, 1)[0]

    sources = create_appendable_sources(spark, tmp_path / "books")
    first_file = add_file(
        sources, "sales", "first", [sale("2025-01-01", 1), sale("2025-01-09", 2)]
    )
    assert process_and_get_totals() == ([1, 2], -3)
    add_file(sources, "sales", "second", [sale("2025-01-01", 10)])
    with unreadable(first_file):
        assert process_and_get_totals() == ([2, 11], -13)
    add_file(sources, "sales", "first", [sale("2025-01-01", 5)])
    assert process_and_get_totals() == ([15], -15)


def test_late_facts_update_ledger_and_audit_columns_without_shuffle_by_date(
    spark, warehouse, books_of, monkeypatch, capsys
):
    original_write = KeyedTable._write

    def explain_and_write(table, df, *args):
        if table.name == "inventory":
            df.explain()
        return original_write(table, df, *args)

    sources = books_of(
        sales=[sale("2025-01-31", 1), sale("2025-02-02", 2)], stations=[station(1)]
    )
    process_new_facts(warehouse, sources)
    late_sales = [sale("2025-02-01", 0), sale("2025-02-02", 4), sale("2025-02-04", 8)]
    warehouse.sales.append(books_of(sales=late_sales).sales)
    monkeypatch.setattr(KeyedTable, "_write", explain_and_write)
    with configured(spark, LARGE_DATA_CONF):
        process_new_facts(warehouse, sources)

    shuffles = re.findall(r"hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and not any("business_date" in keys for keys in shuffles)
    columns = ("business_date", "sold", "closing", "action", "changed")
    assert [
        row[1:] for row in values(warehouse.inventory.read_audited(), *columns)
    ] == [
        (1, -1, None, None),
        (0, -1, "actualizado", False),
        (6, -7, "actualizado", True),
        (0, -7, "insertado", False),
        (8, -15, "insertado", False),
    ]


def test_live_ledger_sums_multiple_pending_batches(
    spark, warehouse, books_of, tmp_path
):
    sales_zone = LandingZone(spark, tmp_path / "sales", schemas.SALES)
    purchases_zone = LandingZone(spark, tmp_path / "purchases", schemas.PURCHASES)
    for litres in (1, 2, 4):
        facts = books_of(sales=[sale("2025-01-01", litres)])
        warehouse.live_movements.append(
            aggregate_daily_movements(facts.sales, facts.purchases)
        )
    start_alert_stream(
        warehouse, books_of(), sales_zone.stream, purchases_zone.stream
    ).awaitTermination()
    ledger_df = warehouse.live_inventory.read().filter(
        "station_id = 1 AND product_id = 1"
    )
    assert values(ledger_df, "sold", "closing") == [(7, -7)]


class RandomNightlyScenario:
    """Random nightly batches with out-of-order facts and catalogue or snapshot changes."""

    def __init__(self, seed, books, books_of):
        self.chance = random.Random(seed)
        self.books = books
        self.books_of = books_of
        self.sales = []
        self.purchases = []
        self.readings = {}

    def nights(self, count):
        for night in range(count):
            max_offset = self.chance.choice([10, 10, 15 + 12 * night]) if night else 15
            is_last = night == count - 1
            sales = [] if is_last else self._facts(sale, 3, max_offset)
            purchases = (
                []
                if is_last
                else self._facts(purchase, self.chance.randrange(2), max_offset)
            )
            self.sales += sales
            self.purchases += purchases
            self.catalogues = self._catalogues(all_open=night in (0, count - 1))
            for table, rows in self.catalogues.items():
                add_file(self.books, table, "all", rows)
            yield sales, purchases

    def assert_rebuilt(self, ledger, alerts):
        sources = self.books_of(
            sales=self.sales, purchases=self.purchases, **self.catalogues
        )
        for table, expected_df in [
            (ledger, Stock(sources).by_day()),
            (alerts, Stock(sources).alerts()),
        ]:
            actual_df = filter_active_pairs(
                table.read(), sources.stations, sources.products
            )
            assert_same_rows(collect_rows(actual_df), expected_df)

    def _day(self, max_offset):
        return day("2025-02-01") + timedelta(
            days=self.chance.randint(-max_offset, max_offset)
        )

    def _facts(self, build_fact, count, max_offset):
        randint = self.chance.randint
        return [
            build_fact(
                self._day(max_offset),
                randint(1, 300),
                station_id=randint(1, 3),
                product_id=randint(1, 2),
            )
            for _ in range(count)
        ]

    def _catalogues(self, all_open):
        def sample_active(probability):
            return all_open or self.chance.random() < probability

        snapshot_date = self._day(70)
        randint = self.chance.randint
        self.readings[snapshot_date] = snapshot(
            snapshot_date, randint(0, 900), station_id=randint(1, 3)
        )
        capacities = {1: 1000, 2: 1000, 3: self.chance.choice([1000, 3000, None])}
        return {
            "stations": [
                station(*args, active=sample_active(0.5)) for args in capacities.items()
            ],
            "products": [
                product(1, "Regular"),
                product(2, "Diesel", sample_active(0.7)),
            ],
            "snapshots": list(self.readings.values()),
        }


@pytest.mark.parametrize("seed", range(2))
def test_each_incremental_run_matches_rebuild(
    spark, warehouse, books_of, tmp_path, seed
):
    scenario = RandomNightlyScenario(
        seed, create_appendable_sources(spark, tmp_path / "books"), books_of
    )
    for night, (sales, purchases) in enumerate(scenario.nights(6)):
        add_file(scenario.books, "sales", night, sales[:1])
        new_facts = books_of(sales=sales[1:], purchases=purchases)
        warehouse.sales.append(new_facts.sales)
        warehouse.purchases.append(new_facts.purchases)
        process_new_facts(warehouse, scenario.books.reopened())
        scenario.assert_rebuilt(warehouse.inventory, warehouse.alerts)


@pytest.mark.parametrize("seed", range(2, 4))
def test_live_ledger_matches_rebuild_after_each_stream_run(
    spark, warehouse, books_of, tmp_path, seed
):
    sales_zone = LandingZone(spark, tmp_path / "sales", schemas.SALES)
    purchases_zone = LandingZone(spark, tmp_path / "purchases", schemas.PURCHASES)
    scenario = RandomNightlyScenario(
        seed, create_appendable_sources(spark, tmp_path / "books"), books_of
    )
    for sales, purchases in scenario.nights(5):
        if sales:
            sales_zone.deliver(sales)
            purchases_zone.deliver(purchases)
        start_alert_stream(
            warehouse, scenario.books, sales_zone.stream, purchases_zone.stream
        ).awaitTermination()
        scenario.assert_rebuilt(warehouse.live_inventory, warehouse.live_alerts)
