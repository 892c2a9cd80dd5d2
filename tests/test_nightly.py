"""End-to-end tests for the nightly run: options, failure handling, logging and output views."""

import pytest
from tankbook.plans.increments import process_new_facts
from tankbook.plans.ingest import Inbox, load_invoices
from tankbook.plans.inventory import Stock
from tankbook.sources.warehouse import Warehouse
from tests.builders import file, invoice, purchase, sale, snapshot, station
from tests.comparing import assert_same_rows, collect_rows, values
from tests.faults import with_unreadable_facts


@pytest.fixture
def books(books_of):
    return books_of(
        sales=[sale("2025-06-29", 5)],
        purchases=[purchase("2025-06-28", 100)],
        files=[file("in/sales/a.xml", invoice("A", issued="2025-07-01"))],
    )


def read_run_statuses(warehouse):
    return dict(values(warehouse.run_log.read(), "process", "status"))


def test_late_arriving_sale_recomputes_only_affected_pair(spark, tmp_path, books_of):
    warehouse = Warehouse(spark, str(tmp_path), station_buckets=63)
    stations = [station(station_id) for station_id in range(1, 21)]
    sources = books_of(
        stations=stations, sales=[sale("2025-01-01", 1), sale("2025-03-31", 1)]
    )
    process_new_facts(warehouse, sources)
    last_computed_at = max(values(warehouse.inventory.read_audited(), "computed_at"))

    warehouse.sales.append(books_of(sales=[sale("2025-02-20", 7, station_id=5)]).sales)
    process_new_facts(warehouse, with_unreadable_facts(sources))
    audited_rows = collect_rows(warehouse.inventory.read_audited())
    recomputed_rows = [
        row for row in audited_rows if row["computed_at"] > last_computed_at
    ]
    assert values(recomputed_rows, "station_id", "closing") == [(5, -7)] * 40
    rebuilt_stock = Stock(warehouse.with_facts(sources))
    expected_by_table = {
        warehouse.inventory: rebuilt_stock.by_day(),
        warehouse.alerts: rebuilt_stock.alerts(),
    }
    for table, expected_df in expected_by_table.items():
        assert_same_rows(table.read(), expected_df)
        rewritten_df = spark.read.parquet(
            f"{table.folder.path}/write=000002_*/month=*/bucket=*"
        )
        assert rewritten_df.count() <= 2 * 59

    process_new_facts(warehouse, with_unreadable_facts(sources))
    assert [table.last_number() for table in expected_by_table] == [2, 2]


def test_newly_active_pair_is_backfilled_from_its_snapshot(warehouse, books_of):
    sales = [
        sale("2025-01-01", 1),
        sale("2025-01-02", 10, station_id=2),
        sale("2025-01-03", 1),
    ]
    snapshots = [snapshot("2024-12-31", 500, station_id=2)]
    for active in (False, True):
        stations = [station(1), station(2, active=active)]
        process_new_facts(
            warehouse, books_of(stations=stations, sales=sales, snapshots=snapshots)
        )
    activated_df = warehouse.inventory.read().filter("station_id = 2")
    assert values(activated_df, "closing", "status") == [
        (n, "Normal") for n in (490, 490, 500)
    ]
    assert values(warehouse.alerts.read(), "station_id") == [1, 1, 1]
