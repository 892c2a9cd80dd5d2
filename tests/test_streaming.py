"""Test that streaming results match batch results despite late data, restarts and replays."""

import os
import time
from operator import itemgetter

import pytest

from tankbook import schemas
from tankbook.queries import inventory_sql, rollups_sql
from tankbook.sources.books import Books
from tankbook.streaming.anomalies import start_anomaly_stream
from tankbook.streaming.ingest import start_inbox_stream, start_invoice_stream
from tankbook.streaming.rollups import follow_purchases, follow_sales
from tankbook.streaming.stock import start_alert_stream, start_stock_stream
from tests.builders import (
    TABLES,
    LandingZone,
    day,
    invoice,
    purchase,
    read_rows,
    sale,
    daily_sales_series,
    snapshot,
    station,
    write_source_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.faults import with_read_counter, stopped_after, stopped_at
from tests.plain_load import plain_load

TWO_YEARS_AGO = time.time() - 2 * 365 * 86_400


@pytest.fixture
def sales(spark, tmp_path):
    return LandingZone(spark, tmp_path / "sales", schemas.SALES)


@pytest.fixture
def purchases(spark, tmp_path):
    return LandingZone(spark, tmp_path / "purchases", schemas.PURCHASES)


@pytest.mark.parametrize(
    ("facts", "follow", "stored", "statement"),
    [
        ("sales", follow_sales, "live_daily_sales", rollups_sql.DAILY_SALES),
        (
            "purchases",
            follow_purchases,
            "live_weekly_purchases",
            rollups_sql.WEEKLY_PURCHASES,
        ),
    ],
    ids=["sales", "purchases"],
)
def test_rollups_count_each_row_once(
    request, warehouse, awkward_dir, facts, follow, stored, statement
):
    landing_zone = request.getfixturevalue(facts)
    table = getattr(warehouse, stored)
    rows = read_rows(awkward_dir, facts)
    landing_zone.deliver(rows[0::3])
    follow(warehouse, landing_zone.stream).awaitTermination()
    for batch in (rows[1::3], [], rows[2::3]):
        landing_zone.deliver(batch)
    with stopped_after(table, "upsert"):
        follow(warehouse, landing_zone.stream).awaitTermination()
    follow(warehouse, landing_zone.stream).awaitTermination()

    assert len(table.tags()) == 3
    assert_matches_sql(table.read().drop("price_sum"), statement, awkward_dir)


def test_live_stock_updates_from_sales_and_purchase_streams(
    warehouse, books_of, sales, purchases
):
    snapshots = [snapshot("2024-12-31", 50), snapshot("2025-01-01", 999)]
    stations = [station(1), station(2), station(3, active=False)]
    sources = books_of(stations=stations, snapshots=snapshots)

    def run_stream():
        streams = sales.stream, purchases.stream
        start_stock_stream(
            warehouse, sources, *streams, day("2025-01-01")
        ).awaitTermination()
        return values(
            warehouse.live_stock.read(),
            "station_id",
            "stock",
            "last_movement",
            "status",
        )

    idle_station_row = (2, 0, None, "Alerta")
    assert run_stream() == [(1, 50, None, "Alerta"), idle_station_row]
    sales.deliver([sale("2025-02-01", 40)] * 2 + [sale("2025-02-01", 1, station_id=3)])
    assert run_stream() == [(1, -30, day("2025-02-01"), "Critico"), idle_station_row]
    purchases.deliver([purchase("2020-01-01", 500)])
    with stopped_after(warehouse.live_stock, "upsert"):
        run_stream()
    assert run_stream() == [(1, 470, day("2025-02-01"), "Normal"), idle_station_row]


def test_live_stock_accumulates_while_no_pair_is_active(
    warehouse, books_of, sales, purchases
):
    for active in (False, True):
        sources, zones = books_of(stations=[station(1, active=active)]), (
            sales,
            purchases,
        )
        sales.deliver([sale("2025-02-01", 40)])
        query = start_stock_stream(
            warehouse, sources, *[z.stream for z in zones], day("2025-01-01")
        )
        query.awaitTermination()
    assert values(warehouse.live_stock.read(), "stock") == [-80]


def test_alerts_match_sql_after_each_batch(
    spark, warehouse, awkward_dir, sales, purchases, tmp_path
):
    sources = Books(spark, awkward_dir)
    tables = {table: read_rows(awkward_dir, table) for table in TABLES}

    def get_batch_id(row):
        """Assign out-of-order batches: January, April, rows from 2024, then all remaining dates."""
        business_date = row["business_date"]
        return {1: 0, 4: 1}.get(
            business_date.month, 2 if business_date.year == 2024 else 3
        )

    def run_stream():
        start_alert_stream(
            warehouse, sources, sales.stream, purchases.stream
        ).awaitTermination()

    for batch_id in range(5):
        sales.deliver([row for row in tables["sales"] if get_batch_id(row) == batch_id])
        purchases.deliver(
            [row for row in tables["purchases"] if get_batch_id(row) == batch_id]
        )
        if batch_id == 3:
            with stopped_at(warehouse.live_alerts, "replace"):
                run_stream()
        run_stream()
        delivered_tables = tables | {"sales": sales.rows, "purchases": purchases.rows}
        data_dir = write_source_tables(
            tmp_path / f"so-far-{batch_id}", **delivered_tables
        )
        assert_matches_sql(warehouse.live_alerts.read(), inventory_sql.ALERTS, data_dir)
    assert_matches_sql(
        warehouse.live_inventory.read(), inventory_sql.LEDGER, awkward_dir
    )


def test_anomaly_flag_updates_as_daily_litres_accumulate(warehouse, books_of, sales):
    sources = books_of(
        sales=daily_sales_series([90, 100, 110] * 10) + [sale("2025-01-01", 90_000)]
    )

    def deliver_and_run(*rows):
        sales.deliver(list(rows))
        return run_stream()

    def run_stream():
        start_anomaly_stream(
            warehouse, sources, sales.stream, day("2025-01-01")
        ).awaitTermination()
        return values(warehouse.live_anomalies.read(), "litres", "direction")

    unscored_sales = [sale("2024-12-31", 1), sale("2025-01-05", 1, station_id=2)]
    assert deliver_and_run(sale("2025-01-05", 10), *unscored_sales) == [(10, "baja")]
    assert deliver_and_run(sale("2025-01-05", 90)) == []
    with stopped_at(warehouse.live_anomalies, "replace"):
        deliver_and_run(sale("2025-01-05", 200))
    assert run_stream() == [(300, "alta")]


def test_deduplication_keeps_first_valid_arrival(
    spark, warehouse, awkward_dir, tmp_path
):
    sources = Books(spark, awkward_dir)
    expected = plain_load(awkward_dir, "modified_at")
    landing_zone = LandingZone(spark, tmp_path / "files", schemas.INVOICE_FILES)
    files = sorted(
        read_rows(awkward_dir, "files"), key=itemgetter("modified_at", "file_path")
    )
    for start in range(0, len(files), 60):
        landing_zone.deliver(files[start : start + 60])
        if start:
            with (stopped_at if start == 60 else stopped_after)(
                warehouse.registry, "append"
            ):
                start_invoice_stream(
                    warehouse, sources, landing_zone.stream
                ).awaitTermination()
        start_invoice_stream(warehouse, sources, landing_zone.stream).awaitTermination()

    assert_same_rows(
        warehouse.load_journal.read().select("file_path", "outcome"), expected.files
    )
    assert_same_rows(warehouse.registry.read().drop("loaded_at"), expected.registry())
    assert_same_rows(warehouse.sales.read().drop("loaded_at"), expected.facts("venta"))
    assert_same_rows(
        warehouse.purchases.read().drop("loaded_at"), expected.facts("compra")
    )
    quarantined_df = warehouse.quarantine.read().drop("loaded_at", "digest")
    assert_same_rows(quarantined_df, expected.with_outcome("error"))


def test_inbox_files_are_read_once(warehouse, books_of, tmp_path):
    sources, root = books_of(), tmp_path / "buzón 1"
    (root / "in/sales").mkdir(parents=True)
    for name in ("año 100% (1).xml", "copy.xml"):
        (root / "in/sales" / name).write_text(invoice("A"), encoding="utf-8")
        start_inbox_stream(warehouse, sources, str(root)).awaitTermination()
    assert values(warehouse.load_journal.read(), "file_path", "outcome") == [
        ("in/sales/año 100% (1).xml", "procesado"),
        ("in/sales/copy.xml", "duplicado"),
    ]


def write_inbox_file(root, name, content, mtime=None):
    path = root / "in/sales" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")
    os.utime(path, mtime and (mtime, mtime))


def test_hidden_empty_and_old_files_are_not_skipped(warehouse, books_of, tmp_path):
    sources, root = books_of(), tmp_path / "inbox"
    for name, content in {
        "_b.xml": invoice("B"),
        ".c.xml": invoice("C"),
        "empty.xml": "",
    }.items():
        write_inbox_file(root, name, content)
    start_inbox_stream(warehouse, sources, str(root)).awaitTermination()
    assert values(warehouse.quarantine.read(), "file_path") == ["in/sales/empty.xml"]

    write_inbox_file(root, "old.xml", invoice("O"), TWO_YEARS_AGO)
    write_inbox_file(root, "empty.xml", invoice("Repaired"))
    with stopped_at(warehouse.sales, "append"):
        start_inbox_stream(warehouse, sources, str(root)).awaitTermination()
    start_inbox_stream(warehouse, sources, str(root)).awaitTermination()
    assert values(warehouse.sales.read(), "uuid") == ["B", "C", "O", "Repaired"]
    assert warehouse.load_journal.read().count() == 5


@pytest.mark.parametrize("files_per_batch, loads", [(None, 1), (2, 2)])
def test_deduplication_tie_break_is_independent_of_batch_size(
    warehouse, books_of, tmp_path, files_per_batch, loads
):
    for name, mtime in zip("cdba", [TWO_YEARS_AGO] * 3 + [None]):
        write_inbox_file(tmp_path / "inbox", f"{name}.xml", invoice("A"), mtime)
    query = start_inbox_stream(
        warehouse, books_of(), str(tmp_path / "inbox"), None, files_per_batch
    )
    query.awaitTermination()
    assert values(warehouse.registry.read(), "file_name") == ["b.xml"]
    assert (
        len(warehouse.load_journal.tags()),
        warehouse.load_journal.read().count(),
    ) == (loads, 4)


def test_late_file_with_old_mtime_is_read_and_counted_once(warehouse, sales):
    stream_df, read_counter = with_read_counter(sales.stream)
    for litres, mtime in [(10, None), (5, TWO_YEARS_AGO), (1, None)]:
        sales.deliver([sale("2025-01-01", litres)], mtime)
        follow_sales(warehouse, stream_df).awaitTermination()
    assert values(warehouse.live_daily_sales.read(), "litres") == [16]
    assert read_counter.value == 3


def test_newly_active_pair_is_added_to_live_inventory(
    warehouse, books_of, sales, purchases
):
    snapshots = [snapshot("2024-12-31", 500, station_id=2)]
    for business_date, active in [("2025-01-01", False), ("2025-01-03", True)]:
        sources = books_of(
            stations=[station(1), station(2, active=active)], snapshots=snapshots
        )
        sales.deliver([sale(business_date, 10, station_id=2)])
        start_alert_stream(
            warehouse, sources, sales.stream, purchases.stream
        ).awaitTermination()
    activated_station_df = warehouse.live_inventory.read().filter("station_id = 2")
    assert values(activated_station_df, "closing") == [480, 490, 490]
