"""Tests for inventory ledger rules and parity between incremental refreshes and full rebuilds."""

from decimal import Decimal
from itertools import groupby

import pytest

from tankbook.period import Period
from tankbook.plans import inventory, notices
from tankbook.queries import inventory as queries
from tankbook.queries import inventory_sql
from tankbook.queries.defaults import QUARTER_CLOSE
from tankbook.sources.books import Books
from tankbook.sources.tables import WriteMetrics
from tests.builders import day, purchase, sale, snapshot, station
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql, values

WEEK_TABLES = {
    "purchases": [
        purchase("2025-01-01", 1000),
        purchase("2025-01-07", 200),
        purchase("2025-01-08", 50),
    ],
    "sales": [
        sale("2025-01-01", 300),
        sale("2025-01-03", 600),
        sale("2025-01-04", "0.01"),
        sale("2025-01-05", "99.99"),
        sale("2025-01-06", 50),
    ],
}


def column_values_by_date(rows, column):
    return [value for _, value in values(rows, "business_date", column)]


def test_alert_levels_use_exact_balance_not_rounded_fill_pct(books_of):
    stock = inventory.Stock(books_of(**WEEK_TABLES))
    ledger = stock.by_day().toArrow().to_pylist()
    alerts = stock.alerts().toArrow().to_pylist()

    assert column_values_by_date(ledger, "closing") == [
        700,
        700,
        100,
        Decimal("99.99"),
        0,
        -50,
        150,
        200,
    ]
    assert column_values_by_date(ledger, "opening") == [
        0,
        *column_values_by_date(ledger, "closing")[:-1],
    ]
    assert column_values_by_date(ledger, "fill_pct") == [70, 70, 10, 10, 0, -5, 15, 20]
    assert column_values_by_date(ledger, "status")[2:7] == [
        "Normal",
        "Alerta",
        "Alerta",
        "Critico",
        "Normal",
    ]
    severities = [
        "Advertencia",
        "Crítico",
        "Crítico",
        "Error",
        "Información",
        "Información",
    ]
    assert column_values_by_date(alerts, "severity") == severities
    assert column_values_by_date(alerts, "response_hours") == [24, 4, 4, 0, 48, 48]


@pytest.mark.parametrize("capacity", [None, 0, -1000])
def test_only_negative_stock_alerts_without_valid_capacity(books_of, capacity):
    alerts_df = inventory.Stock(
        books_of(stations=[station(1, capacity)], **WEEK_TABLES)
    ).alerts()
    assert values(alerts_df, "closing", "fill_pct", "severity") == [
        (-50, None, "Error")
    ]


def test_rerun_does_not_change_balances_or_duplicate_alerts(warehouse, books_of):
    sources = books_of(**WEEK_TABLES)
    assert inventory.refresh_inventory(warehouse, sources) == WriteMetrics(inserted=6)
    assert inventory.refresh_inventory(warehouse, sources) == WriteMetrics(updated=6)
    assert values(warehouse.inventory.read_audited(), "changed") == [False] * 8


def test_late_arriving_purchase_clears_subsequent_alerts(warehouse, books_of):
    inventory.refresh_inventory(warehouse, books_of(**WEEK_TABLES))
    late_purchase = purchase("2025-01-04", 210)
    sources = books_of(
        sales=WEEK_TABLES["sales"], purchases=[*WEEK_TABLES["purchases"], late_purchase]
    )
    inventory.refresh_inventory(
        warehouse, sources, Period(day("2025-01-04"), day("2025-01-04"))
    )
    assert column_values_by_date(warehouse.alerts.read(), "closing") == [100, 160]


@pytest.mark.parametrize("sparse", [False, True])
def test_refreshing_non_contiguous_ranges_matches_rebuild(
    spark, warehouse, awkward_dir, sparse
):
    sources = Books(spark, awkward_dir)
    for period in (Period(end=day("2024-10-21")), Period(start=day("2025-02-10"))):
        inventory.refresh_ledger(warehouse, sources, period, movement_days_only=sparse)
    expected_sql = inventory_sql.SPARSE_LEDGER if sparse else inventory_sql.LEDGER
    assert_matches_sql(warehouse.inventory.read(), expected_sql, awkward_dir)


def test_sparse_refresh_updates_stored_days_without_movements(warehouse, books_of):
    initial_sources = books_of(sales=[sale("2025-01-01", 1), sale("2025-01-03", 1)])
    inventory.refresh_ledger(warehouse, initial_sources)
    updated_sources = books_of(
        sales=[sale("2025-01-01", 5), sale("2025-01-03", 1), sale("2025-01-09", 1)]
    )
    inventory.refresh_ledger(warehouse, updated_sources, movement_days_only=True)
    assert column_values_by_date(warehouse.inventory.read(), "closing") == [
        -5,
        -5,
        -6,
        -7,
    ]


def test_backfill_is_idempotent(spark, warehouse, awkward_dir):
    sources = Books(spark, awkward_dir)
    stored_period = inventory.refresh_ledger(
        warehouse, sources.loaded_before(QUARTER_CLOSE)
    )
    for expect_changes in (True, False):
        backfill_period = inventory.backfill_ledger(warehouse, sources, QUARTER_CLOSE)
        assert (
            stored_period.start
            < backfill_period.start
            < backfill_period.end
            == stored_period.end
        )
        assert (
            any(values(warehouse.inventory.read_audited(), "changed")) == expect_changes
        )


def test_notification_is_enqueued_once_per_severity_and_channel(warehouse, books_of):
    def enqueue(*litres):
        sources = books_of(
            purchases=[purchase(f"2025-01-0{n}", x) for n, x in enumerate(litres, 1)]
        )
        return notices.enqueue_notifications(
            warehouse, inventory.Stock(sources).alerts()
        ).rows

    assert [enqueue(120, 60), enqueue(50, 140), enqueue(120, 60), enqueue(900, 1)] == [
        2,
        2,
        0,
        0,
    ]
    assert values(
        warehouse.outbox.read(), "run_no", "closing", "severity", "channel"
    ) == [
        (1, 120, "Advertencia", "Email"),
        (1, 180, "Información", "Log sistema"),
        (2, 50, "Crítico", "Email"),
        (2, 50, "Crítico", "SMS"),
    ]


def test_recalculating_balances_counts_inserts_and_updates(warehouse, books_of):
    snapshots = [
        snapshot("2024-06-01", 5000),
        snapshot("2025-01-03", 1),
        snapshot("2025-01-09", 2),
    ]
    sources = books_of(snapshots=snapshots, **WEEK_TABLES)
    start, end = day("2025-01-02"), day("2025-01-03")

    assert (
        inventory.recalculate_balances(warehouse, sources, Period(end, start))
        == WriteMetrics()
    )
    assert column_values_by_date(warehouse.balances.read(), "closing") == [5000, 1, 2]
    assert inventory.recalculate_balances(
        warehouse, sources, Period(start, end)
    ) == WriteMetrics(1, 1)
    assert column_values_by_date(warehouse.balances.read(), "closing") == [
        5000,
        5000,
        4400,
        2,
    ]


def test_reversed_range_leaves_snapshots_unchanged(spark, books_of):
    sources = books_of(snapshots=[snapshot("2025-01-03", 1)], **WEEK_TABLES)
    reversed_range = Period(day("2025-01-05"), day("2025-01-01"))
    result_df = queries.inventory_range_upsert(spark, sources, reversed_range)
    assert values(result_df, "closing", "action") == [(1, None)]


def test_average_cost_matches_iterative_reference(spark, data_dir):
    statement = f"""
        SELECT * FROM ({inventory_sql.LEDGER}) LEFT JOIN (
            SELECT station_id, product_id, business_date, sum(total) AS spent
            FROM fuel_purchases GROUP BY ALL
        ) USING (station_id, product_id, business_date)
        ORDER BY station_id, product_id, business_date
    """
    ledger = run_sql(statement, data_dir).to_pylist()
    expected = []
    for _, daily_rows in groupby(
        ledger, key=lambda row: (row["station_id"], row["product_id"])
    ):
        avg_cost = None
        for row in daily_rows:
            if row["bought"]:
                on_hand = 0 if avg_cost is None else max(row["opening"], 0)
                avg_cost = (on_hand * (avg_cost or 0) + row["spent"]) / (
                    on_hand + row["bought"]
                )
            if avg_cost is not None:
                valuation = {
                    "unit_cost": avg_cost,
                    "cost_of_sales": row["sold"] * avg_cost,
                    "stock_value": max(row["closing"], 0) * avg_cost,
                }
                expected.append(row | valuation)
    assert expected
    assert_same_rows(queries.stock_average_cost(spark, data_dir), expected)
