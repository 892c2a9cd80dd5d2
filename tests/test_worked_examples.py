"""Test complex reports on small datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest
from tankbook.operators.facts import compute_invoice_totals
from tankbook.plans.ingest import load_invoices
from tankbook.queries import anomalies, inventory, quality, reports
from tests.builders import (
    day,
    file,
    followup,
    invoice,
    line,
    purchase,
    registry_entry,
    sale,
    daily_sales_series,
    snapshot,
    station,
)
from tests.comparing import values

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")
APRIL = day("2025-04-01")


def test_drilldown_counts_distinct_invoices_in_each_subtotal(spark, books_of):
    sales = [
        sale("2025-01-05", 1, uuid="A", product_id=1),
        sale("2025-01-05", 2, uuid="A", product_id=65, line_no=65),
        sale("2025-01-06", 4, uuid="a", product_id=65),
        sale("2025-02-01", 8, uuid="A", product_id=129, line_no=129),
    ]
    totals_df = reports.sales_drilldown_totals(spark, books_of(sales=sales))
    for station_filter in ("station_id IS NULL", "station_id = 1"):
        columns = ["product_id", "month_start", "litres", "line_count", "invoice_count"]
        assert values(totals_df.filter(station_filter), *columns) == [
            (None, None, 15, 4, 2),
            (None, JANUARY, 7, 3, 2),
            (None, FEBRUARY, 8, 1, 1),
            (1, None, 1, 1, 1),
            (1, JANUARY, 1, 1, 1),
            (65, None, 6, 2, 2),
            (65, JANUARY, 6, 2, 2),
            (129, None, 8, 1, 1),
            (129, FEBRUARY, 8, 1, 1),
        ]


def test_registry_issues_are_classified_by_first_matching_rule(spark, books_of):
    def make_sale_lines(uuid, *line_numbers, **fields):
        return [
            sale("2025-01-01", 1, uuid=uuid, line_no=n, **fields) for n in line_numbers
        ]

    line_counts = {
        "fine": 2,
        "shop": 0,
        "lost": 2,
        "extra": 2,
        "moved": 1,
        "kind": 1,
        "both": 1,
    }
    sources = books_of(
        registry=[registry_entry(uuid, count) for uuid, count in line_counts.items()],
        sales=[
            *make_sale_lines("fine", 1, 65),
            *make_sale_lines("FINE", 1, 65, 129),
            *make_sale_lines("extra", 1, 65, 65, station_id=2),
            *make_sale_lines("moved", 1, station_id=2),
            *make_sale_lines("both", 1),
        ],
        purchases=[purchase("2025-01-01", 1, uuid=uuid) for uuid in ("kind", "both")],
    )
    issues_df = quality.registry_fact_reconciliation(spark, sources)
    assert values(issues_df, *issues_df.columns) == [
        ("FINE", "unregistered", None, 3, 0),
        ("both", "lines_extra", 1, 2, 0),
        ("extra", "lines_extra", 2, 3, 1),
        ("kind", "misfiled", 1, 1, 0),
        ("lost", "lines_missing", 2, 0, 0),
        ("moved", "misfiled", 1, 1, 0),
    ]


def test_quality_report_counts_violations_and_fails_at_exactly_five_percent(
    spark, books_of
):
    date = "2025-01-01"
    sales = [sale(date, 1, uuid="A", line_no=line_no) for line_no in (1, 65, 129)]
    sales += [sale(date, 1, total="20.01"), sale(date, 1, total="20.011")]
    sales += [sale(date, 1, price=0, customer_tax_id=""), sale(date, 1, product_id=65)]
    sales += [sale(date, 1, uuid="A", line_no=65, station_id=2)]
    sales += [sale(date, 1, station_id=2, customer_tax_id=" ") for _ in range(19)]
    purchases = [purchase(date, 1, uuid="A", supplier_tax_id=None)]
    purchases += [purchase(date, 1) for _ in range(20)]
    stations = [station(1), station(2, active=False)]
    sources = books_of(stations=stations, sales=sales, purchases=purchases)
    report_df = quality.fact_quality_report(spark, sources)
    assert values(report_df, *report_df.columns) == [
        ("compra", 1, 21, 0, 1, 0, 0, 0, 1, True),
        ("venta", 1, 7, 1, 1, 1, 1, 1, 4, False),
        ("venta", 2, 20, 1, 0, 0, 0, 0, 1, False),
    ]


def test_tied_stations_share_rank_and_growth_requires_previous_month(spark, books_of):
    sales = [
        (1, JANUARY, 40),
        (2, JANUARY, 40),
        (3, JANUARY, 20),
        (1, FEBRUARY, 50),
        (1, APRIL, 9),
    ]
    sources = books_of(
        sales=[sale(date, litres, station_id=sid) for sid, date, litres in sales]
    )
    columns = [
        "month_start",
        "station_id",
        "station",
        "share_pct",
        "litres_rank",
        "growth_pct",
    ]
    assert values(reports.station_benchmark(spark, sources), *columns) == [
        (JANUARY, 1, "Centro", 40, 1, None),
        (JANUARY, 2, None, 40, 1, None),
        (JANUARY, 3, None, 20, 3, None),
        (FEBRUARY, 1, "Centro", 100, 1, 25),
        (APRIL, 1, "Centro", 100, 1, None),
    ]


def test_as_of_cost_includes_purchases_at_the_sale_timestamp(spark, books_of):
    noon = "2025-01-10 12:00:00"
    purchases = [
        purchase("2025-01-02", 9, 15),
        purchase(noon, 9, 21),
        purchase(noon, 9, 19),
    ]
    sales = [
        sale("2025-01-01", 1, price=0),
        sale("2025-01-10 11:59:59.999999", 2, price=20),
    ]
    sales += [sale(noon, "0.125", price=20)] * 2 + [sale("2025-06-01", 4, price=21)]
    losses_df = reports.sales_below_cost(
        spark, books_of(sales=sales, purchases=purchases * 2)
    )
    assert values(losses_df, "unit_cost", "loss") == [(21, Decimal("0.13"))] * 2


def test_response_exactly_at_deadline_is_on_time(spark, books_of):
    followups = [
        followup("2025-01-01", "2025-01-02 06:00:00"),
        followup("2025-01-01", "2025-01-09 00:00:00"),
        followup("2025-01-02", "2025-01-03 06:00:00.000001"),
        followup("2025-01-03", "2025-01-03 18:00:00"),
        followup("2025-01-04"),
    ]
    purchases = [purchase("2025-01-01", 50), purchase("2025-01-04", 1)]
    sources = books_of(purchases=purchases, followups=followups)
    report_df = inventory.alert_response_compliance(spark, sources)
    assert values(report_df, *report_df.columns) == [
        (1, "Crítico", 4, 3, 2, pytest.approx(8 / 3))
    ]


def test_stock_reconciliation_uses_movements_after_previous_snapshot_date(
    spark, books_of
):
    sources = books_of(
        snapshots=[
            snapshot("2025-01-02", 500),
            snapshot("2025-01-05", 560),
            snapshot(APRIL, 570),
        ],
        sales=[
            sale("2025-01-02", 999),
            *[sale("2025-01-03", 15)] * 2,
            sale("2025-04-02", 999),
        ],
        purchases=[purchase("2025-01-05", 100)],
    )
    columns = [
        "previous_closing",
        "bought",
        "sold",
        "expected",
        "closing",
        "difference",
    ]
    assert values(inventory.stock_count_reconciliation(spark, sources), *columns) == [
        (500, 100, 30, 570, 560, -10),
        (560, 0, 0, 560, 570, 10),
    ]


def test_low_stock_episode_spans_both_alert_statuses_and_ends_at_ten_percent(
    spark, books_of
):
    # The daily closing balances are 200, 90, -10, -10, 40, 100 and 99.
    sources = books_of(
        purchases=[
            purchase(f"2025-01-0{n}", litres)
            for n, litres in [(1, 200), (5, 50), (6, 60)]
        ],
        sales=daily_sales_series([None, 110, 100, None, None, None, 1], "2025-01-01"),
    )
    episodes_df = inventory.low_stock_episodes(spark, sources)
    assert values(episodes_df, *episodes_df.columns[2:]) == [
        (
            day("2025-01-02"),
            day("2025-01-05"),
            4,
            2,
            -10,
            day("2025-01-03"),
            210,
            False,
        ),
        (day("2025-01-07"), day("2025-01-07"), 1, 0, 99, day("2025-01-07"), 1, True),
    ]


def test_invoice_totals_sum_accepted_lines_per_stored_invoice(warehouse, books_of):
    mixed_xml = invoice("A", line(), line("Hielo"), line(quantity="2.5", amount="50"))
    contents = {
        "sales/a": mixed_xml,
        "sales/copy": mixed_xml,
        "purchases/b": invoice("B"),
    }
    contents["sales/shop"] = invoice("C", line("Hielo"))
    load_invoices(
        warehouse, books_of(files=[file(f"in/{n}.xml", x) for n, x in contents.items()])
    )
    tables = (warehouse.load_journal, warehouse.sales, warehouse.purchases)
    totals_df = compute_invoice_totals(*[table.read() for table in tables])
    assert values(totals_df, "file_path", "kind", "fact_count", "litres", "amount") == [
        ("in/purchases/b.xml", "compra", 1, 10, 200),
        ("in/sales/a.xml", "venta", 2, 12.5, 250),
        ("in/sales/shop.xml", "venta", 0, 0, 0),
    ]
