"""End-to-end tests for the batch and streaming CLI commands."""

from pathlib import Path

import pytest

from tankbook import schemas
from tankbook.cli import main
from tests.builders import day, invoice, purchase, daily_sales_series, write_rows
from tests.comparing import values

SALES = daily_sales_series([100, 110] * 45 + [None, 400], "2025-03-31")
PURCHASES = [purchase("2025-03-31", 9950)]


@pytest.fixture
def tankbook(warehouse, books_of):
    sources = books_of(sales=SALES, purchases=PURCHASES)
    path_args = ["--data", sources.data_dir, "--warehouse", warehouse.root.path]
    return lambda *args: main([*path_args, *map(str, args)])


def test_batch_commands_end_to_end(spark, tankbook, warehouse, tmp_path, capsys):
    inbox_dir = tmp_path / "inbox/in/sales"
    inbox_dir.mkdir(parents=True)
    (inbox_dir / "a.xml").write_text(invoice("A"), encoding="utf-8")

    assert (
        tankbook("nightly", "--inbox-root", tmp_path / "inbox", "--movement-days-only")
        == 0
    )
    assert (inbox_dir / "procesados/a.xml").exists()
    assert warehouse.inventory.read().count() == 92
    tankbook("stock", "--from", "2025-06-01")
    tankbook("roll-up", "--from", "2025-07-01", "--to", "2025-07-01")
    assert warehouse.inventory.read().count() == 93

    for command in ("anomalies", "forecast", "backtest", "dimensions"):
        tankbook(command)
    assert values(warehouse.anomalies.read(), "litres") == [10, 400]
    assert warehouse.forecasts.span().end == day("2025-07-31")
    tankbook("forecast", "--horizon-days", 45, "--future-only")
    assert warehouse.forecasts.read_audited().filter("action IS NOT NULL").count() == 45
    assert values(warehouse.forecast_accuracy.read(), "day_count") == [29]
    assert values(warehouse.customers.read(), "invoice_count") == [1, 91]

    tankbook("query", "current_inventory", "--output", tmp_path / "answer")
    assert values(spark.read.parquet(str(tmp_path / "answer")), "closing") == [90]
    capsys.readouterr()
    tankbook("view", "run_history")
    assert "pipeline_completo" in capsys.readouterr().out
    tankbook("superseded")
    superseded_paths = capsys.readouterr().out.splitlines()
    table_names = {
        Path(path).relative_to(warehouse.root.path).parts[0]
        for path in superseded_paths
    }
    assert table_names == {
        "inventory",
        "alerts",
        "daily_sales",
        "forecasts",
        "heartbeats",
    }


def test_incremental_run_applies_streamed_invoices_to_inventory(
    tankbook, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing/in/sales"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a.xml").write_text(invoice("A"), encoding="utf-8")

    tankbook("stream-invoices", "--files", tmp_path / "landing")
    tankbook("incremental")
    assert min(values(warehouse.inventory.read(), "closing")) == 90


def test_models_require_refreshed_rollups(tankbook):
    with pytest.raises(RuntimeError, match="Refresh the rollups first"):
        tankbook("anomalies")


def test_stream_commands_process_available_data_and_exit(tankbook, warehouse, tmp_path):
    write_rows(tmp_path / "sales/0.parquet", SALES, schemas.SALES)
    write_rows(tmp_path / "purchases/0.parquet", PURCHASES, schemas.PURCHASES)
    sales_args = ["--sales", tmp_path / "sales"]
    purchases_args = ["--purchases", tmp_path / "purchases"]

    tankbook("stream-sales", *sales_args)
    tankbook("stream-purchases", *purchases_args, "--files-per-batch", 1)
    tankbook("stream-stock", *sales_args, *purchases_args, "--first-day", "2025-01-01")
    tankbook("stream-alerts", *sales_args, *purchases_args)
    tankbook("stream-anomalies", *sales_args, "--first-day", "2025-06-01")

    assert warehouse.live_daily_sales.read().count() == 91
    assert values(warehouse.live_weekly_purchases.read(), "litres") == [9950]
    assert values(warehouse.live_stock.read(), "stock") == [100]
    assert values(warehouse.live_alerts.read(), "severity") == ["Advertencia"]
    assert values(warehouse.live_anomalies.read(), "litres") == [400]
