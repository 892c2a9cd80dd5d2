"""Refresh the anomaly and forecast tables from the sales data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from tankbook import labels
from tankbook.functions.outliers import USUAL, Thresholds
from tankbook.operators import anomalies, catalogue, forecast, rollups
from tankbook.plans.runs import logged_run
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY
from tankbook.sources.books import Books
from tankbook.sources.scratch import materialize
from tankbook.sources.tables import WriteMetrics
from tankbook.sources.warehouse import Warehouse


def compute_active_series(sources: Books) -> DataFrame:
    """Aggregate daily litres per active station-product pair, the input to both models."""
    return catalogue.filter_active_pairs(
        rollups.aggregate_daily_litres(sources.sales),
        sources.stations,
        sources.products,
    )


def read_stored_series(warehouse: Warehouse, sources: Books) -> DataFrame:
    """Read daily litres per active pair from the daily sales rollup, avoiding a fact table scan."""
    if warehouse.daily_sales.is_new():
        raise RuntimeError(
            "The daily sales aren't stored yet. Refresh the rollups first."
        )
    daily_litres = warehouse.daily_sales.read().select(*DAILY_KEY, "litres")
    return catalogue.filter_active_pairs(
        daily_litres, sources.stations, sources.products
    )


def refresh_anomalies(
    warehouse: Warehouse, series: DataFrame, thresholds: Thresholds = USUAL
) -> WriteMetrics:
    """Detect volume anomalies over the full history and overwrite the anomalies table.

    New sales shift every baseline, so days that are no longer anomalous are deleted.
    """
    with logged_run(warehouse, "anomalies") as run:
        anomalies_df = anomalies.unusual_volumes(series, thresholds)
        return run.wrote(warehouse.anomalies.replace(anomalies_df))


def refresh_forecasts(
    warehouse: Warehouse,
    series: DataFrame,
    horizon_days: int = forecast.HORIZON_DAYS,
    future_only: bool = False,
    min_days: int = forecast.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Refit every series, upsert its rows, and return the fits.

    Historical rows replace predictions as sales arrive. A failed series is counted in the run log
    and keeps its existing rows. A fit that doesn't converge is also counted, but is still written.
    """
    with logged_run(warehouse, "forecasts") as run:
        fits = materialize(forecast.fit_demand(series, horizon_days, min_days), "fits")
        estimates = forecast.estimates(fits)
        if future_only:
            estimates = estimates.filter(col("kind") == labels.PREDICTION)
        run.wrote(warehouse.forecasts.upsert(estimates))
        series_label = format_string("station %d, fuel %d", *STATION_PRODUCT_KEY)
        run.met_problems(
            fits.select(*STATION_PRODUCT_KEY, "status", "settled").distinct(),
            series_failed=when(col("status") == forecast.BROKEN, series_label),
            fits_did_not_settle=when(col("settled") == 0, series_label),
        )
    return fits


def refresh_backtest(warehouse: Warehouse, series: DataFrame) -> WriteMetrics:
    """Store the model's predictions for the holdout period and its accuracy per series."""
    with logged_run(warehouse, "backtest") as run:
        metrics = run.wrote(warehouse.backtests.replace(forecast.backtest(series)))
        warehouse.forecast_accuracy.replace(
            forecast.accuracy(warehouse.backtests.read())
        )
    return metrics
