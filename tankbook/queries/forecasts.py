"""Demand forecast, forecast accuracy and purchase planning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tankbook.operators import catalogue, forecast
from tankbook.operators.forecast import COMPONENTS, ESTIMATES
from tankbook.plans.inventory import Stock
from tankbook.plans.models import (
    compute_active_series,
    refresh_backtest,
    refresh_forecasts,
)
from tankbook.queries.defaults import PREVIOUS_FORECAST
from tankbook.schemas import DAILY_KEY
from tankbook.sources.books import Books, SourceTablesOrPath, open_source_tables
from tankbook.sources.warehouse import Warehouse


def demand_forecast(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return each series' 30-day forecast in litres, 80% interval and fitted values."""
    warehouse = Warehouse.temporary(spark)
    refresh_forecasts(warehouse, compute_active_series(open_source_tables(spark, data)))
    return warehouse.forecasts.read()


def forecast_status(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Run the forecast and report each active station-product pair as fitted, skipped or failed."""
    tables = open_source_tables(spark, data)
    fits = refresh_forecasts(Warehouse.temporary(spark), compute_active_series(tables))
    return forecast.fit_summary(
        fits, catalogue.get_active_pairs(tables.stations, tables.products)
    )


def forecast_table_refresh(
    spark: SparkSession,
    data: SourceTablesOrPath,
    built_at: datetime = PREVIOUS_FORECAST,
) -> DataFrame:
    """Build forecasts as of ``built_at``, refit on all sales and return the refreshed table."""
    tables = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    refresh_forecasts(warehouse, compute_active_series(tables.loaded_before(built_at)))
    refresh_forecasts(warehouse, compute_active_series(tables))
    return warehouse.forecasts.read_audited().select(
        *DAILY_KEY, "kind", "action", *ESTIMATES
    )


def actual_vs_forecast(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Compare actual litres with the fitted values and the prediction interval."""
    residuals = forecast.with_residuals(
        _compute_forecasts(open_source_tables(spark, data))
    )
    return residuals.select(
        *DAILY_KEY, "kind", "actual", *ESTIMATES, "residual", "in_band"
    )


def demand_components(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Decompose each series into trend (litres) and relative weekly, monthly and yearly seasonality."""
    return _compute_forecasts(open_source_tables(spark, data)).select(
        *DAILY_KEY, "kind", *COMPONENTS
    )


def forecast_backtest(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Backtest each series on a holdout of its last 30 days against a same-weekday naive baseline."""
    warehouse = Warehouse.temporary(spark)
    refresh_backtest(warehouse, compute_active_series(open_source_tables(spark, data)))
    return warehouse.backtests.read()


def forecast_accuracy(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return model and naive baseline holdout errors, and interval coverage, per series."""
    return forecast.accuracy(
        forecast.backtest(compute_active_series(open_source_tables(spark, data)))
    )


def forecast_purchase_plan(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the projected stockout date and order quantity for each fuel."""
    tables = open_source_tables(spark, data)
    stock = Stock(tables)
    return forecast.purchase_plan(
        _compute_forecasts(tables), stock.on_last_day(), stock.last_day
    )


def _compute_forecasts(books: Books) -> DataFrame:
    return forecast.estimates(forecast.fit_demand(compute_active_series(books)))
