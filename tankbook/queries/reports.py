"""Dashboard queries: summaries, sales, margins and dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tankbook.functions.amounts import total
from tankbook.operators import (
    anomalies,
    catalogue,
    dimensions,
    drilldown,
    management,
    margins,
    rollups,
    sales_reports,
)
from tankbook.plans.inventory import Stock
from tankbook.plans.rollups import refresh_customers, refresh_suppliers
from tankbook.queries.defaults import CALENDAR_END, REPORT_DAY
from tankbook.schemas import DAILY_KEY
from tankbook.sources.books import SourceTablesOrPath, open_source_tables
from tankbook.sources.scratch import materialize
from tankbook.sources.warehouse import Warehouse


def executive_summary(
    spark: SparkSession, data: SourceTablesOrPath, as_of: date = REPORT_DAY
) -> DataFrame:
    """Summarize 30-day sales and purchases, current stock and recent price per active pair."""
    tables = open_source_tables(spark, data)
    stock = Stock(tables)
    lookback_filter = management.lookback_period(as_of).contains()
    return management.build_pair_summary(
        stock.pairs,
        rollups.daily_sales(tables.sales.filter(lookback_filter)),
        rollups.weekly_purchases(tables.purchases.filter(lookback_filter)),
        stock.on_last_day(),
        as_of,
    )


def headline_kpis(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return chain-wide revenue, litres and margin, with invoice, anomaly and open alert counts."""
    tables = open_source_tables(spark, data)
    # All KPIs except the invoice count derive from daily totals, so they share one fact table scan.
    aggregated = rollups.aggregate_daily_movements(
        tables.sales, tables.purchases, "earned", "spent"
    )
    daily_totals = materialize(aggregated, "days")
    series = daily_totals.filter("sold > 0").selectExpr(*DAILY_KEY, "sold AS litres")
    return management.compute_kpis(
        tables.sales,
        margins.compute_margin_per_fuel(daily_totals, add_up=total),
        anomalies.unusual_volumes(
            catalogue.filter_active_pairs(series, tables.stations, tables.products)
        ),
        Stock(tables, daily_totals).pending_alerts(),
    )


def sales_today(
    spark: SparkSession, data: SourceTablesOrPath, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate sales on ``day`` by station and fuel."""
    tables = open_source_tables(spark, data)
    return sales_reports.summarize_sales_for_day(
        tables.sales, tables.stations, tables.products, day
    )


def sales_purchases_trend(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Compare purchases and sales per fuel at daily and monthly grain."""
    tables = open_source_tables(spark, data)
    return sales_reports.trend(tables.sales, tables.purchases)


def shift_weekday_matrix(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Aggregate litres sold by weekday and shift for the heat map."""
    return sales_reports.aggregate_by_weekday_and_shift(
        open_source_tables(spark, data).sales
    )


def product_mix(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return each fuel's share of litres and revenue, and its average price."""
    tables = open_source_tables(spark, data)
    totals = materialize(sales_reports.aggregate_by_fuel(tables.sales), "fuels")
    fuel_shares = catalogue.with_product_name(
        sales_reports.with_shares(totals), tables.products
    )
    share_cols = ["litres_share_pct", "amount_share_pct"]
    return fuel_shares.select(
        "product_id", "product", "litres", "amount", *share_cols, "avg_price"
    )


def station_benchmark(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return monthly volume, share of chain volume, rank and growth per station."""
    tables = open_source_tables(spark, data)
    monthly_sales = materialize(
        sales_reports.aggregate_by_station_month(tables.sales), "months"
    )
    rankings = catalogue.with_station_name(
        sales_reports.rank_stations(monthly_sales), tables.stations
    )
    metric_cols = ["litres", "revenue", "share_pct", "litres_rank", "growth_pct"]
    return rankings.select("station_id", "month_start", "station", *metric_cols)


def sales_drilldown_totals(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return a sales cube over station, fuel and month, including subtotals."""
    sales = open_source_tables(spark, data).sales
    return drilldown.totals(
        sales, materialize(drilldown.count_invoices_by_fuel_set(sales), "footprints")
    )


def gross_margin(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Compute revenue minus cost of goods sold per fuel."""
    tables = open_source_tables(spark, data)
    fuel_margins = margins.compute_margin_per_fuel(
        rollups.union_movements(tables.sales, tables.purchases)
    )
    enriched = catalogue.with_product_name(fuel_margins, tables.products)
    return enriched.select("product_id", "product", *fuel_margins.columns[1:])


def buy_sell_price_spread(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Compute the spread between selling and purchase prices per station, fuel and week."""
    tables = open_source_tables(spark, data)
    return margins.compute_weekly_spread(tables.sales, tables.purchases)


def sales_below_cost(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Find sales priced below their pair's latest purchase cost, which suggest billing errors."""
    tables = open_source_tables(spark, data)
    upper_bounds = materialize(
        margins.compute_cost_upper_bounds(tables.purchases), "ceilings"
    )
    candidates = materialize(
        margins.filter_below_cost_candidates(tables.sales, upper_bounds), "suspects"
    )
    return margins.find_sales_below_cost(candidates, tables.purchases)


def supplier_dimension(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return the supplier dimension, built from purchases."""
    warehouse = Warehouse.temporary(spark)
    refresh_suppliers(warehouse, open_source_tables(spark, data).purchases)
    return warehouse.suppliers.read()


def customer_dimension(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return the customer dimension, built from sales."""
    warehouse = Warehouse.temporary(spark)
    refresh_customers(warehouse, open_source_tables(spark, data).sales)
    return warehouse.customers.read()


def calendar_dimension(
    spark: SparkSession, data: SourceTablesOrPath, until: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension for reports, covering at least the forecast horizon."""
    tables = open_source_tables(spark, data)
    return dimensions.build_calendar(
        rollups.union_movements(tables.sales, tables.purchases), until
    )
