"""Summary reports and KPIs for management."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, max_by, when

from tankbook import labels
from tankbook.frames import union_by_name
from tankbook.functions.amounts import mean_price, coalesce_zero, percent, total
from tankbook.period import Period
from tankbook.schemas import STATION_PRODUCT_KEY

# Lookback windows, in days, for the summary's volumes and mean price.
VOLUME_DAYS = 30
PRICE_DAYS = 7


def lookback_period(as_of: date, days: int = VOLUME_DAYS) -> Period:
    """Return an open-ended period from ``days`` before ``as_of``, so later facts are included."""
    return Period(start=as_of - timedelta(days=days))


def build_pair_summary(
    pairs: DataFrame,
    daily_sales: DataFrame,
    weekly_purchases: DataFrame,
    stock: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize recent sales, purchases, mean price and current stock per station-product pair.

    Purchase weeks that start before the lookback window are excluded entirely.
    """
    lookback = lookback_period(as_of)
    in_price_window = lookback_period(as_of, PRICE_DAYS).contains()
    sales_totals = (
        daily_sales.filter(lookback.contains())
        .withColumn("recent_price", when(in_price_window, col("avg_price")))
        .groupBy(*STATION_PRODUCT_KEY)
        .agg(
            total("litres").alias("litres_sold_30d"),
            total("amount").alias("sales_amount_30d"),
            F.sum("line_count").alias("lines_30d"),
            mean_price("recent_price").alias("avg_price_7d"),
        )
    )
    purchase_totals = (
        weekly_purchases.filter(lookback.contains("week_start"))
        .groupBy(*STATION_PRODUCT_KEY)
        .agg(
            total("litres").alias("litres_bought_30d"),
            total("cost").alias("purchase_cost_30d"),
        )
    )
    current_stock = stock.selectExpr(
        *STATION_PRODUCT_KEY, "closing AS current_stock", "status AS stock_status"
    )
    measures = [
        "litres_sold_30d",
        "sales_amount_30d",
        "lines_30d",
        "litres_bought_30d",
        "purchase_cost_30d",
        "current_stock",
    ]
    return (
        pairs.join(sales_totals, STATION_PRODUCT_KEY, "left")
        .join(purchase_totals, STATION_PRODUCT_KEY, "left")
        .join(current_stock, STATION_PRODUCT_KEY, "left")
        .select(
            *STATION_PRODUCT_KEY,
            "station",
            "product",
            *[coalesce_zero(name).alias(name) for name in measures],
            "stock_status",
            coalesce_zero("avg_price_7d").alias("avg_price_7d"),
        )
    )


def compute_kpis(
    sales: DataFrame, margins: DataFrame, anomalies: DataFrame, open_alerts: DataFrame
) -> DataFrame:
    """Return the six chain-wide KPIs in one row. The margin excludes fuels with no purchases."""
    revenue_with_cost = F.sum(when(isnotnull("margin"), col("revenue")))
    kpi_dfs = [
        margins.agg(
            total("revenue").alias("revenue"),
            total("litres_sold").alias("litres"),
            percent(F.sum("margin"), revenue_with_cost).alias("margin_pct"),
        ),
        sales.agg(count_distinct("uuid").alias("invoice_count")),
        anomalies.agg(count("*").alias("anomaly_count")),
        open_alerts.agg(count("*").alias("open_alert_count")),
    ]
    combined = union_by_name(*kpi_dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def summarize_results_per_pair(
    pairs: DataFrame,
    ledger: DataFrame,
    daily_sales: DataFrame,
    anomalies: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Summarize the stored stock, anomaly and forecast results in one row per pair."""
    day = col("business_date")
    is_prediction = col("kind") == labels.PREDICTION
    aggregations = [
        (ledger, {"closing": max_by("closing", day), "status": max_by("status", day)}),
        (daily_sales, {"day_count": count("*")}),
        (anomalies, {"anomaly_count": count("*"), "last_anomaly_date": F.max(day)}),
        (
            forecasts,
            {
                "forecast_rows": count("*"),
                "horizon_end": F.max(when(is_prediction, day)),
                "forecast_litres": F.round(
                    F.sum(when(is_prediction, col("predicted"))), 2
                ),
            },
        ),
    ]
    result = pairs.select(*STATION_PRODUCT_KEY)
    for table, measures in aggregations:
        summary = table.groupBy(*STATION_PRODUCT_KEY).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )
        result = result.join(summary, STATION_PRODUCT_KEY, "left")
    return result.fillna(0, ["day_count", "anomaly_count", "forecast_rows"])


def build_nightly_report(
    pairs: DataFrame,
    daily_sales: DataFrame,
    ledger: DataFrame,
    alerts: DataFrame,
    queued_notifications: DataFrame,
) -> DataFrame:
    """Summarize a run per pair: litres, latest balance, alerts and newly queued notifications."""
    results = union_by_name(
        daily_sales.select(*STATION_PRODUCT_KEY, "litres"),
        ledger.select(*STATION_PRODUCT_KEY, "business_date", "closing"),
        alerts.select(*STATION_PRODUCT_KEY, "severity"),
        queued_notifications.select(*STATION_PRODUCT_KEY, "channel"),
    )
    summary = results.groupBy(*STATION_PRODUCT_KEY).agg(
        total("litres").alias("litres"),
        F.max("business_date").alias("ledger_end"),
        max_by("closing", "business_date").alias("closing"),
        count("severity").alias("alert_count"),
        count("channel").alias("queued"),
    )
    zero_filled_cols = {
        name: coalesce_zero(name) for name in ("litres", "alert_count", "queued")
    }
    return (
        pairs.select(*STATION_PRODUCT_KEY)
        .join(summary, STATION_PRODUCT_KEY, "left")
        .withColumns(zero_filled_cols)
    )
