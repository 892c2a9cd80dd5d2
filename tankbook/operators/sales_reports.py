"""Aggregations for the dashboard's sales pages. Includes facts from active and inactive stations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asinh,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    floor,
    lag,
    lit,
    struct,
    when,
)

from tankbook.functions.amounts import (
    cast_to_total_type,
    fact_total,
    mean_price,
    coalesce_zero,
    percent,
    total,
)
from tankbook.functions.calendar import iso_weekday, month_start
from tankbook.operators.catalogue import with_product_name, with_station_name
from tankbook.operators.rollups import litres_by_shift, union_movements
from tankbook.period import Period
from tankbook.schemas import STATION_PRODUCT_KEY

# Ranking bands per natural-log unit of volume, making each band about 0.1% wide.
_BANDS_PER_LOG_UNIT = 1_000


def volume_aggregates() -> list[Column]:
    """Return the ``litres`` and ``amount`` aggregate expressions for grouped sales."""
    return [fact_total("litres").alias("litres"), fact_total("total").alias("amount")]


def summarize_sales_for_day(
    sales: DataFrame, stations: DataFrame, products: DataFrame, day: date
) -> DataFrame:
    """Aggregate sales on ``day`` by station and product, adding their names where available."""
    counts = [
        count("*").alias("line_count"),
        count_distinct("uuid").alias("invoice_count"),
    ]
    totals = (
        sales.filter(Period(day, day).contains())
        .groupBy(*STATION_PRODUCT_KEY)
        .agg(*volume_aggregates(), *counts)
    )
    return with_product_name(with_station_name(totals, stations), products).select(
        *STATION_PRODUCT_KEY,
        "station",
        "product",
        "litres",
        "amount",
        "line_count",
        "invoice_count",
    )


def aggregate_by_weekday_and_shift(sales: DataFrame) -> DataFrame:
    by_weekday = sales.groupBy(iso_weekday().alias("weekday"))
    return by_weekday.agg(*litres_by_shift(), fact_total("litres").alias("litres"))


def aggregate_by_fuel(sales: DataFrame) -> DataFrame:
    """Compute total litres, total amount and mean price per fuel."""
    return sales.groupBy("product_id").agg(
        *volume_aggregates(), mean_price("unit_price").alias("avg_price")
    )


def with_shares(fuel_totals: DataFrame) -> DataFrame:
    """Add each fuel's share of total litres and amount. ``fuel_totals`` should be materialized."""
    measures = ["litres", "amount"]
    grand_totals = fuel_totals.agg(
        struct(*[F.sum(name).alias(name) for name in measures])
    ).scalar()
    shares = {
        f"{name}_share_pct": percent(col(name), grand_totals[name]) for name in measures
    }
    return fuel_totals.withColumns(shares)


def trend(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate sales and purchases per fuel by day and month. Months roll up the daily totals."""
    measure_aliases = {
        "sold": "litres_sold",
        "earned": "sales_amount",
        "bought": "litres_bought",
        "spent": "purchase_cost",
    }
    period_starts = create_map(lit("day"), "business_date", lit("month"), month_start())
    return (
        union_movements(sales, purchases)
        .groupBy("product_id", "business_date")
        .agg(*[fact_total(measure).alias(measure) for measure in measure_aliases])
        .select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "product_id")
        .agg(
            *[total(measure).alias(name) for measure, name in measure_aliases.items()],
            cast_to_total_type(total("bought") - total("sold")).alias("net_litres"),
        )
    )


def aggregate_by_station_month(sales: DataFrame) -> DataFrame:
    """Compute ``litres`` and ``revenue`` per station and month."""
    by_station_month = sales.groupBy("station_id", month_start().alias("month_start"))
    return by_station_month.agg(*volume_aggregates()).withColumnRenamed(
        "amount", "revenue"
    )


def rank_stations(monthly_sales: DataFrame) -> DataFrame:
    """Add each station's share of chain volume, rank and month-over-month growth.

    ``monthly_sales`` is scanned twice, so it should be materialized.
    """
    litres = col("litres")
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(station_window) == add_months(
        "month_start", -1
    )
    prev_litres = when(is_consecutive, lag(litres).over(station_window))
    return _with_litres_rank(monthly_sales).withColumn(
        "growth_pct", percent(litres - prev_litres, prev_litres)
    )


def _with_litres_rank(monthly_sales: DataFrame) -> DataFrame:
    """Add ``litres_rank`` and ``share_pct`` without shuffling a whole month into one partition.

    A station's rank is the number of stations in higher volume bands plus its rank within its band.
    """
    litres = col("litres")
    band_key = ["month_start", "band"]
    banded = monthly_sales.withColumn(
        "band", floor(asinh(litres) * _BANDS_PER_LOG_UNIT)
    )
    month_window = Window.partitionBy("month_start")
    higher_bands_window = month_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_stats = (
        banded.groupBy(*band_key)
        .agg(count("*").alias("stations"), F.sum(litres).alias("litres"))
        .select(
            *band_key,
            coalesce_zero(F.sum("stations").over(higher_bands_window)).alias("ahead"),
            F.sum(litres).over(month_window).alias("chain_litres"),
        )
    )
    rank = col("ahead") + F.rank().over(
        Window.partitionBy(*band_key).orderBy(litres.desc())
    )
    return banded.join(band_stats, band_key).select(
        *monthly_sales.columns,
        percent(litres, col("chain_litres")).alias("share_pct"),
        rank.cast("int").alias("litres_rank"),
    )
