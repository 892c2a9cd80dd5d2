"""DuckDB reference SQL for the anomaly queries."""

from tankbook.queries.defaults import QUARTER_CLOSE
from tankbook.queries.inventory_sql import ACTIVE_PAIRS
from tankbook.queries.rollups_sql import (
    DAILY_SALES,
    loaded_before,
    rounded_quotient_sql,
    total,
)


def series_sql(sales: str = "fuel_sales") -> str:
    return f"""(
    SELECT station_id, product_id, business_date, {total("litres")} AS litres
    FROM {sales} SEMI JOIN {ACTIVE_PAIRS} USING (station_id, product_id) GROUP BY 1, 2, 3
    )"""


def baselines_sql(series: str) -> str:
    """Build the subquery for each series' baseline statistics.

    Quartiles use two more decimal places than litres, so they and the IQR fences are exact.
    """
    return f"""(
    SELECT station_id, product_id, count(*) AS day_count,
           min(business_date) AS first_date, max(business_date) AS last_date,
           sum(litres) AS litres_sum, avg(litres)::DOUBLE AS mean, stddev_samp(litres) AS stddev,
           min(litres) < max(litres) AS varies,
           quantile_cont(litres::DECIMAL(30,8), 0.25) AS q1,
           quantile_cont(litres::DECIMAL(30,8), 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {series} GROUP BY 1, 2
    )"""


def scored_days_sql(series: str, baseline_series: str | None = None) -> str:
    return f"""(
    SELECT *, (litres::DOUBLE - mean) / stddev AS z, round(abs(z), 9) AS distance,
           distance >= 2 AND litres NOT BETWEEN lower_fence AND upper_fence AS flagged,
           if(z > 0, 'alta', 'baja') AS direction,
           CASE WHEN distance > 4 THEN 'extrema' WHEN distance > 3 THEN 'alta' ELSE 'moderada' END
               AS severity
    FROM {series} JOIN {baselines_sql(baseline_series or series)} USING (station_id, product_id)
    WHERE day_count >= 30 AND varies
    )"""


def _round_statistic_sql(statistic: str, scale: int) -> str:
    return f"round({statistic}::DECIMAL(32,9), {scale})::DOUBLE"


def _volume_anomalies_sql(sales: str) -> str:
    return f"""
    SELECT station_id, product_id, business_date, round(litres, 2)::DOUBLE AS litres,
           {rounded_quotient_sql("litres_sum", "day_count", 2)}::DOUBLE AS mean,
           {_round_statistic_sql("stddev", 2)} AS stddev, {_round_statistic_sql("z", 4)} AS z_score, direction, severity
    FROM {scored_days_sql(series_sql(sales))} WHERE flagged
    """


VOLUME_ANOMALIES = _volume_anomalies_sql("fuel_sales")

ANOMALY_CHANGES = f"""
SELECT station_id, product_id, business_date,
       CASE WHEN old.severity IS NULL THEN 'insertado' WHEN new.severity IS NULL THEN 'eliminado'
            ELSE 'actualizado' END AS action,
       old.z_score AS old_z_score, new.z_score AS new_z_score,
       old.severity AS old_severity, new.severity AS new_severity
FROM ({_volume_anomalies_sql(loaded_before("fuel_sales", QUARTER_CLOSE))}) old
FULL JOIN ({VOLUME_ANOMALIES}) new USING (station_id, product_id, business_date)
"""

SERIES_BASELINES = f"""
SELECT station_id, product_id, coalesce(b.day_count, 0) AS day_count, first_date, last_date, mean,
       CASE WHEN varies THEN stddev WHEN b.day_count > 1 THEN 0 END AS stddev,
       q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       lower_fence::DOUBLE AS lower_fence, upper_fence::DOUBLE AS upper_fence,
       coalesce(b.day_count >= 30 AND varies, false) AS for_anomalies,
       coalesce(b.day_count >= 60, false) AS for_forecast
FROM {ACTIVE_PAIRS} LEFT JOIN {baselines_sql(series_sql())} b USING (station_id, product_id)
"""

SCORED_DAYS = f"""
SELECT station_id, product_id, business_date, litres, z AS z_score, distance >= 2 AS is_far,
       litres NOT BETWEEN lower_fence AND upper_fence AS is_outside, flagged AS is_anomaly
FROM {scored_days_sql(series_sql())}
"""

SEVERITY_COUNTS = f"""
SELECT station_id, product_id, day_count,
       CASE WHEN day_count < 30 THEN 'short' WHEN for_anomalies THEN 'scored' ELSE 'flat' END
           AS status,
       count(*) FILTER (severity = 'moderada') AS moderate_count,
       count(*) FILTER (severity = 'alta') AS high_count,
       count(*) FILTER (severity = 'extrema') AS extreme_count, count(severity) AS anomaly_count
FROM ({SERIES_BASELINES}) LEFT JOIN ({VOLUME_ANOMALIES}) USING (station_id, product_id)
GROUP BY 1, 2, 3, 4
"""

MARKED_HISTORY = f"""
SELECT station_id, product_id, business_date, d.litres, severity IS NOT NULL AS is_anomaly,
       z_score, direction, severity
FROM ({DAILY_SALES}) d LEFT JOIN ({VOLUME_ANOMALIES}) USING (station_id, product_id, business_date)
"""

DAY_OF_MONTH_PROFILE = f"""
SELECT product_id, day(business_date)::INTEGER AS day_of_month, count(*) AS scored_days,
       count(*) FILTER (flagged AND z > 0) AS peak_count,
       count(*) FILTER (flagged AND z < 0) AS slump_count,
       100 * peak_count / scored_days AS peak_pct
FROM {scored_days_sql(series_sql())} GROUP BY 1, 2
"""

PRICE_ANOMALIES = f"""
WITH days AS ({DAILY_SALES}), usual AS (
    SELECT station_id, product_id, sum(avg_price) AS price_sum, count(*) AS day_count,
           stddev_samp(avg_price) AS stddev
    FROM days GROUP BY 1, 2 HAVING min(avg_price) < max(avg_price)
), scored AS (
    SELECT *, abs(avg_price * day_count - price_sum)::DOUBLE / day_count / stddev AS distance
    FROM days JOIN usual USING (station_id, product_id)
)
SELECT station_id, product_id, business_date, station, product, avg_price,
       {rounded_quotient_sql("price_sum", "day_count", 4)} AS expected_price,
       {_round_statistic_sql("distance", 2)} AS z_score
FROM scored JOIN stations USING (station_id) JOIN fuel_products USING (product_id)
WHERE round(distance, 9) > 2
ORDER BY z_score DESC, station_id, product_id, business_date
"""

COUNTS_BY_SETTING = f"""
WITH by_threshold AS (
    SELECT *, unnest([2, 3, 4])::DECIMAL(4,2) AS z_threshold FROM {scored_days_sql(series_sql())}
), by_setting AS (
    SELECT *, unnest([1, 1.5, 3])::DECIMAL(4,2) AS fence_factor FROM by_threshold
), tested AS (
    SELECT *, distance >= z_threshold AS far,
           greatest(q1 - litres, litres - q3) > fence_factor * (q3 - q1) AS outside
    FROM by_setting
)
SELECT station_id, product_id, z_threshold, fence_factor, count(*) AS day_count,
       count(*) FILTER (far) AS z_count, count(*) FILTER (outside) AS fence_count,
       count(*) FILTER (far AND outside) AS anomaly_count
FROM tested GROUP BY 1, 2, 3, 4
"""
