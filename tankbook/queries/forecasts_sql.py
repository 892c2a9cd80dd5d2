"""SQL equivalents of the forecast queries, limited to series eligibility and forecast horizons."""

from tankbook.queries.anomalies_sql import SERIES_BASELINES

FORECAST_STATUS = f"""
SELECT station_id, product_id, day_count, if(for_forecast, 'fitted', 'skipped') AS status,
       if(for_forecast, day_count, 0) AS history_rows,
       if(for_forecast, 30, 0)::BIGINT AS future_rows,
       if(for_forecast, last_date + 1, NULL) AS horizon_start,
       if(for_forecast, last_date + 30, NULL) AS horizon_end
FROM ({SERIES_BASELINES})
"""
