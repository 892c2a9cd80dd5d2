"""SQL equivalents of the dashboard queries."""

from tankbook.queries.anomalies_sql import VOLUME_ANOMALIES
from tankbook.queries.defaults import CALENDAR_END, REPORT_DAY
from tankbook.queries.inventory_sql import ACTIVE_PAIRS, CURRENT_STOCK, PENDING_ALERTS
from tankbook.queries.rollups_sql import (
    DAILY_SALES,
    LITRES_BY_SHIFT,
    WEEKLY_PURCHASES,
    movements_sql,
    rounded_quotient_sql,
    total,
)

_MONTH = "date_trunc('month', business_date)::DATE"

EXECUTIVE_SUMMARY = f"""
WITH days AS ({DAILY_SALES}), sold AS (
    SELECT station_id, product_id, sum(litres) AS litres, sum(amount) AS amount,
           sum(line_count) AS lines
    FROM days WHERE business_date >= DATE '{REPORT_DAY}' - 30 GROUP BY 1, 2
), priced AS (
    SELECT station_id, product_id, {rounded_quotient_sql("sum(avg_price)", "count(*)", 4)} AS price
    FROM days WHERE business_date >= DATE '{REPORT_DAY}' - 7 GROUP BY 1, 2
), bought AS (
    SELECT station_id, product_id, sum(litres) AS litres, sum(cost) AS cost
    FROM ({WEEKLY_PURCHASES}) WHERE week_start >= DATE '{REPORT_DAY}' - 30 GROUP BY 1, 2
)
SELECT station_id, product_id, p.station, p.product,
       coalesce(sold.litres, 0)::DECIMAL(28,6) AS litres_sold_30d,
       coalesce(amount, 0)::DECIMAL(28,6) AS sales_amount_30d,
       coalesce(lines, 0)::BIGINT AS lines_30d,
       coalesce(bought.litres, 0)::DECIMAL(28,6) AS litres_bought_30d,
       coalesce(cost, 0)::DECIMAL(28,6) AS purchase_cost_30d,
       coalesce(closing, 0)::DECIMAL(28,6) AS current_stock, status AS stock_status,
       coalesce(price, 0)::DECIMAL(18,4) AS avg_price_7d
FROM {ACTIVE_PAIRS} p
LEFT JOIN sold USING (station_id, product_id)
LEFT JOIN priced USING (station_id, product_id)
LEFT JOIN bought USING (station_id, product_id)
LEFT JOIN ({CURRENT_STOCK}) USING (station_id, product_id)
"""

GROSS_MARGIN = f"""
WITH sold AS (
    SELECT product_id, {total("litres")} AS litres_sold, {total("total")} AS revenue
    FROM fuel_sales GROUP BY 1
), costs AS (
    SELECT product_id, sum(total)::DOUBLE / sum(litres)::DOUBLE AS unit_cost
    FROM fuel_purchases GROUP BY 1
)
SELECT product_id, product, litres_sold, revenue, unit_cost,
       revenue - litres_sold * unit_cost AS margin,
       100 * margin / nullif(revenue, 0) AS margin_pct, margin / litres_sold AS margin_per_litre
FROM sold LEFT JOIN costs USING (product_id) LEFT JOIN fuel_products USING (product_id)
"""

KPI_SUMMARY = f"""
SELECT {total("total")} AS revenue, {total("litres")} AS litres,
       (SELECT 100 * sum(margin) / nullif(sum(revenue), 0) FROM ({GROSS_MARGIN})
        WHERE margin IS NOT NULL) AS margin_pct,
       count(DISTINCT uuid) AS invoice_count,
       (SELECT count(*) FROM ({VOLUME_ANOMALIES})) AS anomaly_count,
       (SELECT count(*) FROM ({PENDING_ALERTS})) AS open_alert_count
FROM fuel_sales
"""

REPORT_DAY_SALES = f"""
SELECT station_id, product_id, station, product,
       {total("litres")} AS litres, {total("total")} AS amount,
       count(*) AS line_count, count(DISTINCT uuid) AS invoice_count
FROM fuel_sales LEFT JOIN stations USING (station_id) LEFT JOIN fuel_products USING (product_id)
WHERE business_date = DATE '{REPORT_DAY}' GROUP BY 1, 2, 3, 4
"""

SALES_AND_PURCHASES_TREND = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {start} AS period_start, product_id,
           {total("sold")} AS litres_sold, {total("earned")} AS sales_amount,
           {total("bought")} AS litres_bought, {total("spent")} AS purchase_cost,
           {total("bought - sold")} AS net_litres
    FROM {movements_sql()} GROUP BY 2, 3
    """ for grain, start in [("day", "business_date"), ("month", _MONTH)])

WEEKDAY_SHIFT_LITRES = f"""
SELECT isodow(business_date)::INTEGER AS weekday, {LITRES_BY_SHIFT}, {total("litres")} AS litres
FROM fuel_sales GROUP BY 1
"""

FUEL_SHARES = f"""
SELECT product_id, product, {total("litres")} AS litres, {total("total")} AS amount,
       100 * sum(s.litres)::DOUBLE / (SELECT sum(litres) FROM fuel_sales) AS litres_share_pct,
       100 * sum(total)::DOUBLE / (SELECT nullif(sum(total), 0) FROM fuel_sales)
           AS amount_share_pct,
       {rounded_quotient_sql("sum(unit_price)", "count(*)", 4)} AS avg_price
FROM fuel_sales s LEFT JOIN fuel_products USING (product_id) GROUP BY 1, 2
"""

STATION_RANKING = f"""
WITH months AS (
    SELECT station_id, {_MONTH} AS month_start,
           {total("litres")} AS litres, {total("total")} AS revenue
    FROM fuel_sales GROUP BY 1, 2
)
SELECT m.station_id, m.month_start, station, m.litres, m.revenue,
       100 * m.litres::DOUBLE / sum(m.litres) OVER (PARTITION BY m.month_start) AS share_pct,
       (rank() OVER (PARTITION BY m.month_start ORDER BY m.litres DESC))::INTEGER AS litres_rank,
       100 * (m.litres - p.litres)::DOUBLE / p.litres AS growth_pct
FROM months m LEFT JOIN stations USING (station_id)
LEFT JOIN months p
  ON p.station_id = m.station_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

DRILLDOWN_TOTALS = f"""
SELECT station_id, product_id, month_start, {total("litres")} AS litres, {total("total")} AS amount,
       count(*) AS line_count, count(DISTINCT uuid) AS invoice_count
FROM (SELECT *, {_MONTH} AS month_start FROM fuel_sales)
GROUP BY CUBE (station_id, product_id, month_start) HAVING count(*) > 0
"""

WEEKLY_PRICE_SPREAD = f"""
WITH sold AS (
    SELECT station_id, product_id, date_trunc('week', business_date)::DATE AS week_start,
           {rounded_quotient_sql("sum(unit_price)", "count(*)", 4)} AS avg_price,
           {total("litres")} AS litres_sold
    FROM fuel_sales GROUP BY 1, 2, 3
)
SELECT station_id, product_id, week_start, avg_price, avg_cost,
       (avg_price - avg_cost)::DECIMAL(18,4) AS spread, litres_sold, litres AS litres_bought
FROM sold JOIN ({WEEKLY_PURCHASES}) USING (station_id, product_id, week_start)
"""

SALES_BELOW_COST = """
WITH costs AS (
    SELECT station_id, product_id, received_at, max(unit_cost) AS unit_cost
    FROM fuel_purchases GROUP BY ALL
)
SELECT uuid, line_no, s.station_id, s.product_id, issued_at, litres, unit_price,
       received_at, unit_cost,
       round((unit_cost::DECIMAL(20,6) - unit_price) * litres, 2)::DECIMAL(18,2) AS loss
FROM fuel_sales s ASOF JOIN costs c
  ON s.station_id = c.station_id AND s.product_id = c.product_id AND issued_at >= received_at
WHERE unit_price < unit_cost
"""

SUPPLIERS = f"""
SELECT supplier_tax_id,
       first(supplier_name ORDER BY received_at DESC, supplier_name DESC)
           FILTER (supplier_name IS NOT NULL) AS supplier_name,
       min(business_date) AS first_date, max(business_date) AS last_date,
       count(DISTINCT uuid) AS invoice_count, count(DISTINCT station_id) AS station_count,
       {total("litres")} AS litres, {total("total")} AS cost
FROM fuel_purchases WHERE supplier_tax_id <> '' GROUP BY 1
"""

CUSTOMERS = f"""
SELECT customer_tax_id,
       first(customer_name ORDER BY issued_at DESC, customer_name DESC)
           FILTER (customer_name IS NOT NULL) AS customer_name,
       min(business_date) AS first_date, max(business_date) AS last_date,
       count(DISTINCT uuid) AS invoice_count, {total("litres")} AS litres,
       {total("total")} AS amount, invoice_count >= 12 AS is_frequent
FROM fuel_sales WHERE customer_tax_id <> '' GROUP BY 1
"""

CALENDAR = f"""
WITH days AS (
    SELECT unnest(generate_series(
        min(business_date), greatest(max(business_date) + 30, DATE '{CALENDAR_END}'), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM {movements_sql()}
)
SELECT calendar_date, year(calendar_date)::INTEGER AS calendar_year,
       month(calendar_date)::INTEGER AS calendar_month,
       date_trunc('week', calendar_date)::DATE AS week_start,
       isodow(calendar_date)::INTEGER AS weekday
FROM days
"""
