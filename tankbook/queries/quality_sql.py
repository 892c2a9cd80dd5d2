"""SQL equivalents of the data quality checks."""

from tankbook.queries.inventory_sql import ACTIVE_PAIRS
from tankbook.queries.rollups_sql import movements_sql, total

_FACTS = """(
    SELECT 'venta' AS kind, uuid, line_no, station_id, product_id, litres, total,
           unit_price AS price, customer_tax_id AS party FROM fuel_sales
    UNION ALL
    SELECT 'compra', uuid, line_no, station_id, product_id, litres, total,
           unit_cost, supplier_tax_id FROM fuel_purchases
)"""

VIOLATION_COUNTS = f"""
WITH faults AS (
    SELECT kind, station_id, count(*) OVER (PARTITION BY kind, uuid, line_no) > 1 AS is_repeated,
           coalesce(party, '') = '' AS lacks_party, price <= 0 AS has_bad_price,
           abs(total - litres::DECIMAL(20,6) * price) > 0.01 AS has_bad_total,
           station_id NOT IN (SELECT station_id FROM stations)
               OR product_id NOT IN (SELECT product_id FROM fuel_products) AS is_unknown
    FROM {_FACTS}
)
SELECT kind, station_id, count(*) AS fact_count, count(*) FILTER (is_repeated) AS repeated,
       count(*) FILTER (lacks_party) AS no_party, count(*) FILTER (has_bad_price) AS bad_price,
       count(*) FILTER (has_bad_total) AS bad_total, count(*) FILTER (is_unknown) AS unknown_key,
       count(*) FILTER (is_repeated OR lacks_party OR has_bad_price OR has_bad_total OR is_unknown)
           AS flawed,
       flawed * 20 < fact_count AS on_target
FROM faults GROUP BY 1, 2
"""

REGISTRY_MISMATCHES = f"""
WITH invoices AS (
    SELECT uuid, any_value(r.line_count) AS registered_lines, count(f.kind) AS stored_rows,
           stored_rows - count(DISTINCT f.kind || f.line_no) AS repeated_rows,
           bool_or(f.kind <> r.kind OR f.station_id <> r.station_id) AS is_misfiled
    FROM invoice_registry r FULL JOIN {_FACTS} f USING (uuid) GROUP BY 1
)
SELECT uuid,
       CASE WHEN registered_lines IS NULL THEN 'unregistered'
            WHEN stored_rows < registered_lines THEN 'lines_missing'
            WHEN stored_rows > registered_lines THEN 'lines_extra'
            WHEN is_misfiled THEN 'misfiled' END AS issue,
       registered_lines, stored_rows, repeated_rows
FROM invoices WHERE issue IS NOT NULL
"""

PAIR_ACTIVITY = f"""
SELECT station_id, product_id, count(product) > 0 AS is_active,
       min(business_date) AS first_date, max(business_date) AS last_date,
       max(business_date) FILTER (sold > 0) AS last_sale,
       max(business_date) FILTER (bought > 0) AS last_purchase,
       count(DISTINCT business_date) AS movement_days
FROM {ACTIVE_PAIRS} FULL JOIN {movements_sql()} USING (station_id, product_id) GROUP BY 1, 2
"""

LATE_ARRIVALS = f"""
SELECT station_id, product_id, loaded_at::DATE AS load_date, min(business_date) AS refresh_from,
       max(loaded_at::DATE - business_date)::INTEGER AS max_delay_days,
       count(DISTINCT business_date) AS affected_days, count(*) FILTER (sold > 0) AS late_sales,
       count(*) FILTER (bought > 0) AS late_purchases, {total("bought - sold")} AS stock_change
FROM {movements_sql()} WHERE loaded_at::DATE - business_date > 1 GROUP BY 1, 2, 3
"""
