"""Reference SQL (DuckDB) for the dashboard and report jobs."""

from distrilake.plans.sql_parts import CLEAN_SALES_SQL, DISTINCT_EVENTS_SQL, FACT_SALES_SQL, ROUTE_EVENTS_SQL

_FS = f"({FACT_SALES_SQL}) AS fs"
_RE = f"({ROUTE_EVENTS_SQL}) AS re"

SALES_BY_REGION = f"""
SELECT region, CAST(sum(valor) AS DECIMAL(28,2)) AS amount, CAST(sum(cantidad) AS BIGINT) AS units,
       count(DISTINCT id_factura) AS invoices, count(DISTINCT cliente) AS customers
FROM {_FS} GROUP BY region
"""


def _compliance(by: str) -> str:
    return f"""
SELECT {by}, count(*) AS invoices, count(*) FILTER (WHERE coalesce(on_time, false)) AS on_time,
       count(*) FILTER (WHERE coalesce(on_time, false)) / count(*) AS on_time_rate
FROM {_RE} WHERE attempt = 1 GROUP BY {by}
"""


DELIVERY_COMPLIANCE_BY_ROUTE = _compliance("ruta")
DELIVERY_COMPLIANCE_BY_SELLER = _compliance("vendedor")

PRODUCT_TOTALS = f"""
SELECT count(DISTINCT producto) AS products, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(valor), 0) AS DECIMAL(18,2)) AS amount
FROM {_FS}
"""

QUANTITY_BY_MONTH = f"""
SELECT date_trunc('month', fecha)::DATE AS month, CAST(sum(cantidad) AS BIGINT) AS units,
       CAST(sum(valor) AS DECIMAL(18,2)) AS amount, count(DISTINCT id_factura) AS invoices
FROM {_FS} GROUP BY 1
"""

WEEKLY_REPORT = f"""
WITH s AS (SELECT date_trunc('week', fecha)::DATE AS w, sum(valor) AS amt, count(DISTINCT id_factura) AS inv
           FROM {_FS} GROUP BY 1),
d AS (SELECT date_trunc('week', fecha_entrega)::DATE AS w, count(*) AS dl,
             count(*) FILTER (WHERE on_time) AS ot
      FROM {_RE} WHERE fecha_entrega IS NOT NULL GROUP BY 1),
i AS (SELECT date_trunc('week', fecha)::DATE AS w, sum(cantidad) AS net
      FROM (SELECT DISTINCT ON (movimiento_id) * FROM movimientos_inventario ORDER BY movimiento_id) AS m GROUP BY 1),
weeks AS (SELECT w FROM s UNION SELECT w FROM d UNION SELECT w FROM i)
SELECT weeks.w AS week_start, CAST(coalesce(s.amt, 0) AS DECIMAL(18,2)) AS sales_amount,
       CAST(coalesce(s.inv, 0) AS BIGINT) AS invoices, CAST(coalesce(d.dl, 0) AS BIGINT) AS deliveries,
       CAST(coalesce(d.ot, 0) AS BIGINT) AS on_time, CAST(coalesce(i.net, 0) AS BIGINT) AS stock_net
FROM weeks LEFT JOIN s USING (w) LEFT JOIN d USING (w) LEFT JOIN i USING (w)
"""

MONTHLY_CLOSE_BY_LINE = f"""
SELECT CASE grouping(month, linea_negocio, departamento) WHEN 0 THEN 'department' WHEN 1 THEN 'line' ELSE 'month' END AS level,
       month, linea_negocio, departamento, CAST(sum(valor) AS DECIMAL(18,2)) AS amount,
       CAST(sum(cantidad) AS BIGINT) AS units, count(DISTINCT id_factura) AS invoices,
       count(DISTINCT cliente) AS customers
FROM (SELECT *, date_trunc('month', fecha)::DATE AS month FROM {_FS}) AS t
GROUP BY GROUPING SETS ((month, linea_negocio, departamento), (month, linea_negocio), (month))
"""

TOP_PRODUCTS_BY_LINE = f"""
SELECT linea_negocio, rank, producto, amount, units FROM (
  SELECT linea_negocio, producto, CAST(sum(valor) AS DECIMAL(18,2)) AS amount, CAST(sum(cantidad) AS BIGINT) AS units,
         CAST(row_number() OVER (PARTITION BY linea_negocio ORDER BY sum(valor) DESC, producto) AS INTEGER) AS rank
  FROM {_FS} WHERE linea_negocio IS NOT NULL AND producto IS NOT NULL GROUP BY 1, 2
) AS t WHERE rank <= 10
"""

SELLER_RANKING = f"""
SELECT month, region, vendedor, amount, invoices,
       CAST(row_number() OVER (PARTITION BY month, region ORDER BY amount DESC, vendedor) AS INTEGER) AS rank,
       CASE WHEN sum(amount) OVER (PARTITION BY month, region) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month, region) AS DOUBLE) END AS share
FROM (SELECT date_trunc('month', fecha)::DATE AS month, region, vendedor,
             CAST(sum(valor) AS DECIMAL(18,2)) AS amount, count(DISTINCT id_factura) AS invoices
      FROM {_FS} GROUP BY 1, 2, 3) AS t
"""

_MONTHLY_LINE = f"""
SELECT date_trunc('month', fecha)::DATE AS month, linea_negocio, CAST(sum(valor) AS DECIMAL(18,2)) AS amount
FROM {_FS} GROUP BY 1, 2
"""

SALES_GROWTH_BY_LINE = f"""
SELECT a.month, a.linea_negocio, a.amount, p.amount AS prev_amount,
       CASE WHEN p.amount IS NOT NULL AND p.amount <> 0
            THEN CAST(a.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS growth
FROM ({_MONTHLY_LINE}) AS a
LEFT JOIN ({_MONTHLY_LINE}) AS p
  ON a.linea_negocio IS NOT DISTINCT FROM p.linea_negocio AND p.month = a.month - INTERVAL 1 MONTH
"""

RUNNING_SALES_YTD = f"""
SELECT linea_negocio, fecha, amount,
       CAST(sum(amount) OVER (PARTITION BY linea_negocio, year(fecha) ORDER BY fecha
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd
FROM (SELECT linea_negocio, fecha, CAST(sum(valor) AS DECIMAL(18,2)) AS amount FROM {_FS} GROUP BY 1, 2) AS d
"""

NEW_CUSTOMERS_BY_MONTH = f"""
WITH cm AS (SELECT DISTINCT date_trunc('month', fecha)::DATE AS month, cliente FROM {_FS}),
f AS (SELECT cliente, min(month) AS first_month FROM cm GROUP BY 1)
SELECT month, count(*) AS active, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning
FROM cm JOIN f USING (cliente) GROUP BY month
"""

REDELIVERY_RATE = f"""
WITH inv AS (
  SELECT id_factura, count(DISTINCT evento_id) AS events,
         max(ruta) FILTER (WHERE attempt = 1) AS ruta,
         bool_or(attempt = 1 AND fecha_entrega IS NULL) AS failed_first
  FROM {_RE} GROUP BY 1
)
SELECT ruta, count(*) AS invoices, count(*) FILTER (WHERE events >= 2) AS redelivered,
       count(*) FILTER (WHERE failed_first) AS failed_first,
       count(*) FILTER (WHERE events >= 2) / count(*) AS redelivery_rate
FROM inv GROUP BY ruta
"""

ROUTE_FUEL_EFFICIENCY = f"""
SELECT ruta, date_trunc('month', fecha_entrega)::DATE AS month, count(*) AS stops, sum(km) AS km,
       sum(combustible_litros) AS fuel,
       CASE WHEN sum(km) FILTER (WHERE km IS NOT NULL AND combustible_litros IS NOT NULL) <> 0
            THEN 100 * sum(combustible_litros) FILTER (WHERE km IS NOT NULL AND combustible_litros IS NOT NULL)
                 / sum(km) FILTER (WHERE km IS NOT NULL AND combustible_litros IS NOT NULL) END AS liters_per_100km
FROM ({DISTINCT_EVENTS_SQL}) AS e WHERE fecha_entrega IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_LEAD_TIME = f"""
WITH inv AS (
  SELECT id_factura, min(fecha_entrega) AS delivered, max(ruta) FILTER (WHERE attempt = 1) AS ruta
  FROM {_RE} GROUP BY 1
),
sale AS (SELECT id_factura, min(fecha) AS sold FROM ({CLEAN_SALES_SQL}) AS c GROUP BY 1),
h AS (SELECT ruta, epoch_us(delivered - CAST(sold AS TIMESTAMP)) / 3600000000.0 AS hours
      FROM inv JOIN sale USING (id_factura) WHERE delivered IS NOT NULL)
SELECT ruta, count(*) AS invoices, avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM h GROUP BY ruta
"""

CUSTOMER_SALES_SUMMARY = f"""
SELECT cliente, max(region) AS region, count(DISTINCT id_factura) AS invoices, count(*) AS lines,
       CAST(sum(valor) AS DECIMAL(18,2)) AS amount, min(fecha) AS first_purchase, max(fecha) AS last_purchase,
       CAST(sum(valor) AS DOUBLE) / count(DISTINCT id_factura) AS avg_invoice
FROM {_FS} GROUP BY cliente
"""

RETURNS_BY_PRODUCT = f"""
SELECT producto, count(*) FILTER (WHERE cantidad < 0) AS return_lines,
       CAST(-sum(cantidad) FILTER (WHERE cantidad < 0) AS BIGINT) AS units_returned,
       CAST(-sum(valor) FILTER (WHERE cantidad < 0) AS DECIMAL(18,2)) AS amount_returned,
       CAST(coalesce(sum(cantidad) FILTER (WHERE cantidad > 0), 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(sum(cantidad) FILTER (WHERE cantidad > 0), 0) <> 0
            THEN CAST(-sum(cantidad) FILTER (WHERE cantidad < 0) AS DOUBLE) / sum(cantidad) FILTER (WHERE cantidad > 0) END AS return_rate
FROM {_FS} WHERE cantidad IS NOT NULL GROUP BY producto HAVING count(*) FILTER (WHERE cantidad < 0) > 0
"""

VEHICLE_DAILY_LOAD = f"""
SELECT placa, CAST(fecha_entrega AS DATE) AS day, count(*) AS stops, count(DISTINCT id_factura) AS invoices,
       count(DISTINCT ruta) AS routes, sum(km) AS km
FROM ({DISTINCT_EVENTS_SQL}) AS e WHERE fecha_entrega IS NOT NULL GROUP BY 1, 2
"""

LATE_SALES_ARRIVALS = f"""
SELECT date_trunc('month', fecha)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(recibido AS DATE) - fecha > 7) AS late_rows,
       count(*) FILTER (WHERE CAST(recibido AS DATE) - fecha > 7) / count(*) AS late_share,
       CAST(max(CAST(recibido AS DATE) - fecha) AS INTEGER) AS max_lag_days,
       count(DISTINCT archivo) AS files
FROM ({CLEAN_SALES_SQL}) AS c GROUP BY 1
"""

PRICE_DEVIATION_BY_PRODUCT = f"""
WITH p AS (SELECT upper(trim(producto, ' ')) AS producto, min(precio) AS precio FROM productos_maestro
           WHERE precio IS NOT NULL AND precio > 0 GROUP BY 1),
l AS (SELECT fs.producto, p.precio, (CAST(fs.valor AS DOUBLE) / fs.cantidad) / p.precio - 1 AS dev
      FROM {_FS} JOIN p ON fs.producto = p.producto WHERE fs.cantidad > 0)
SELECT producto, min(precio) AS precio, count(*) AS lines, count(*) FILTER (WHERE abs(dev) > 0.2) AS off_price_lines,
       avg(dev) AS avg_deviation, count(*) FILTER (WHERE abs(dev) > 0.2) / count(*) AS off_price_share
FROM l GROUP BY producto
"""

WEEKLY_SALES_BY_REGION = f"""
SELECT date_trunc('week', fecha)::DATE AS week_start, region, CAST(sum(valor) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT id_factura) AS invoices, count(DISTINCT cliente) AS customers
FROM {_FS} GROUP BY 1, 2
"""

_ROUTE_MONTHS = f"""
SELECT ruta, date_trunc('month', fecha_prometida)::DATE AS month, count(*) AS invoices,
       count(*) FILTER (WHERE coalesce(on_time, false)) AS on_time,
       count(*) FILTER (WHERE coalesce(on_time, false)) / count(*) AS on_time_rate
FROM {_RE} WHERE attempt = 1 GROUP BY 1, 2
"""

ROUTE_DELAY_TREND = f"""
SELECT a.ruta, a.month, a.invoices, a.on_time, a.on_time_rate, a.on_time_rate - p.on_time_rate AS change
FROM ({_ROUTE_MONTHS}) AS a
LEFT JOIN ({_ROUTE_MONTHS}) AS p ON a.ruta IS NOT DISTINCT FROM p.ruta AND p.month = a.month - INTERVAL 1 MONTH
"""

INVOICE_DELIVERY_STATUS = f"""
WITH inv AS (SELECT DISTINCT id_factura FROM ({CLEAN_SALES_SQL}) AS c),
e AS (SELECT id_factura, count(*) AS attempts,
             max(delay_minutes) FILTER (WHERE attempt = 1) AS first_delay_minutes,
             bool_or(on_time) FILTER (WHERE attempt = 1) AS first_on_time,
             min(fecha_entrega) AS delivered_at,
             arg_max(estado, attempt) AS last_estado
      FROM {_RE} GROUP BY 1)
SELECT inv.id_factura, CAST(coalesce(e.attempts, 0) AS BIGINT) AS attempts, e.first_delay_minutes, e.first_on_time,
       e.delivered_at, e.last_estado,
       CASE WHEN e.attempts IS NULL THEN 'no_event' WHEN e.delivered_at IS NOT NULL THEN 'delivered' ELSE 'not_delivered' END AS status
FROM inv LEFT JOIN e USING (id_factura)
"""
