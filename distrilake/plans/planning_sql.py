"""Reference SQL (DuckDB) for the refresh and planning jobs."""

from distrilake.plans.reconcile_sql import MATCH_CRM_CUSTOMERS
from distrilake.plans.sql_parts import DISTINCT_EVENTS_SQL, DISTINCT_MOVEMENTS_SQL, FACT_SALES_SQL, LOADED_SALES_SQL, ROUTE_EVENTS_SQL, to_double

_SINCE = "(SELECT max(registrado) - INTERVAL 4 HOURS FROM movimientos_inventario)"

REFRESH_CYCLE = f"""
SELECT 'ventas_raw' AS source, 'fact_sales' AS target, (SELECT count(*) FROM ventas_raw WHERE recibido > {_SINCE}) AS new_rows,
       (SELECT count(*) FROM ({FACT_SALES_SQL}) AS f) AS target_rows, 'ok' AS status
UNION ALL
SELECT 'entregas_gps', 'fact_route_events', (SELECT count(*) FROM entregas_gps WHERE registrado > {_SINCE}),
       (SELECT count(*) FROM ({ROUTE_EVENTS_SQL}) AS f), 'ok'
UNION ALL
SELECT 'movimientos_inventario', 'fact_inventory', (SELECT count(*) FROM movimientos_inventario WHERE registrado > {_SINCE}),
       (SELECT count(*) FROM (SELECT DISTINCT cod_inventario, bodega, fecha FROM movimientos_inventario) AS f), 'ok'
UNION ALL
SELECT 'cuentas_crm', 'upsert_crm_accounts', (SELECT count(*) FROM cuentas_crm WHERE actualizado > {_SINCE}),
       (SELECT count(DISTINCT crm_id) FROM cuentas_crm), 'ok'
"""

EXECUTIVE_SALES_CREDIT = f"""
WITH versions AS (
  SELECT DISTINCT m.cliente, c.crm_id, c.actualizado, c.ejecutivo
  FROM cuentas_crm AS c JOIN ({MATCH_CRM_CUSTOMERS}) AS m USING (crm_id) WHERE m.cliente IS NOT NULL
),
sales AS (SELECT row_number() OVER () AS n, s.* FROM ({LOADED_SALES_SQL}) AS s),
charged AS (
  SELECT s.n, arg_max(v.ejecutivo, (v.actualizado, v.crm_id)) AS ejecutivo
  FROM sales AS s JOIN versions AS v ON v.cliente = s.cliente AND v.actualizado::DATE <= s.fecha GROUP BY 1
)
SELECT date_trunc('month', fecha)::DATE AS month, ejecutivo, CAST(sum(valor) AS DECIMAL(28,2)) AS amount,
       count(DISTINCT id_factura) AS invoices, count(DISTINCT cliente) AS customers
FROM sales LEFT JOIN charged USING (n) GROUP BY 1, 2
"""

DEPOT_TRANSFER_BALANCE = """
WITH moves AS (
  SELECT DISTINCT movimiento_id, fecha, cod_inventario, lote, bodega, cantidad, tipo FROM movimientos_inventario
  UNION SELECT DISTINCT movimiento_id, fecha, cod_inventario, lote, bodega, cantidad, tipo FROM movimientos_cruce
),
net AS (
  SELECT fecha, cod_inventario, lote, bodega, sum(cantidad) AS net FROM moves
  WHERE (tipo = 'SALIDA' AND cantidad < 0) OR (tipo = 'ENTRADA' AND cantidad > 0) GROUP BY ALL
),
reach AS (
  SELECT *, sum(greatest(-net, 0)) OVER upto AS sent, sum(greatest(net, 0)) OVER upto AS received,
         least(sum(greatest(-net, 0)) OVER lot, sum(greatest(net, 0)) OVER lot) AS moved
  FROM net WINDOW lot AS (PARTITION BY fecha, cod_inventario, lote), upto AS (PARTITION BY fecha, cod_inventario, lote ORDER BY bodega)
),
parts AS (
  SELECT *, least(sent, moved) - least(sent - greatest(-net, 0), moved) AS o,
         least(received, moved) - least(received - greatest(net, 0), moved) AS i
  FROM reach
)
SELECT fecha, cod_inventario, bodega, CAST(sum(o) AS BIGINT) AS transfer_out, CAST(sum(i) AS BIGINT) AS transfer_in,
       CAST(sum(i - o) AS BIGINT) AS transfer_net, CAST(sum(greatest(-net, 0) - o) AS BIGINT) AS sales_exits,
       CAST(sum(greatest(net, 0) - i) AS BIGINT) AS other_entries
FROM parts GROUP BY 1, 2, 3
"""

STOCK_AGE_BY_LOT = f"""
WITH moves AS ({DISTINCT_MOVEMENTS_SQL}),
gone AS (SELECT cod_inventario, bodega, -coalesce(sum(cantidad) FILTER (WHERE cantidad < 0), 0) AS gone FROM moves GROUP BY 1, 2),
entries AS (
  SELECT *, sum(cantidad) OVER (PARTITION BY cod_inventario, bodega ORDER BY fecha, movimiento_id ROWS UNBOUNDED PRECEDING) AS reach
  FROM moves WHERE cantidad > 0
),
kept AS (SELECT e.*, least(cantidad, reach - gone) AS units FROM entries AS e JOIN gone USING (cod_inventario, bodega) WHERE reach > gone)
SELECT cod_inventario, bodega, lote, fecha, CAST(sum(units) AS BIGINT) AS units,
       date_diff('day', fecha, (SELECT max(fecha) FROM moves)) AS age_days, min(vencimiento) AS earliest_expiry
FROM kept GROUP BY cod_inventario, bodega, lote, fecha
"""

VEHICLE_TRIPS = f"""
WITH read AS (
  SELECT placa, evento_id, fecha_entrega AS t, {to_double('latitud')} AS lat, {to_double('longitud')} AS lon
  FROM ({DISTINCT_EVENTS_SQL}) AS e WHERE fecha_entrega IS NOT NULL
),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 8 HOURS, true)::INT AS starts, lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS located
  FROM read WINDOW w AS (PARTITION BY placa ORDER BY t, evento_id)
),
trips AS (SELECT *, sum(starts) OVER (PARTITION BY placa ORDER BY t, evento_id) AS trip FROM marked),
steps AS (
  SELECT placa, trip, t - lag(t) OVER w AS took,
         2 * 6371 * asin(sqrt(pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2))) AS km
  FROM trips WHERE located WINDOW w AS (PARTITION BY placa, trip ORDER BY t, evento_id)
),
legs AS (
  SELECT placa, trip, count(km) AS legs, sum(km) AS km, count(*) FILTER (WHERE km > 120 * epoch(took) / 3600) AS impossible
  FROM steps GROUP BY 1, 2
)
SELECT placa, min(t) AS trip_start, max(t) AS trip_end, count(*) AS stops, coalesce(any_value(legs), 0) AS legs,
       coalesce(any_value(km), 0) AS distance_km, coalesce(any_value(impossible), 0) AS impossible_legs
FROM trips LEFT JOIN legs USING (placa, trip) GROUP BY placa, trip
"""
