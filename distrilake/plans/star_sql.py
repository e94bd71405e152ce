"""Reference SQL (DuckDB) for the star-schema and inventory jobs."""

from distrilake.plans.sql_parts import (
    CLEAN_SALES_SQL,
    CODE_MAPPING_SQL,
    DISTINCT_MOVEMENTS_SQL,
    FACT_SALES_SQL,
    ROUTE_EVENTS_SQL,
    norm,
)

FACT_SALES = FACT_SALES_SQL
FACT_ROUTE_EVENTS = ROUTE_EVENTS_SQL

UNIFY_PRODUCT_CODES = f"""
SELECT m.movimiento_id, m.cod_inventario, m.bodega, m.fecha, m.cantidad, x.producto,
       coalesce(x.status, 'unmapped') AS match_status
FROM movimientos_inventario AS m LEFT JOIN ({CODE_MAPPING_SQL}) AS x ON {norm('m.cod_inventario')} = x.code
"""

FACT_INVENTORY = f"""
SELECT d.cod_inventario, d.bodega, d.fecha, x.producto, d.net,
       CAST(sum(d.net) OVER (PARTITION BY d.cod_inventario, d.bodega ORDER BY d.fecha
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance,
       d.earliest_expiry, d.movements
FROM (SELECT cod_inventario, bodega, fecha, CAST(sum(cantidad) AS BIGINT) AS net,
             min(vencimiento) AS earliest_expiry, count(*) AS movements
      FROM ({DISTINCT_MOVEMENTS_SQL}) AS m GROUP BY 1, 2, 3) AS d
LEFT JOIN ({CODE_MAPPING_SQL}) AS x ON {norm('d.cod_inventario')} = x.code
"""

STOCK_STATUS = f"""
SELECT cod_inventario, bodega, balance, last_movement,
       CASE WHEN balance <= 0 THEN 'stockout' WHEN balance > 500 THEN 'overstock' ELSE 'ok' END AS status
FROM (SELECT cod_inventario, bodega, CAST(sum(cantidad) AS BIGINT) AS balance, max(fecha) AS last_movement
      FROM ({DISTINCT_MOVEMENTS_SQL}) AS m
      WHERE fecha <= (SELECT max(fecha) FROM movimientos_inventario) GROUP BY 1, 2) AS t
"""

EXPIRING_ENTRIES = f"""
WITH m AS ({DISTINCT_MOVEMENTS_SQL}), a AS (SELECT max(fecha) AS as_of FROM movimientos_inventario)
SELECT cod_inventario, bodega, CAST(sum(cantidad) AS BIGINT) AS units, count(DISTINCT lote) AS lots,
       min(vencimiento) AS earliest_expiry
FROM m, a
WHERE tipo = 'ENTRADA' AND vencimiento IS NOT NULL AND fecha <= as_of
  AND vencimiento >= as_of AND vencimiento <= as_of + INTERVAL 30 DAY
GROUP BY 1, 2
"""

STOCK_BY_LINE = f"""
SELECT date_trunc('month', m.fecha)::DATE AS month, p.linea, m.bodega,
       CAST(coalesce(sum(m.cantidad) FILTER (WHERE m.cantidad > 0), 0) AS BIGINT) AS entries,
       CAST(coalesce(sum(m.cantidad) FILTER (WHERE m.cantidad < 0), 0) AS BIGINT) AS exits,
       CAST(coalesce(sum(m.cantidad), 0) AS BIGINT) AS net, count(*) AS movements
FROM ({DISTINCT_MOVEMENTS_SQL}) AS m
LEFT JOIN ({CODE_MAPPING_SQL}) AS x ON {norm('m.cod_inventario')} = x.code
LEFT JOIN (SELECT {norm('producto')} AS code, min(linea) AS linea FROM productos_maestro GROUP BY 1) AS p
  ON x.producto = p.code
GROUP BY 1, 2, 3
"""

DIM_TIME = f"""
SELECT CAST(d AS DATE) AS day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(isodow(d) AS INTEGER) AS day_of_week, date_trunc('week', d)::DATE AS week_start,
       date_trunc('month', d)::DATE AS month_start
FROM (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS d
      FROM ({CLEAN_SALES_SQL}) AS c HAVING min(fecha) IS NOT NULL) AS s
"""

DIM_DEPOT = f"""
SELECT {norm('bodega')} AS bodega, count(DISTINCT movimiento_id) AS movements, min(fecha) AS first_movement,
       max(fecha) AS last_movement, count(DISTINCT cod_inventario) AS products
FROM ({DISTINCT_MOVEMENTS_SQL}) AS m GROUP BY 1
"""


STOCK_COVERAGE_DAYS = f"""
WITH m AS ({DISTINCT_MOVEMENTS_SQL}), a AS (SELECT max(fecha) AS as_of FROM movimientos_inventario),
g AS (SELECT cod_inventario, bodega, CAST(sum(cantidad) AS BIGINT) AS balance,
             CAST(-coalesce(sum(cantidad) FILTER (WHERE cantidad < 0 AND fecha > as_of - INTERVAL 30 DAY), 0) AS DOUBLE) / 30.0 AS daily_exits
      FROM m, a WHERE fecha <= as_of GROUP BY 1, 2)
SELECT cod_inventario, bodega, balance, daily_exits,
       CASE WHEN daily_exits > 0 THEN balance / daily_exits END AS coverage_days
FROM g
"""

DAILY_STOCK_SNAPSHOT = f"""
WITH m AS ({DISTINCT_MOVEMENTS_SQL}), a AS (SELECT max(fecha) AS as_of FROM movimientos_inventario),
d AS (SELECT cod_inventario, bodega, fecha AS day, CAST(sum(cantidad) AS BIGINT) AS net FROM m, a
      WHERE fecha <= as_of GROUP BY 1, 2, 3),
f AS (SELECT cod_inventario, bodega, min(day) AS first_day FROM d GROUP BY 1, 2),
g AS (SELECT cod_inventario, bodega, CAST(unnest(generate_series(first_day, as_of, INTERVAL 1 DAY)) AS DATE) AS day FROM f, a)
SELECT g.cod_inventario, g.bodega, g.day,
       CAST(sum(coalesce(d.net, 0)) OVER (PARTITION BY g.cod_inventario, g.bodega ORDER BY g.day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance,
       d.net IS NOT NULL AS moved
FROM g LEFT JOIN d ON g.cod_inventario = d.cod_inventario AND g.bodega = d.bodega AND g.day = d.day
"""
