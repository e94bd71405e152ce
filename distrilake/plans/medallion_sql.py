"""Reference SQL (DuckDB) for the medallion jobs, over the feeds as tables."""

from distrilake.plans.sql_parts import CLEAN_SALES_SQL, numeric_key, to_double

CLEAN_SALES = CLEAN_SALES_SQL

DEDUP_SALES_ROWS = "SELECT DISTINCT * FROM ventas_raw"

SALES_PREVIEW = f"""
SELECT * FROM ({CLEAN_SALES_SQL}) AS c
ORDER BY recibido NULLS FIRST, id_factura NULLS FIRST, linea NULLS FIRST, producto NULLS FIRST,
         valor NULLS FIRST, fecha NULLS FIRST, cliente NULLS FIRST, cantidad NULLS FIRST,
         vendedor NULLS FIRST, observacion NULLS FIRST, archivo NULLS FIRST
LIMIT 20
"""

GOLD_SQL = f"""
SELECT c.*, g.evento_id, g.latitud, g.longitud, g.ruta, g.vendedor AS gps_vendedor, g.placa, g.estado,
       g.fecha_prometida, g.fecha_entrega, g.km, g.combustible_litros, g.registrado
FROM ({CLEAN_SALES_SQL}) AS c JOIN entregas_gps AS g ON c.id_factura = g.id_factura
"""
ENRICH_DELIVERIES = GOLD_SQL

FACT_DELIVERIES = f"""
SELECT {numeric_key('id_factura')} AS delivery_id, {numeric_key('id_factura')} AS sale_fk,
       {numeric_key('producto', 'INTEGER')} AS product_fk, {numeric_key('cliente', 'INTEGER')} AS customer_fk,
       fecha AS delivery_date, 'Entregado' AS delivery_status,
       {to_double('latitud')} AS latitude, {to_double('longitud')} AS longitude
FROM ({GOLD_SQL}) AS gold
"""
END_TO_END_LOAD = FACT_DELIVERIES
FACT_DELIVERY_KEYS = f"SELECT sale_fk, delivery_id FROM ({FACT_DELIVERIES}) AS f"

CLEAN_ROW_COUNTS = f"""
SELECT (SELECT count(*) FROM ventas_raw) AS rows_in,
       (SELECT count(*) FROM ({CLEAN_SALES_SQL}) AS c) AS rows_out
"""

JOIN_AUDIT_COUNTS = f"""
WITH l AS (SELECT id_factura, count(*) AS n FROM ({CLEAN_SALES_SQL}) AS c GROUP BY 1),
     r AS (SELECT id_factura, count(*) AS n FROM entregas_gps GROUP BY 1)
SELECT (SELECT count(*) FROM ({CLEAN_SALES_SQL}) AS c) AS left_rows,
       (SELECT count(*) FROM entregas_gps) AS right_rows,
       (SELECT CAST(coalesce(sum(l.n * r.n), 0) AS BIGINT) FROM l JOIN r USING (id_factura)) AS joined_rows,
       (SELECT count(*) FROM l JOIN r USING (id_factura)) AS matched_keys
"""

FEED_ROW_COUNTS = f"""
SELECT 'ventas_raw' AS table_name, count(*) AS rows FROM ventas_raw
UNION ALL SELECT 'entregas_gps', count(*) FROM entregas_gps
UNION ALL SELECT 'movimientos_inventario', count(*) FROM movimientos_inventario
UNION ALL SELECT 'cuentas_crm', count(*) FROM cuentas_crm
UNION ALL SELECT 'fact_deliveries', count(*) FROM ({GOLD_SQL}) AS g
"""

LAND_BRONZE = """
SELECT 'ventas_raw' AS feed, count(*) AS rows FROM ventas_raw
UNION ALL SELECT 'entregas_gps', count(*) FROM entregas_gps
"""

TRANSFORMATION_AUDIT = f"""
WITH n AS (
  SELECT (SELECT count(*) FROM ventas_raw) AS raw,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ventas_raw) AS d) AS dedup,
         (SELECT count(*) FROM ({CLEAN_SALES_SQL}) AS c) AS kept,
         (SELECT count(*) FROM ({GOLD_SQL}) AS g) AS gold
)
SELECT step, rows_in, rows_out, rows_in - rows_out AS dropped FROM (
  SELECT 'dedup' AS step, raw AS rows_in, dedup AS rows_out FROM n
  UNION ALL SELECT 'parse_date', dedup, dedup FROM n
  UNION ALL SELECT 'normalize', dedup, dedup FROM n
  UNION ALL SELECT 'drop_incomplete', dedup, kept FROM n
  UNION ALL SELECT 'cast_numbers', kept, kept FROM n
  UNION ALL SELECT 'join_gps', kept, gold FROM n
  UNION ALL SELECT 'fact', gold, gold FROM n
) AS s
"""
