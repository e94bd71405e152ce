"""Reference SQL (DuckDB) for the ingestion jobs."""

from distrilake.plans.kpis_sql import DELIVERY_COMPLIANCE_BY_ROUTE, SALES_BY_REGION
from distrilake.plans.reconcile_sql import CURRENT_CRM_SQL
from distrilake.plans.sql_parts import CLEAN_SALES_SQL
from distrilake.plans.star_sql import STOCK_STATUS

LAND_SOURCES = """
SELECT 'ventas_raw' AS source, 'ok' AS status, count(*) AS rows FROM ventas_raw
UNION ALL SELECT 'entregas_gps', 'ok', count(*) FROM entregas_gps
UNION ALL SELECT 'movimientos_inventario', 'ok', count(*) FROM movimientos_inventario
UNION ALL SELECT 'cuentas_crm', 'ok', count(*) FROM cuentas_crm
"""

WRITE_BY_LOAD_DATE = """
SELECT CAST(recibido AS DATE) AS load_date, count(*) AS rows, count(DISTINCT archivo) AS files
FROM ventas_raw GROUP BY 1
"""

SILVER_LOAD_HISTORY = f"""
SELECT archivo AS load_id, id_factura, linea, fecha, producto, cliente, cantidad, valor, vendedor, observacion, recibido
FROM ({CLEAN_SALES_SQL}) AS c WHERE archivo = (SELECT max(archivo) FROM ventas_raw)
"""

EXTRACT_INVENTORY = "SELECT DISTINCT ON (movimiento_id) * FROM movimientos_inventario ORDER BY movimiento_id"

LAND_CRM_ACCOUNTS = """
SELECT crm_id, nombre, nit, cartera, ejecutivo, contacto.email AS email, contacto.telefono AS telefono, actualizado
FROM cuentas_crm
"""

UPSERT_CRM_ACCOUNTS = CURRENT_CRM_SQL

SILVER_CSV_EXPORT = f"""
SELECT id_factura, linea, CAST(fecha AS VARCHAR) AS fecha, producto, cliente, CAST(cantidad AS VARCHAR) AS cantidad,
       CASE WHEN isnan(valor) THEN 'NaN' ELSE CAST(valor AS VARCHAR) END AS valor, vendedor, observacion, archivo, CAST(recibido AS VARCHAR) AS recibido
FROM ({CLEAN_SALES_SQL}) AS c
"""

PUBLISH_KPI_VIEWS = f"""
SELECT 'ww_ventas_region' AS view_name, false AS materialized, (SELECT count(*) FROM ({SALES_BY_REGION}) AS a) AS rows
UNION ALL SELECT 'ww_cumplimiento_ruta', false, (SELECT count(*) FROM ({DELIVERY_COMPLIANCE_BY_ROUTE}) AS b)
UNION ALL SELECT 'ww_stock', true, (SELECT count(*) FROM ({STOCK_STATUS}) AS c)
"""
