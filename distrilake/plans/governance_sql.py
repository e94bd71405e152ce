"""Reference SQL (DuckDB) for the governance jobs (analyst account usr0001,
role ANALISTA, the jobs' defaults)."""

from distrilake.plans.sql_parts import FACT_SALES_SQL

_GRANTED = "SELECT DISTINCT upper(trim(linea, ' ')) FROM permisos WHERE usuario = 'usr0001' AND linea IS NOT NULL"

FILTER_BY_ENTITLEMENT = f"""
SELECT * FROM ({FACT_SALES_SQL}) AS fs WHERE upper(linea_negocio) IN ({_GRANTED})
"""

REGIONAL_SALES_FOR_USER = f"""
SELECT region, CAST(sum(valor) AS DECIMAL(18,2)) AS amount, CAST(sum(cantidad) AS BIGINT) AS units,
       count(DISTINCT id_factura) AS invoices, count(DISTINCT cliente) AS customers
FROM ({FILTER_BY_ENTITLEMENT}) AS f GROUP BY region
"""

MASK_PRODUCT_PRICES = """
SELECT producto, nombre, categoria, linea, CAST(NULL AS DOUBLE) AS precio, CAST(NULL AS DOUBLE) AS margen
FROM productos_maestro
"""


def _mask(col: str) -> str:
    upper = f"regexp_replace({col}, '\\p{{Lu}}', 'X', 'g')"
    lower = f"regexp_replace({upper}, '\\p{{Ll}}', 'x', 'g')"
    return f"regexp_replace({lower}, '\\p{{Nd}}', 'n', 'g')"


MASK_CRM_CONTACTS = f"""
SELECT crm_id, nombre, nit, cartera, {_mask('ejecutivo')} AS ejecutivo, {_mask('contacto.email')} AS email,
       {_mask('contacto.telefono')} AS telefono, actualizado
FROM cuentas_crm
"""

ACCESS_AUDIT = """
SELECT usuario, count(*) FILTER (WHERE ok) AS ok, count(*) FILTER (WHERE NOT ok) AS failed,
       max(ts) AS last_seen, count(DISTINCT vista) AS views,
       usuario IN (SELECT usuario FROM permisos WHERE usuario IS NOT NULL) AS granted
FROM historial_consultas GROUP BY usuario
"""
