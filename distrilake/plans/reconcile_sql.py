"""Reference SQL (DuckDB) for the reconciliation jobs."""

from distrilake.plans.sql_parts import CLEAN_SALES_SQL, LOADED_SALES_SQL, norm

TRACE_INVOICES = f"""
WITH s AS (SELECT id_factura, count(*) AS n FROM ({CLEAN_SALES_SQL}) AS c GROUP BY 1),
g AS (SELECT id_factura, count(*) AS n FROM entregas_gps GROUP BY 1)
SELECT id_factura,
       CASE WHEN s.n IS NOT NULL AND g.n IS NOT NULL THEN 'traced'
            WHEN s.n IS NOT NULL THEN 'no_delivery' ELSE 'no_invoice' END AS status,
       coalesce(s.n, 0) AS sales_rows, coalesce(g.n, 0) AS gps_events
FROM s FULL OUTER JOIN g USING (id_factura)
"""

CROSSWALK_CONFLICTS = f"""
SELECT {norm('cod_inventario')} AS cod_inventario, list_sort(list(DISTINCT {norm('producto')})) AS productos,
       count(*) AS rows, list_sort(list(DISTINCT actualizado_por)) AS editors
FROM homologacion_productos GROUP BY 1 HAVING count(DISTINCT {norm('producto')}) >= 2
"""

PRODUCT_CODE_GAPS = f"""
SELECT 'ventas' AS system, {norm('producto')} AS code, count(*) AS rows, min(fecha) AS first_seen, max(fecha) AS last_seen
FROM ({CLEAN_SALES_SQL}) AS c
WHERE producto IS NOT NULL AND {norm('producto')} NOT IN (SELECT {norm('producto')} FROM productos_maestro WHERE producto IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'inventario', {norm('cod_inventario')}, count(*), min(fecha), max(fecha)
FROM movimientos_inventario
WHERE cod_inventario IS NOT NULL
  AND {norm('cod_inventario')} NOT IN (SELECT {norm('cod_inventario')} FROM homologacion_productos WHERE cod_inventario IS NOT NULL)
GROUP BY 2
"""

INVOICE_VERSIONS = """
WITH d AS (SELECT DISTINCT *, trim(id_factura, ' ') AS inv FROM ventas_raw),
s AS (SELECT inv, count(DISTINCT recibido) AS versions, min(recibido) AS first_landed, max(recibido) AS last_landed
      FROM d GROUP BY 1 HAVING count(DISTINCT recibido) >= 2),
a AS (SELECT d.inv, linea, list_sort(list({'c': cantidad, 'v': valor})) AS vals
      FROM d JOIN s ON d.inv = s.inv AND d.recibido = s.first_landed GROUP BY 1, 2),
b AS (SELECT d.inv, linea, list_sort(list({'c': cantidad, 'v': valor})) AS vals
      FROM d JOIN s ON d.inv = s.inv AND d.recibido = s.last_landed GROUP BY 1, 2),
ch AS (SELECT coalesce(a.inv, b.inv) AS inv, count(*) AS n
       FROM a FULL OUTER JOIN b ON a.inv = b.inv AND a.linea IS NOT DISTINCT FROM b.linea
       WHERE a.vals IS DISTINCT FROM b.vals GROUP BY 1)
SELECT s.inv AS id_factura, versions, first_landed, last_landed, CAST(coalesce(ch.n, 0) AS BIGINT) AS changed_lines
FROM s LEFT JOIN ch ON s.inv = ch.inv
"""

CURRENT_CRM_SQL = """
SELECT crm_id, nombre, nit, cartera, ejecutivo, contacto.email AS email, contacto.telefono AS telefono,
       actualizado, versions
FROM (SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY actualizado DESC) AS rn,
             count(DISTINCT actualizado) OVER (PARTITION BY crm_id) AS versions
      FROM cuentas_crm) AS v
WHERE rn = 1
"""


def _name_key(col: str) -> str:
    words = f"list_filter(string_split(trim(regexp_replace(strip_accents(lower({col})), '[^a-z0-9]+', ' ', 'g')), ' '), lambda w: w <> '')"
    keep = (
        f"coalesce(list_max(list_transform(range(1, len({words}) + 1), "
        f"lambda i: CASE WHEN NOT list_contains(['s', 'a', 'sa', 'sas', 'ltda'], {words}[i]) THEN i ELSE 0 END)), 0)"
    )
    return f"array_to_string(list_slice({words}, 1, {keep}), ' ')"


# Each current CRM account matched to one ERP customer, exact key first, then
# the unique nearest key within 3 edits in the same digit block.
MATCH_CRM_CUSTOMERS = f"""
WITH c AS (SELECT crm_id, {_name_key('nombre')} AS k FROM ({CURRENT_CRM_SQL}) AS cur),
e AS (SELECT cliente, {_name_key('nombre')} AS k FROM clientes_erp),
cb AS (SELECT *, regexp_replace(k, '[^0-9]', '', 'g') AS b FROM c),
eb AS (SELECT *, regexp_replace(k, '[^0-9]', '', 'g') AS b FROM e),
p AS (SELECT cb.crm_id, eb.cliente, levenshtein(cb.k, eb.k) AS d FROM cb JOIN eb ON cb.b = eb.b
      WHERE levenshtein(cb.k, eb.k) <= 3),
m AS (SELECT crm_id, min(d) AS d FROM p GROUP BY 1),
w AS (SELECT p.crm_id, count(*) AS n, min(p.cliente) AS cliente, min(p.d) AS d
      FROM p JOIN m ON p.crm_id = m.crm_id AND p.d = m.d GROUP BY 1)
SELECT c.crm_id, CASE WHEN w.n = 1 THEN w.cliente END AS cliente,
       CASE WHEN w.n = 1 AND w.d = 0 THEN 'exact' WHEN w.n = 1 THEN 'fuzzy' ELSE 'none' END AS match,
       CAST(CASE WHEN w.n = 1 THEN w.d END AS INTEGER) AS distance
FROM c LEFT JOIN w ON c.crm_id = w.crm_id
"""

CRM_RECEIVABLES_VS_SALES = f"""
WITH cur AS ({CURRENT_CRM_SQL}), mt AS ({MATCH_CRM_CUSTOMERS}),
acc AS (SELECT mt.cliente, count(*) AS accounts, sum(cur.cartera) AS receivables
        FROM mt JOIN cur USING (crm_id) WHERE mt.cliente IS NOT NULL GROUP BY 1),
s AS (SELECT cliente, CAST(sum(valor) AS DECIMAL(18,2)) AS amt FROM ({LOADED_SALES_SQL}) AS ls GROUP BY 1)
SELECT acc.cliente, acc.accounts, acc.receivables, CAST(coalesce(s.amt, 0) AS DECIMAL(18,2)) AS sales_amount,
       CASE WHEN coalesce(s.amt, 0) <> 0 THEN acc.receivables / CAST(s.amt AS DOUBLE) END AS ratio
FROM acc LEFT JOIN s USING (cliente)
"""

RECEIVABLES_BY_EXECUTIVE = f"""
WITH cur AS ({CURRENT_CRM_SQL}), mt AS ({MATCH_CRM_CUSTOMERS}),
acc AS (SELECT cur.ejecutivo, cur.cartera, mt.cliente FROM cur LEFT JOIN mt USING (crm_id)),
s AS (SELECT cliente, sum(valor) AS amt FROM ({LOADED_SALES_SQL}) AS ls GROUP BY 1),
l AS (SELECT DISTINCT ejecutivo, cliente FROM acc WHERE cliente IS NOT NULL),
x AS (SELECT l.ejecutivo, CAST(sum(s.amt) AS DECIMAL(18,2)) AS amt FROM l LEFT JOIN s USING (cliente) GROUP BY 1)
SELECT a.ejecutivo, a.accounts, a.receivables, a.customers, CAST(coalesce(x.amt, 0) AS DECIMAL(18,2)) AS sales_amount
FROM (SELECT ejecutivo, count(*) AS accounts, sum(cartera) AS receivables, count(DISTINCT cliente) AS customers
      FROM acc GROUP BY 1) AS a LEFT JOIN x USING (ejecutivo)
"""
