"""Reference SQL (DuckDB) for the quality jobs."""

from distrilake.plans.sql_parts import (
    CLEAN_SALES_SQL,
    LOADED_SALES_SQL,
    REJECT_REASONS,
    norm,
    norm_blank,
    numeric_key,
    parse_date,
    to_double,
    to_int,
)

QUARANTINE_SALES = f"""
SELECT * FROM (SELECT *, {REJECT_REASONS} AS reasons FROM (SELECT DISTINCT * FROM ventas_raw) AS d) AS t
WHERE len(reasons) > 0
"""

QUALITY_GATE = f"""
SELECT rows_in, rows_out, rate, coalesce(rate > 0.98, false) AS passed FROM (
  SELECT rows_in, rows_out, CASE WHEN rows_in > 0 THEN rows_out / rows_in END AS rate FROM (
    SELECT (SELECT count(*) FROM ventas_raw) AS rows_in,
           (SELECT count(*) FROM ({CLEAN_SALES_SQL}) AS c) AS rows_out
  ) AS n
) AS r
"""

LOAD_SALES = LOADED_SALES_SQL

PARSE_SALE_DATES = f"""
SELECT fecha, {parse_date('fecha')} AS parsed, count(*) AS rows FROM ventas_raw GROUP BY fecha
"""

NORMALIZE_SALE_TEXT = f"""
SELECT 'producto' AS field, producto AS raw, {norm('producto')} AS normalized, count(*) AS rows
FROM ventas_raw GROUP BY producto
UNION ALL
SELECT 'cliente', cliente, {norm_blank('cliente')}, count(*) FROM ventas_raw GROUP BY cliente
"""

CAST_SALE_NUMBERS = f"""
SELECT cantidad, valor, {to_int('cantidad')} AS units, {to_double('valor')} AS amount, count(*) AS rows
FROM ventas_raw GROUP BY cantidad, valor
"""

NUMERIC_KEYS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS raw, {numeric_key(f)} AS key, count(*) AS rows "
    f"FROM ventas_raw WHERE {f} IS NOT NULL GROUP BY {f}"
    for f in ("id_factura", "producto", "cliente")
)

DROP_INCOMPLETE_SALES = f"""
SELECT rows_in, no_cliente, no_fecha, dropped, rows_in - dropped AS rows_out FROM (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE {norm_blank('cliente')} IS NULL) AS no_cliente,
         count(*) FILTER (WHERE {parse_date('fecha')} IS NULL) AS no_fecha,
         count(*) FILTER (WHERE {norm_blank('cliente')} IS NULL OR {parse_date('fecha')} IS NULL) AS dropped
  FROM ventas_raw
) AS t
"""


def _repeats(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) AS d) AS distinct_rows"
    )


DUPLICATE_FEED_REPORT = f"""
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated,
       CASE WHEN rows > 0 THEN (rows - distinct_rows) / rows END AS repeated_share
FROM ({' UNION ALL '.join(_repeats(t) for t in ('ventas_raw', 'entregas_gps', 'movimientos_inventario', 'cuentas_crm', 'homologacion_productos', 'permisos'))}) AS t
"""
