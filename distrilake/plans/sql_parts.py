"""SQL text (DuckDB dialect) stating what the cleaning rules compute.

The reference SQL of each job is built from these pieces so that every
statement applies exactly the same rule; the regular-expression guards
mirror the ones in ``distrilake.functions``.
"""

from __future__ import annotations


def parse_date(col: str) -> str:
    """SQL for the first accepted date spelling of ``col``, else NULL."""
    cases = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
        ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
        ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
    ]
    parts = [
        f"CASE WHEN regexp_full_match({col}, '{pattern}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END"
        for pattern, fmt in cases
    ]
    return "COALESCE(" + ", ".join(parts) + ")"


INT_RE = " *[+-]?[0-9]+ *"
DEC_RE = " *([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *"


def to_int(col: str) -> str:
    """SQL for the integer typing rule."""
    return f"CASE WHEN regexp_full_match({col}, '{INT_RE}') THEN try_cast(trim({col}, ' ') AS INTEGER) END"


def to_double(col: str) -> str:
    """SQL for the decimal-number typing rule."""
    return f"CASE WHEN regexp_full_match({col}, '{DEC_RE}') THEN try_cast(trim({col}, ' ') AS DOUBLE) END"


def to_money(col: str) -> str:
    """SQL for an amount rounded half-up to cents as decimal(18,2)."""
    exact = f"COALESCE(try_cast(trim({col}, ' ') AS DECIMAL(38,12)), CAST(try_cast(trim({col}, ' ') AS DOUBLE) AS DECIMAL(38,12)))"
    return f"CASE WHEN regexp_full_match({col}, '{DEC_RE}') THEN CAST(round({exact}, 2) AS DECIMAL(18,2)) END"


def norm(col: str) -> str:
    """SQL for a code trimmed of spaces and upper-cased."""
    return f"upper(trim({col}, ' '))"


def norm_blank(col: str) -> str:
    """SQL for a normalized code with empty text as NULL."""
    return f"nullif(upper(trim({col}, ' ')), '')"


def numeric_key(col: str, dtype: str = "BIGINT") -> str:
    """SQL for the integer key left after deleting letters and white space."""
    rest = f"regexp_replace({col}, '[a-zA-Z\\s]', '', 'g')"
    return f"CASE WHEN regexp_full_match({rest}, '[+-]?[0-9]+') THEN try_cast({rest} AS {dtype}) END"


SALES_COLUMNS = "id_factura, linea, fecha, producto, cliente, cantidad, valor, vendedor, observacion, archivo, recibido"

# Clean sales: exact dedup, parsed date, normalized codes, required fields, typed numbers.
CLEAN_SALES_SQL = f"""
SELECT * FROM (
  SELECT id_factura, linea, {parse_date('fecha')} AS fecha, {norm('producto')} AS producto,
         {norm_blank('cliente')} AS cliente, {to_int('cantidad')} AS cantidad,
         {to_double('valor')} AS valor, vendedor, observacion, archivo, recibido
  FROM (SELECT DISTINCT * FROM ventas_raw) AS d
) AS c
WHERE cliente IS NOT NULL AND fecha IS NOT NULL
"""

# Which quarantine rules a raw sales row fails, in rule order.
REJECT_REASONS = f"""list_filter([
    CASE WHEN {parse_date('fecha')} IS NULL THEN 'fecha' END,
    CASE WHEN cliente IS NULL OR trim(cliente, ' ') = '' THEN 'cliente' END,
    CASE WHEN producto IS NULL OR trim(producto, ' ') = '' THEN 'producto' END,
    CASE WHEN {to_int('cantidad')} IS NULL THEN 'cantidad' END,
    CASE WHEN {to_double('valor')} IS NULL OR isnan({to_double('valor')}) THEN 'valor' END
  ], lambda x: x IS NOT NULL)"""

# The sales table after one load of ventas_raw into an empty table.
LOADED_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ventas_raw),
v AS (SELECT *, trim(id_factura, ' ') AS inv FROM d),
cur AS (
  SELECT v.* FROM v JOIN (SELECT inv, max(recibido) AS m FROM v GROUP BY inv) AS l
  ON v.inv = l.inv AND v.recibido = l.m
),
valid AS (SELECT * FROM cur WHERE len({REJECT_REASONS}) = 0),
typed AS (
  SELECT inv AS id_factura, {to_int('linea')} AS linea, {parse_date('fecha')} AS fecha,
         {norm('producto')} AS producto, {norm_blank('cliente')} AS cliente,
         {to_int('cantidad')} AS cantidad, {to_money('valor')} AS valor,
         vendedor, archivo, recibido
  FROM valid
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_factura, linea
    ORDER BY valor DESC, cantidad DESC, producto, archivo, fecha, cliente, vendedor, recibido
  ) AS rn
  FROM typed
)
SELECT id_factura, linea, fecha, producto, cliente, cantidad, valor, vendedor, archivo, recibido
FROM ranked WHERE rn = 1
"""

# The sales fact: loaded sales with business line, region and department.
FACT_SALES_SQL = f"""
SELECT s.id_factura, s.linea, s.fecha, s.producto, s.cliente, s.vendedor, s.cantidad, s.valor,
       p.linea_negocio, c.region, c.departamento
FROM ({LOADED_SALES_SQL}) AS s
LEFT JOIN (SELECT {norm('producto')} AS code, min(linea) AS linea_negocio
           FROM productos_maestro GROUP BY 1) AS p ON {norm('s.producto')} = p.code
LEFT JOIN (SELECT {norm('cliente')} AS code, min(region) AS region, min(departamento) AS departamento
           FROM clientes_erp GROUP BY 1) AS c ON {norm('s.cliente')} = c.code
"""

# GPS events of invoices in clean sales, with delay, on-time flag and attempt.
ROUTE_EVENTS_SQL = f"""
SELECT evento_id, id_factura, ruta, vendedor, placa, estado, fecha_prometida, fecha_entrega,
       CAST(CASE WHEN fecha_entrega IS NULL THEN NULL
            ELSE trunc(epoch_us(fecha_entrega - fecha_prometida) / 60000000.0) END AS BIGINT) AS delay_minutes,
       fecha_entrega <= fecha_prometida AS on_time,
       CAST(row_number() OVER (PARTITION BY id_factura ORDER BY fecha_entrega ASC NULLS LAST, evento_id) AS INTEGER) AS attempt,
       km, combustible_litros
FROM (SELECT DISTINCT ON (evento_id) * FROM entregas_gps ORDER BY evento_id) AS g
WHERE id_factura IN (SELECT id_factura FROM ({CLEAN_SALES_SQL}) AS c)
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT ON (evento_id) * FROM entregas_gps ORDER BY evento_id"
DISTINCT_MOVEMENTS_SQL = "SELECT DISTINCT ON (movimiento_id) * FROM movimientos_inventario ORDER BY movimiento_id"

# Normalized inventory code -> ERP code when exactly one, with the mapping status.
CODE_MAPPING_SQL = f"""
SELECT {norm('cod_inventario')} AS code,
       CASE WHEN count(DISTINCT {norm('producto')}) = 1 THEN min({norm('producto')}) END AS producto,
       CASE WHEN count(DISTINCT {norm('producto')}) = 1 THEN 'mapped' ELSE 'ambiguous' END AS status
FROM homologacion_productos GROUP BY 1
"""
