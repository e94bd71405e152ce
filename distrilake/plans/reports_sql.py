"""Reference SQL (DuckDB) for the invoice and restatement reports."""

from distrilake.plans.sql_parts import LOADED_SALES_SQL, REJECT_REASONS, norm, norm_blank, parse_date, to_int, to_money

ORDER_TO_CASH = f"""
WITH sales AS (SELECT id_factura, min(fecha) AS sale_date, sum(valor) AS sold FROM ({LOADED_SALES_SQL}) AS s GROUP BY 1),
documents AS (SELECT documento_id, trim(id_factura, ' ') AS id_factura, valor_centavos FROM cartera_facturas),
debts AS (SELECT id_factura, sum(valor_centavos) AS owed FROM documents GROUP BY 1),
payments AS (
  SELECT id_factura, p.fecha, p.valor_centavos AS cents
  FROM (SELECT DISTINCT ON (pago_id) * FROM pagos_clientes ORDER BY pago_id) AS p JOIN documents USING (documento_id)
),
balances AS (
  SELECT d.id_factura, d.fecha, (SELECT sum(cents) FROM payments AS p WHERE p.id_factura = d.id_factura AND p.fecha <= d.fecha) >= owed AS covered
  FROM (SELECT DISTINCT id_factura, fecha FROM payments) AS d JOIN debts USING (id_factura)
),
settled AS (
  SELECT id_factura, min(fecha) AS settled_on FROM balances AS b
  WHERE NOT EXISTS (SELECT 1 FROM balances AS later WHERE later.id_factura = b.id_factura AND later.fecha >= b.fecha AND NOT later.covered)
  GROUP BY 1
),
credit AS (
  SELECT id_factura, owed, coalesce(paid, 0) AS paid, settled_on FROM debts
  LEFT JOIN (SELECT id_factura, sum(cents) AS paid FROM payments GROUP BY 1) AS p USING (id_factura) LEFT JOIN settled USING (id_factura)
),
deliveries AS (SELECT trim(id_factura, ' ') AS id_factura, min(fecha_entrega) AS delivered_at FROM entregas_gps GROUP BY 1)
SELECT id_factura, sale_date, CAST(sold AS DECIMAL(28,2)) AS sold, delivered_at,
       CAST(CAST(owed AS DECIMAL(28,2)) * 0.01 AS DECIMAL(28,2)) AS owed, CAST(CAST(paid AS DECIMAL(28,2)) * 0.01 AS DECIMAL(28,2)) AS paid, settled_on,
       CASE WHEN sold IS NULL THEN 'no_sale' WHEN delivered_at IS NULL THEN 'undelivered' WHEN paid < owed THEN 'unpaid' ELSE 'closed' END AS status
FROM sales FULL OUTER JOIN credit USING (id_factura) LEFT JOIN deliveries USING (id_factura)
"""

# The sales table is derived anew from what had landed by each month's end.
SALES_RESTATEMENTS = f"""
WITH ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(recibido)), date_trunc('month', max(recibido)), INTERVAL 1 MONTH))::DATE AS known_at FROM ventas_raw
),
seen AS (SELECT known_at, trim(id_factura, ' ') AS inv, v.* FROM ends JOIN ventas_raw AS v ON v.recibido < known_at + INTERVAL 1 MONTH),
latest AS (SELECT *, max(recibido) OVER (PARTITION BY known_at, inv) AS newest FROM seen),
typed AS (
  SELECT known_at, inv, {to_int('linea')} AS linea, {parse_date('fecha')} AS fecha, {norm('producto')} AS producto,
         {norm_blank('cliente')} AS cliente, {to_int('cantidad')} AS cantidad, {to_money('valor')} AS valor, vendedor, archivo
  FROM latest WHERE recibido = newest AND len({REJECT_REASONS}) = 0
),
known AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY known_at, inv, linea ORDER BY valor DESC, cantidad DESC, producto, archivo, fecha, cliente, vendedor) = 1
),
totals AS (SELECT date_trunc('month', fecha)::DATE AS month, known_at, sum(valor) AS amount, count(DISTINCT inv) AS invoices FROM known GROUP BY 1, 2),
filled AS (
  SELECT month, e.known_at, coalesce(amount, 0) AS amount, coalesce(invoices, 0) AS invoices
  FROM (SELECT month, min(known_at) AS first FROM totals GROUP BY 1) AS m JOIN ends AS e ON e.known_at >= m.first
  LEFT JOIN totals USING (month, known_at)
)
SELECT month, known_at, CAST(amount AS DECIMAL(28,2)) AS amount, invoices,
       CAST(amount - coalesce(lag(amount) OVER (PARTITION BY month ORDER BY known_at), 0) AS DECIMAL(28,2)) AS change
FROM filled
"""
