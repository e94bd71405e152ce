"""Declared schemas of the source feeds and reference tables.

Feeds are always read with these schemas, never inferred, so that codes such
as ``001`` stay text and a changed export fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distrilake.sources.files import read_csv_strings
from distrilake.sources.lake import path_exists

S, L, I, D, TS, DT, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.BooleanType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VENTAS_RAW = _schema(
    ("id_factura", S), ("linea", S), ("fecha", S), ("producto", S), ("cliente", S),
    ("cantidad", S), ("valor", S), ("vendedor", S), ("observacion", S), ("archivo", S),
    ("recibido", TS),
)
ENTREGAS_GPS = _schema(
    ("id_factura", S), ("evento_id", L), ("latitud", S), ("longitud", S), ("ruta", S),
    ("vendedor", S), ("placa", S), ("estado", S), ("fecha_prometida", TS),
    ("fecha_entrega", TS), ("km", D), ("combustible_litros", D), ("registrado", TS),
)
MOVIMIENTOS_INVENTARIO = _schema(
    ("movimiento_id", L), ("cod_inventario", S), ("bodega", S), ("fecha", DT),
    ("vencimiento", DT), ("cantidad", I), ("tipo", S), ("lote", S), ("registrado", TS),
)
PRODUCTOS_MAESTRO = _schema(
    ("producto", S), ("nombre", S), ("categoria", S), ("linea", S), ("precio", D),
    ("margen", D), ("activo", B),
)
HOMOLOGACION_PRODUCTOS = _schema(("cod_inventario", S), ("producto", S), ("actualizado_por", S))
CLIENTES_ERP = _schema(
    ("cliente", S), ("nombre", S), ("nit", S), ("departamento", S), ("ciudad", S),
    ("region", S), ("canal", S), ("creado", TS),
)
CUENTAS_CRM = _schema(
    ("crm_id", S), ("nombre", S), ("nit", S), ("cartera", D), ("ejecutivo", S),
    ("contacto", T.StructType([T.StructField("email", S), T.StructField("telefono", S)])),
    ("actualizado", TS),
)
PERMISOS = _schema(("usuario", S), ("rol", S), ("linea", S))
HISTORIAL_CONSULTAS = _schema(
    ("consulta_id", L), ("usuario", S), ("ts", TS), ("vista", S), ("ok", B), ("filas", L),
    ("duracion_ms", I),
)

LINEAS_ENTREGADAS = _schema(("evento_id", L), ("linea", L), ("entregado", I), ("motivo", S))
CARTERA_FACTURAS = _schema(
    ("documento_id", L), ("id_factura", S), ("cliente", S), ("emision", DT), ("vence", DT),
    ("valor_centavos", L),
)
MOVIMIENTOS_CRUCE = _schema(
    ("movimiento_id", L), ("cod_inventario", S), ("bodega", S), ("fecha", DT),
    ("cantidad", I), ("tipo", S), ("lote", S), ("registrado", TS),
)
PAGOS_CLIENTES = _schema(
    ("pago_id", L), ("documento_id", L), ("fecha", DT), ("valor_centavos", L), ("medio", S)
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "ventas_raw": VENTAS_RAW,
    "entregas_gps": ENTREGAS_GPS,
    "movimientos_inventario": MOVIMIENTOS_INVENTARIO,
    "productos_maestro": PRODUCTOS_MAESTRO,
    "homologacion_productos": HOMOLOGACION_PRODUCTOS,
    "clientes_erp": CLIENTES_ERP,
    "cuentas_crm": CUENTAS_CRM,
    "permisos": PERMISOS,
    "historial_consultas": HISTORIAL_CONSULTAS,
    "lineas_entregadas": LINEAS_ENTREGADAS,
    "cartera_facturas": CARTERA_FACTURAS,
    "pagos_clientes": PAGOS_CLIENTES,
    "movimientos_cruce": MOVIMIENTOS_CRUCE,
}


def feed_path(folder: str, name: str) -> str:
    """Location of a feed exported as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported feed with its declared schema.

    A feed is ``<name>.csv`` (a file or folder of files with a header, every
    value kept as written) if the folder holds one, else ``<name>.parquet``.
    A CSV row that does not fit the schema fails the job.
    """
    csv = f"{folder.rstrip('/')}/{name}.csv"
    if path_exists(spark, csv):
        text = T.StructType([T.StructField(f.name, S) for f in FEED_SCHEMAS[name]])
        rows = read_csv_strings(spark, csv, text, mode="FAILFAST", enforceSchema="false")
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS[name]])
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


class read_feeds:
    """Attribute access to the feeds of one export folder, read lazily.

    ``read_feeds(spark, folder).ventas_raw`` is the sales export.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            raise AttributeError(name)
        return read_feed(self.spark, self.folder, name)
