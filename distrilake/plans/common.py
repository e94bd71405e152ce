"""Small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("distrilake")


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the plan runs (no extra job)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def rows_of(obs: Observation) -> int:
    """The row count an observation collected while its plan ran."""
    return int(obs.get["rows"])


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text form (NULL stays NULL)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def restore_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns back to the declared schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("run_time", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
    ]
)


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex


def append_audit(spark: SparkSession, path: str, run_id: str, load_id: str, steps: list[tuple[str, int, int]]) -> None:
    """Append one JSON record per step to the transformation log."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    rows = [(run_id, load_id, now, step, int(i), int(o)) for step, i, o in steps]
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").json(path)
    log.info("run %s load %s: %s", run_id, load_id, json.dumps(steps))


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The transformation log as a table."""
    return spark.read.schema(AUDIT_SCHEMA).json(path)
