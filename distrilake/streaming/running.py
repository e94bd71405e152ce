"""Running per-key totals kept in streaming state.

Every micro-batch emits, for each key it touched, the key's new totals and
a version number; the sink therefore holds a log of updates and the
current value of a key is its highest version.  Only the per-key totals are
kept in state, so state grows with the number of keys, never with rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _running_fn(keys: Sequence[str], sums: Sequence[str], maxes: Sequence[str]):
    columns = [*keys, *sums, *maxes, "version"]

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            saved = state.get
            totals = [int(v) for v in saved[: len(sums)]]
            highs = list(saved[len(sums) : len(sums) + len(maxes)])
            version = int(saved[-1])
        else:
            totals, highs, version = [0] * len(sums), [None] * len(maxes), 0
        for pdf in batches:
            for i, col in enumerate(sums):
                totals[i] += int(pd.to_numeric(pdf[col]).fillna(0).sum())
            for j, col in enumerate(maxes):
                values = pdf[col].dropna()
                if len(values):
                    top = values.max()
                    highs[j] = top if highs[j] is None else max(highs[j], top)
        version += 1
        state.update((*totals, *highs, version))
        yield pd.DataFrame([[*key, *totals, *highs, version]], columns=columns)

    return update


def running_totals(
    stream: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
) -> DataFrame:
    """Per-key running sums (as bigint) and maxima of a streaming DataFrame.

    ``sums`` are numeric columns (use 1/0 flags to count); ``maxes`` keep
    their column type.  Output rows carry a ``version`` per key.
    """
    fields = {f.name: f.dataType for f in stream.schema.fields}
    out = T.StructType(
        [T.StructField(k, fields[k]) for k in keys]
        + [T.StructField(s, T.LongType()) for s in sums]
        + [T.StructField(m, fields[m]) for m in maxes]
        + [T.StructField("version", T.LongType())]
    )
    state = T.StructType(
        [T.StructField(s, T.LongType()) for s in sums]
        + [T.StructField(m, fields[m]) for m in maxes]
        + [T.StructField("version", T.LongType())]
    )
    return stream.groupBy(*keys).applyInPandasWithState(
        _running_fn(keys, sums, maxes), out, state, "append", GroupStateTimeout.NoTimeout
    )


def latest_totals(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current totals per key: the highest version in the update log."""
    log = spark.read.parquet(sink)
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
