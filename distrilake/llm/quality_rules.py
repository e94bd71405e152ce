"""Quality rules: robust multivariate outliers among document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distrilake.llm.common import stored

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: The transformed statistics, each with the least spread that it is given.
#: Without one, a source whose typical document has no symbol or repeated line
#: at all would reject the first document that has one.  Each is small enough
#: for that statistic alone to pass ``CUTOFF``: from about 64% repeated lines or
#: 34% repeated words where other documents have none.
FEATURES: dict[str, tuple[str, float]] = {
    "log_word_length": ("ln(word_chars / n_words)", 0.07),
    "root_symbols_per_word": ("sqrt(n_symbols / n_words)", 0.08),
    "root_dup_line_share": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "root_repeat_share": ("sqrt(n_repeat_words / n_words)", 0.11),
}
#: 99.999% quantile of the chi-squared distribution with 4 degrees of freedom.
CUTOFF = 28.47
#: Makes the covariance of the central half of normal data (4 dimensions) that of all of it.
CONSISTENCY = 2.11


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text; all zero for a null one.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words that
    lie in a run of three words found at least twice in the text.
    """
    words = text.encode().split() if text else []
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    repeated = 0
    if len(ids) >= 3:
        pairs, kinds = ids[:-1] * len(numbers) + ids[1:], len(numbers)
        if kinds >= 1 << 20:
            pairs = np.unique(pairs, return_inverse=True)[1]
        triples = pairs[:-1] * kinds + ids[2:]
        order = np.argsort(triples)
        same = np.diff(triples[order]) == 0
        again = np.zeros(len(ids), bool)
        for twin in (order[:-1][same], order[1:][same]):
            again[twin] = again[twin + 1] = again[twin + 2] = True
        repeated = int(again.sum())
    space = sum(map(text.count, " \t\n\r\v\f"))
    return (
        len(words), len(text) - space, sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated,
    )


def document_counts(docs: DataFrame, id_col: str, text_col: str, groups: list[str]) -> DataFrame:
    """``doc_id``, the ``groups`` columns as strings g0, g1, ... and ``COUNTS`` of every row."""
    names = ["doc_id", *(f"g{i}" for i in range(len(groups)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(len(names))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T.copy())], [*names, *COUNTS])

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        *[F.col(g).cast("string").alias(n) for g, n in zip(groups, names[1:])],
        F.col(text_col).alias("text"),
    )
    schema = ", ".join(["doc_id long", *(f"{n} string" for n in names[1:]), *(f"{c} long" for c in COUNTS)])
    return rows.mapInArrow(run, schema)


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean`` under ``precision``."""
    gap = [v - F.col("mean")[i] for i, v in enumerate(x)]
    k = len(x)
    terms = [gap[i] * gap[j] * F.col("precision")[i * k + j] for i in range(k) for j in range(k)]
    return sum(terms[1:], terms[0])


def _fits(moments: DataFrame, spreads: list[float], keys: str) -> DataFrame:
    """Mean, inverse covariance and log determinant from summed moments, row by row."""
    k = len(spreads)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n = frame.pop("n").to_numpy(float)
            sums = np.array(frame.pop("sums").to_list()).reshape(-1, k)
            squares = np.array(frame.pop("squares").to_list()).reshape(-1, k, k)
            mean = sums / n[:, None]
            cov = CONSISTENCY * (squares / n[:, None, None] - mean[:, :, None] * mean[:, None, :])
            cov += np.diag(np.square(spreads))
            frame["mean"] = list(mean)
            frame["precision"] = list(np.linalg.inv(cov).reshape(-1, k * k))
            frame["size"] = np.linalg.slogdet(cov)[1]
            yield frame

    return moments.mapInPandas(run, f"{keys}, mean array<double>, precision array<double>, size double")


def _moments(x: list[Column]) -> list[Column]:
    """Aggregates for ``_fits``: row count, sums and sums of products."""
    return [
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(a * b) for a in x for b in x]).alias("squares"),
    ]


def _concentrate(rows: DataFrame, x: list[Column], fits: DataFrame, spreads: list[float]) -> DataFrame:
    """One concentration step: refit every estimate on the half of its rows that lies nearest.

    Distances are binned at about 9% so that each group's moments are summed
    map-side per bin; the central half is then a prefix of its few bins.
    """
    near = rows.join(fits, "group").withColumn("bin", F.floor(8 * F.log2(_distance(x) + 1e-3)))
    bins = near.groupBy("group", "start", "bin").agg(*_moments(x))
    group = Window.partitionBy("group", "start")
    inner = (
        bins.withColumn("before", F.sum("n").over(group.orderBy("bin")) - F.col("n"))
        .withColumn("all", F.sum("n").over(group))
        .filter(F.col("before") * 2 < F.col("all"))
        .groupBy("group", "start")
    )
    k = len(x)
    total = lambda name, size: F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(name)
    summed = inner.agg(F.sum("n").alias("n"), total("sums", k), total("squares", k * k))
    return _fits(summed, spreads, "group string, start int")


def covariance_estimates(rows: DataFrame, features: list[str], spreads: list[float], tolerance: float = 0.05, max_steps: int = 20) -> DataFrame:
    """Minimum-covariance-determinant estimate of every ``group`` in ``rows``.

    Two starts, the coordinate-wise median with quartile spreads and the
    plain mean and covariance, are concentrated until no determinant shrinks
    by more than ``tolerance`` (about 1% per dimension); the start with the smaller one is kept.  Every row takes part
    in every step.  Returns ``group``, ``mean`` and ``precision``.
    """
    x = [F.col(f) for f in features]
    everything = _fits(
        rows.groupBy("group").agg(*_moments(x)).withColumn("start", F.lit(0)).select("group", "start", "n", "sums", "squares"),
        spreads, "group string, start int",
    )
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, v in enumerate(x)])
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + s * s for i, s in enumerate(spreads)]
    k = len(x)
    middle = quartiles.select(
        "group", F.lit(1).alias("start"), F.array(*[F.col(f"q{i}")[1] for i in range(k)]).alias("mean"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i in range(k) for j in range(k)]).alias("precision"),
        F.lit(float("inf")).alias("size"),
    )
    fits = stored(everything.unionByName(middle), "estimates")
    for _ in range(max_steps):
        better = stored(_concentrate(rows, x, fits, spreads), "estimates")
        old = fits.select("group", "start", F.col("size").alias("old"))
        shrinking = better.join(old, ["group", "start"]).filter(F.col("old") - F.col("size") > tolerance)
        fits = better
        if shrinking.isEmpty():
            break
    best = F.min_by(F.struct("mean", "precision"), F.struct("size", "start"))
    return fits.groupBy("group").agg(best.alias("fit")).select("group", "fit.*")


def blended_estimates(fits: DataFrame, sizes: DataFrame, peers: int) -> DataFrame:
    """Each group's estimate, drawn towards that of the wider group around it.

    ``fits`` is what ``covariance_estimates`` gives; ``sizes`` names every
    ``own`` group, its ``wide`` group and its ``count`` of documents.  Mean and
    covariance are averages of both estimates in which the wider one counts as
    ``peers`` documents.  Returns ``own``, ``mean`` and ``precision``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            share = frame["count"].to_numpy(float) / (frame["count"].to_numpy(float) + peers)
            mean, wide_mean = (np.array(frame[c].to_list()).reshape(len(frame), -1) for c in ("mean", "wide_mean"))
            k = mean.shape[1]
            cov, wide_cov = (np.linalg.inv(np.array(frame[c].to_list()).reshape(-1, k, k)) for c in ("precision", "wide_precision"))
            precision = np.linalg.inv(share[:, None, None] * cov + (1 - share[:, None, None]) * wide_cov)
            yield pd.DataFrame({
                "own": frame["own"], "mean": list(share[:, None] * mean + (1 - share[:, None]) * wide_mean),
                "precision": list(precision.reshape(-1, k * k)),
            })

    around = fits.toDF("wide", "wide_mean", "wide_precision")
    pairs = sizes.join(fits.withColumnRenamed("group", "own"), "own").join(around, "wide")
    columns = ["own", "count", "mean", "precision", "wide_mean", "wide_precision"]
    return pairs.select(*columns).mapInPandas(run, "own string, mean array<double>, precision array<double>")


def quality_outliers(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, peers: int = 100,
    cutoff: float = CUTOFF, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Judge every document by base rules and by its distance from its peers.

    Returns one row per input row: ``doc_id``, ``COUNTS``, ``base_failed``
    (under ``min_words`` words, or over ``max_repeat_percent`` of them in
    repeated three-word runs), ``distance`` (squared, null where base rules
    failed) and ``kept``.

    The ``FEATURES`` of documents that pass the base rules are compared with a
    minimum-covariance-determinant estimate of their language and source.  So
    that a source with few documents does not only judge itself, the estimate
    of the whole language takes part in it with the weight of ``peers``
    documents; in a large source that hardly counts.  Null languages and sources are values of their own; null and
    empty texts fail the base rules; repeated rows are judged alike.  Other
    columns are not read.
    """
    rows = document_counts(docs, id_col, text_col, [lang_col, source_col])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "counts")
    features, spreads = list(FEATURES), [s for _, s in FEATURES.values()]
    usable = rows.filter("not base_failed").select(
        "doc_id", "g0", "g1", *[F.expr(e).alias(f) for f, (e, _) in FEATURES.items()]
    )
    wide, narrow = F.to_json(F.struct("g0")), F.to_json(F.struct("g0", "g1", F.lit("").alias("own")))
    fits = covariance_estimates(
        usable.withColumn("group", F.explode(F.array(wide, narrow))).select("group", *features), features, spreads
    )
    fits = stored(fits, "fits")
    sizes = usable.groupBy("g0", "g1").count().select(narrow.alias("own"), wide.alias("wide"), "count")
    chosen = stored(blended_estimates(fits, sizes, peers), "fits")
    x = [F.when(~F.col("base_failed"), F.expr(e)) for e, _ in FEATURES.values()]
    judged = rows.withColumn("own", narrow).join(chosen, "own", "left").withColumn("distance", _distance(x))
    return judged.select(
        "doc_id", *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"),
    )
