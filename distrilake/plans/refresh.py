"""The four-hourly refresh: stored warehouse tables follow what the sources deliver.

Every row that lands is kept in a catalog table of its source.  A cycle finds
the keys (invoices, accounts, stock positions) of the new rows, rebuilds the
facts of these keys alone from their whole history and appends them as one
load.  Under a fact's name stands a view that shows every key as its last
rebuild left it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distrilake.operators import star
from distrilake.operators.cleaning import clean_sales
from distrilake.operators.reconcile import current_accounts, flatten_crm
from distrilake.plans.common import counted, log, rows_of
from distrilake.plans.facts import Facts
from distrilake.sources.catalog import LOAD_ID, append_load, create_view, loads_table
from distrilake.sources.feeds import FEED_SCHEMAS
from distrilake.sources.lake import source_id

#: When a row of each source reached the lake.
LANDED = {"ventas_raw": "recibido", "entregas_gps": "registrado", "movimientos_inventario": "registrado", "cuentas_crm": "actualizado"}


@dataclass(frozen=True)
class Target:
    """A stored table and how it follows from the sources.

    It belongs to the first source in ``reads``.  ``keys`` are columns of the
    table, and ``key_of`` finds their values in the rows of those sources.
    ``build`` makes the table from all rows that the sources have for some keys.
    """

    name: str
    view: str
    reads: tuple[str, ...]
    keys: tuple[str, ...]
    build: Callable[[Facts, dict[str, DataFrame]], DataFrame]
    key_of: Callable[[str], Column] = F.col


TARGETS = (
    Target(
        "fact_sales", "dw.fact_ventas", ("ventas_raw",), ("id_factura",),
        lambda f, rows: star.fact_sales(star.load_sales_rows(rows["ventas_raw"]), f.products, f.customers), star.invoice_of,
    ),
    Target(
        "fact_route_events", "dw.fact_entregas", ("entregas_gps", "ventas_raw"), ("id_factura",),
        lambda f, rows: star.fact_route_events(rows["entregas_gps"], clean_sales(rows["ventas_raw"])),
    ),
    Target(
        "fact_inventory", "dw.fact_inventario", ("movimientos_inventario",), ("cod_inventario", "bodega"),
        lambda f, rows: star.fact_inventory(rows["movimientos_inventario"], f.crosswalk),
    ),
    Target(
        "upsert_crm_accounts", "dw.cuentas_crm", ("cuentas_crm",), ("crm_id",),
        lambda f, rows: current_accounts(flatten_crm(rows["cuentas_crm"])),
    ),
)


class Cycle:
    """One refresh of the tables fed from an export folder, with the rows landed after ``since``."""

    def __init__(self, spark: SparkSession, folder: str, since: dt.datetime):
        self.spark = spark
        self.facts = Facts(spark, folder)
        self.since = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
        self.source = source_id(folder)
        self.loads: dict[str, str] = {}

    def history(self, feed: str) -> DataFrame:
        """All rows of ``feed`` landed so far, with the load that brought them."""
        return loads_table(self.spark, self._history_name(feed), FEED_SCHEMAS[feed])

    def _history_name(self, feed: str) -> str:
        return f"lake.landed_{feed}_{self.source}"

    def land(self, feed: str) -> int:
        """Append the new rows of ``feed`` to its history and return their number.

        The first cycle starts the history with the older rows.
        """
        rows = self.facts.feed(feed)
        new = F.coalesce(F.col(LANDED[feed]) > self.since, F.lit(False))
        if self.history(feed).isEmpty():
            append_load(self.spark, self._history_name(feed), rows.filter(~new))
        landed, count = counted(rows.filter(new), feed)
        self.loads[feed] = append_load(self.spark, self._history_name(feed), landed)
        return rows_of(count)

    def update(self, target: Target) -> int:
        """Rebuild the keys of ``target`` that new rows name; returns the table's size.

        The load also holds one row per rebuilt key, marked ``rebuilt``: with
        it the key's earlier rows lapse, also when none took their place.
        """
        name = f"lake.{target.name}_{self.source}"
        histories = {feed: self.history(feed) for feed in target.reads}
        older = {feed: rows.filter(F.col(LANDED[feed]) <= self.since).drop(LOAD_ID) for feed, rows in histories.items()}
        built = target.build(self.facts, older).withColumn("rebuilt", F.lit(False))
        if loads_table(self.spark, name, built.schema).isEmpty():
            append_load(self.spark, name, built)

        named = [
            rows.filter(F.col(LOAD_ID) == self.loads.get(feed, "")).select(*[target.key_of(k).alias(k) for k in target.keys])
            for feed, rows in histories.items()
        ]
        keys = reduce(DataFrame.unionByName, named).distinct()
        touched = {}
        for feed, rows in histories.items():
            match = reduce(Column.__and__, [target.key_of(k).eqNullSafe(F.col(f"_{k}")) for k in target.keys])
            # Kept for the build, so that it parses and rereads these rows alone and not the whole history.
            touched[feed] = rows.drop(LOAD_ID).join(keys.toDF(*[f"_{k}" for k in target.keys]), match, "left_semi").persist()
        rebuilt = target.build(self.facts, touched).withColumn("rebuilt", F.lit(False))
        try:
            append_load(self.spark, name, rebuilt.unionByName(keys.withColumn("rebuilt", F.lit(True)), allowMissingColumns=True))
        finally:
            for rows in touched.values():
                rows.unpersist()

        keys_list = ", ".join(target.keys)
        match = " AND ".join(f"f.{k} <=> latest.{k}" for k in target.keys)
        return create_view(
            self.spark, target.view,
            f"""SELECT {', '.join(c for c in built.columns if c != 'rebuilt')} FROM {name} f
            LEFT ANTI JOIN (SELECT {keys_list}, max({LOAD_ID}) AS load FROM {name} WHERE rebuilt GROUP BY {keys_list}) latest
            ON {match} AND f.{LOAD_ID} < latest.load
            WHERE NOT rebuilt""",
        ).count()


def attempt(work: Callable, subjects: list) -> dict:
    """The result of ``work`` for each subject, run side by side; None where it fails."""

    def one(subject):
        try:
            return work(subject)
        except Exception as exc:
            log.error("refresh of %s failed: %s", getattr(subject, "name", subject), str(exc).split("\n")[0])
            return None

    with ThreadPoolExecutor(len(subjects)) as pool:
        return dict(zip(subjects, pool.map(one, subjects)))


def last_cycle(facts: Facts) -> dt.datetime:
    """Four hours before the latest stock movement was recorded."""
    latest = facts.movements.agg(F.max("registrado")).first()[0]
    return (latest or dt.datetime.min + dt.timedelta(hours=4)) - dt.timedelta(hours=4)


def refresh_cycle(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """Bring the stored facts and accounts up to date with all rows landed after ``since``.

    ``since`` is the time of the last cycle whose sources were all ``ok``; by
    default four hours before the latest stock movement was recorded.  The
    first cycle of a folder stores the tables as of ``since`` beforehand.
    Returns one row per source; a source that fails leaves the others
    refreshed, and running the cycle again changes nothing.

    A cycle scans the history of the sources, but shuffles, computes and writes
    in proportion to the keys that new rows name.
    """
    cycle = Cycle(spark, folder, since or last_cycle(Facts(spark, folder)))
    new = attempt(cycle.land, list(LANDED))
    sizes = attempt(cycle.update, [t for t in TARGETS if new[t.reads[0]] is not None])
    rows = []
    for target in TARGETS:
        source, size = target.reads[0], sizes.get(target)
        rows.append((source, target.name, new[source], size, "ok") if size is not None else (source, target.name, None, None, "failed"))
    return spark.createDataFrame(rows, "source string, target string, new_rows long, target_rows long, status string")
