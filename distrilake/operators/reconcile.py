"""Reconciling codes, invoices and customers across systems."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distrilake.functions import name_block, name_key, normalize_code, tax_id_digits
from distrilake.llm.common import stored
from distrilake.operators.joins import key_counts
from distrilake.sources.lake import ensure_checkpoint_dir

# --- invoices ---------------------------------------------------------------


def trace_invoices(clean: DataFrame, gps: DataFrame) -> DataFrame:
    """traced / no_delivery / no_invoice per invoice, with row counts per side."""
    counts = key_counts(clean, gps).filter(F.col("id_factura").isNotNull())
    status = (
        F.when((F.col("l") > 0) & (F.col("r") > 0), "traced")
        .when(F.col("l") > 0, "no_delivery")
        .otherwise("no_invoice")
    )
    return counts.select(
        "id_factura",
        status.alias("status"),
        F.col("l").cast("bigint").alias("sales_rows"),
        F.col("r").cast("bigint").alias("gps_events"),
    )


def invoice_versions(deduped: DataFrame) -> DataFrame:
    """Invoices landed in several files and the lines the latest one changed.

    A version is the set of an invoice's rows with one landed time.  Lines
    are compared between the earliest and latest versions by their sorted
    (cantidad, valor) texts; a line present in only one of them counts.
    """
    rows = deduped.withColumn("_inv", F.btrim("id_factura", F.lit(" ")))
    spans = rows.groupBy("_inv").agg(
        F.count_distinct("recibido").alias("versions"),
        F.min("recibido").alias("first_landed"),
        F.max("recibido").alias("last_landed"),
    ).filter(F.col("versions") >= 2)
    edge = rows.join(spans, "_inv").filter(
        (F.col("recibido") == F.col("first_landed")) | (F.col("recibido") == F.col("last_landed"))
    )
    per_line = edge.groupBy("_inv", "linea").agg(
        F.array_sort(F.collect_list(F.when(F.col("recibido") == F.col("first_landed"), F.struct("cantidad", "valor")))).alias("_a"),
        F.array_sort(F.collect_list(F.when(F.col("recibido") == F.col("last_landed"), F.struct("cantidad", "valor")))).alias("_b"),
    )
    changed = per_line.groupBy("_inv").agg(
        F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("changed_lines")
    )
    return spans.join(changed, "_inv", "left").select(
        F.col("_inv").alias("id_factura"),
        "versions",
        "first_landed",
        "last_landed",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("bigint").alias("changed_lines"),
    )


# --- product codes ----------------------------------------------------------


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Inventory codes mapped to two or more ERP codes, with their editors."""
    grouped = crosswalk.groupBy(normalize_code("cod_inventario").alias("cod_inventario")).agg(
        F.array_sort(F.collect_set(normalize_code("producto"))).alias("productos"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("actualizado_por")).alias("editors"),
    )
    return grouped.filter(F.size("productos") >= 2)


def product_code_gaps(clean: DataFrame, products: DataFrame, movements: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Product codes used in sales or inventory that master data does not know."""
    known = products.select(normalize_code("producto").alias("code")).distinct()
    sales_codes = clean.select(normalize_code("producto").alias("code"), "fecha").filter(F.col("code").isNotNull())
    ventas = sales_codes.join(known, "code", "left_anti").groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fecha").alias("first_seen"), F.max("fecha").alias("last_seen")
    ).select(F.lit("ventas").alias("system"), "*")
    mapped = crosswalk.select(normalize_code("cod_inventario").alias("code")).distinct()
    inv_codes = movements.select(normalize_code("cod_inventario").alias("code"), "fecha").filter(F.col("code").isNotNull())
    inventario = inv_codes.join(mapped, "code", "left_anti").groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fecha").alias("first_seen"), F.max("fecha").alias("last_seen")
    ).select(F.lit("inventario").alias("system"), "*")
    return ventas.unionByName(inventario)


# --- CRM accounts -----------------------------------------------------------

CRM_FLAT_COLUMNS = ("crm_id", "nombre", "nit", "cartera", "ejecutivo", "email", "telefono", "actualizado")


def flatten_crm(accounts: DataFrame) -> DataFrame:
    """CRM rows with the contact record pulled out into email and telefono."""
    return accounts.select(
        "crm_id", "nombre", "nit", "cartera", "ejecutivo",
        F.col("contacto.email").alias("email"),
        F.col("contacto.telefono").alias("telefono"),
        "actualizado",
    )


def current_accounts(history: DataFrame) -> DataFrame:
    """Latest saved version per account and how many versions were seen.

    One aggregation with ``max_by``; rows with equal id and save time are
    copies, so ties do not matter.
    """
    payload = [c for c in CRM_FLAT_COLUMNS if c not in ("crm_id", "actualizado")]
    grouped = history.groupBy("crm_id").agg(
        F.max_by(F.struct(*payload), "actualizado").alias("_v"),
        F.max("actualizado").alias("actualizado"),
        F.count_distinct("actualizado").alias("versions"),
    )
    return grouped.select(
        "crm_id", *[F.col(f"_v.{c}").alias(c) for c in payload], "actualizado", "versions"
    ).select(*CRM_FLAT_COLUMNS, "versions")


# --- customer matching ------------------------------------------------------

MAX_NAME_DISTANCE = 3


def _keyed(df: DataFrame, id_col: str) -> DataFrame:
    key = name_key("nombre")
    return df.select(F.col(id_col).alias("id"), key.alias("key")).withColumns(
        {"block": name_block("key"), "len": F.length("key")}
    )


def _segments(tau: int) -> F.Column:
    """Start and length of the tau+1 segments a key of length ``len`` splits into."""
    k = tau + 1
    base = F.floor(F.col("len") / k)
    extra = F.col("len") % k
    # Segment i (0-based) is one longer than base for the last ``extra`` ones.
    def start(i):
        return F.lit(i) * base + F.greatest(F.lit(0), F.lit(i) - (F.lit(k) - extra))

    def length(i):
        return base + F.when(F.lit(i) >= F.lit(k) - extra, 1).otherwise(0)

    return F.array(*[F.struct(F.lit(i).alias("i"), start(i).alias("start"), length(i).alias("size")) for i in range(k)])


def name_candidates(crm: DataFrame, erp: DataFrame, tau: int = MAX_NAME_DISTANCE) -> DataFrame:
    """Pairs of ids, with their keys, in the same block that may be within ``tau`` edits.

    Partition-based filtering (Pass-Join): an ERP key of length l >= tau+1
    is cut into tau+1 segments, one of which appears unchanged in any key
    within tau edits; for segment i only start positions within i of its
    own and within tau - i of its own plus the length difference need to be
    probed.  Candidates come from an equi-join on (block, length, segment
    number, segment text), so a big block yields only pairs sharing a
    segment, never all of its pairs.  Keys shorter than tau+1 are few and
    are paired by block and length.
    """
    long_erp = erp.filter(F.col("len") > tau).select(
        F.col("id").alias("erp_id"), F.col("key").alias("erp_key"), "block", F.col("len").alias("erp_len"),
        F.explode(_segments(tau)).alias("seg"),
    ).select(
        "erp_id", "erp_key", "block", "erp_len", F.col("seg.i").alias("i"),
        F.expr("substring(erp_key, seg.start + 1, seg.size)").alias("piece"),
    )
    probes = crm.select(
        F.col("id").alias("crm_id"), "key", "block", "len",
        F.explode(F.sequence(F.greatest(F.col("len") - tau, F.lit(tau + 1)), F.col("len") + tau)).alias("erp_len"),
    ).filter(F.col("erp_len") >= tau + 1)
    probes = probes.withColumn("delta", F.col("len") - F.col("erp_len")).withColumn("len", F.col("erp_len")).select(
        "crm_id", "key", "block", "erp_len", "delta", F.explode(_segments(tau)).alias("seg")
    )
    # Multi-match-aware selection: segment i only needs start shifts in
    # [-i, i] and within tau - i of the length difference.
    i = F.col("seg.i")
    lo = F.greatest(-i, F.col("delta") - (F.lit(tau) - i))
    hi = F.least(i, F.col("delta") + (F.lit(tau) - i))
    probes = probes.select(
        "crm_id", "key", "block", "erp_len", i.alias("i"),
        F.col("seg.start").alias("start"), F.col("seg.size").alias("size"),
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).alias("shift"),
    ).filter((F.col("start") + F.col("shift") >= 0) & (F.col("start") + F.col("shift") + F.col("size") <= F.length("key")))
    probes = probes.select(
        "crm_id", F.col("key").alias("crm_key"), "block", "erp_len", "i",
        F.expr("substring(key, start + shift + 1, size)").alias("piece"),
    )
    long_pairs = probes.join(long_erp, ["block", "erp_len", "i", "piece"]).select(
        "crm_id", "erp_id", "crm_key", "erp_key"
    )
    short_erp = erp.filter(F.col("len") <= tau).select(
        F.col("id").alias("erp_id"), F.col("key").alias("erp_key"), "block", F.col("len").alias("erp_len")
    )
    short_pairs = crm.filter(F.col("len") <= 2 * tau).select(
        F.col("id").alias("crm_id"), F.col("key").alias("crm_key"), "block", F.col("len").alias("crm_len")
    ).join(
        short_erp, "block"
    ).filter(F.abs(F.col("crm_len") - F.col("erp_len")) <= tau).select("crm_id", "erp_id", "crm_key", "erp_key")
    return long_pairs.unionByName(short_pairs).distinct()


def match_customers(crm: DataFrame, erp: DataFrame, tau: int = MAX_NAME_DISTANCE) -> DataFrame:
    """Link each CRM account to one ERP customer: exact key, else nearest in block.

    ``crm`` has ``crm_id, nombre``; ``erp`` has ``cliente, nombre``.  The
    smallest edit distance within ``tau`` wins if exactly one customer has
    it ('exact' at 0, 'fuzzy' above); otherwise the account stays 'none'.
    One aggregation finds the nearest customer and counts those as near.
    """
    crm_k = _keyed(crm, "crm_id")
    erp_k = _keyed(erp, "cliente")
    distance = F.levenshtein("crm_key", "erp_key", tau)
    near = name_candidates(crm_k, erp_k, tau).select("crm_id", "erp_id", distance.alias("d")).filter(F.col("d") >= 0)
    best = near.groupBy("crm_id").agg(
        F.min("d").alias("_d"),
        F.min_by("erp_id", "d").alias("_erp"),
        F.array(*[F.count_if(F.col("d") == d) for d in range(tau + 1)]).alias("_counts"),
    ).withColumn("_n", F.col("_counts")[F.col("_d")])
    out = crm_k.select(F.col("id").alias("crm_id")).join(best, "crm_id", "left")
    unique = F.col("_n") == 1
    return out.select(
        "crm_id",
        F.when(unique, F.col("_erp")).alias("cliente"),
        F.when(unique & (F.col("_d") == 0), "exact").when(unique, "fuzzy").otherwise("none").alias("match"),
        F.when(unique, F.col("_d")).cast("int").alias("distance"),
    )


def matched_accounts(current: DataFrame, matches: DataFrame) -> DataFrame:
    """Current accounts with a matched ERP customer: ``cliente, crm_id, cartera``."""
    return current.join(matches.filter(F.col("cliente").isNotNull()), "crm_id").select("cliente", "crm_id", "cartera")


def crm_receivables_vs_sales(current: DataFrame, matches: DataFrame, loaded_sales: DataFrame) -> DataFrame:
    """Receivables of matched accounts against each customer's loaded sales.

    Sales are aggregated per customer before the join, so the join sees one
    row per customer on each side.
    """
    per_customer = matched_accounts(current, matches).groupBy("cliente").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("cartera").alias("receivables")
    )
    sales = loaded_sales.groupBy("cliente").agg(F.sum("valor").cast("decimal(18,2)").alias("_amount"))
    out = per_customer.join(sales, "cliente", "left").withColumn(
        "sales_amount", F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(18,2)"))
    )
    return out.select(
        "cliente", "accounts", "receivables", "sales_amount",
        F.when(F.col("sales_amount") != 0, F.col("receivables") / F.col("sales_amount").cast("double")).alias("ratio"),
    )


def dim_customer(customers: DataFrame, current: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per ERP customer with its matched CRM accounts and receivables."""
    linked = matched_accounts(current, matches).groupBy("cliente").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cartera").alias("receivables")
    )
    out = customers.join(linked, "cliente", "left")
    return out.select(
        "cliente", "nombre", "departamento", "ciudad", "region", "canal",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("crm_accounts"),
        "receivables",
    )


# --- duplicate groups -------------------------------------------------------


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Each round takes the minimum label over a vertex and its neighbours
    (undirected ``edges(src, dst)``), then jumps: a vertex also takes the
    label of its label.  Labels are always vertex ids of the same
    component, so the result is exact, and jumping halves long chains each
    round.  Every round is checkpointed to the reliable checkpoint folder so
    lineage stays short; the loop ends when no label changes.  Returns
    ``id, label``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        sent = both.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        spread = labels.unionByName(sent).groupBy("id").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        new = spread.join(hop, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def customer_duplicate_groups(erp: DataFrame, current: DataFrame, matches: DataFrame) -> DataFrame:
    """Group ERP customers and CRM accounts linked by name key, tax id or match.

    Records sharing a name key or tax id are linked through one hub vertex
    per key value instead of pairwise, so a common value adds one edge per
    record.  Hub ids sort after every record id ('name:' and 'nit:' come
    after 'crm:' and 'erp:'), so a component's label is always a record.
    """
    nodes = erp.select(
        F.concat(F.lit("erp:"), F.col("cliente")).alias("id"), name_key("nombre").alias("key"), tax_id_digits("nit").alias("tax")
    ).unionByName(
        current.select(
            F.concat(F.lit("crm:"), F.col("crm_id")).alias("id"), name_key("nombre").alias("key"), tax_id_digits("nit").alias("tax")
        )
    )
    name_edges = nodes.filter(F.col("key").isNotNull()).select(F.col("id").alias("src"), F.concat(F.lit("name:"), "key").alias("dst"))
    tax_edges = nodes.filter(F.col("tax").isNotNull()).select(F.col("id").alias("src"), F.concat(F.lit("nit:"), "tax").alias("dst"))
    match_edges = matches.filter(F.col("cliente").isNotNull()).select(
        F.concat(F.lit("crm:"), F.col("crm_id")).alias("src"), F.concat(F.lit("erp:"), F.col("cliente")).alias("dst")
    )
    edges = name_edges.unionByName(tax_edges).unionByName(match_edges)
    vertices = nodes.select("id").unionByName(edges.select(F.col("dst").alias("id")))
    labels = connected_components(edges, vertices)
    records = labels.filter(F.col("id").startswith("erp:") | F.col("id").startswith("crm:"))
    sizes = records.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = records.join(sizes, "label")
    return out.select(
        F.regexp_extract("id", "^([a-z]+):", 1).alias("system"),
        F.regexp_extract("id", "^[a-z]+:(.*)$", 1).alias("id"),
        F.col("label").alias("group_id"),
        "group_size",
    )


def unified_customers(groups: DataFrame, customers: DataFrame, current: DataFrame, loaded_sales: DataFrame) -> DataFrame:
    """One master record per business, from its ERP customers and CRM accounts.

    ``groups`` is what ``customer_duplicate_groups`` gives.  Contact data are
    those of the account saved last that has any.  Sales are summed per
    customer code first; a code goes to the group of the first customer that
    has it, and codes unknown to the ERP share one record without a group.
    """
    age = F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00' - actualizado")
    newest = lambda value: F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(age, "crm_id")))
    members = groups.select("system", "id", "group_id")
    erp = members.filter("system = 'erp'").join(customers.select(F.col("cliente").alias("id"), "nombre"), "id")
    crm = members.filter("system = 'crm'").join(current.withColumn("id", F.col("crm_id")), "id")
    businesses = erp.groupBy("group_id").agg(
        F.array_sort(F.collect_list("id")).alias("customers"), F.min_by("nombre", "id").alias("_erp_name")
    )
    accounts = crm.groupBy("group_id").agg(
        F.array_sort(F.collect_list("id")).alias("accounts"), F.min_by("nombre", "id").alias("_crm_name"),
        newest("email").alias("email"), newest("telefono").alias("telefono"),
        F.sum(F.when(~F.isnan("cartera"), F.col("cartera"))).alias("receivables"),
    )
    codes = erp.groupBy(normalize_code("id").alias("_code")).agg(F.min_by("group_id", "id").alias("group_id"))
    sales = loaded_sales.groupBy(normalize_code("cliente").alias("_code")).agg(F.sum("valor").alias("_amount"), F.max("fecha").alias("_last"))
    bought = sales.join(codes, "_code", "left").groupBy("group_id").agg(F.sum("_amount").alias("_amount"), F.max("_last").alias("last_purchase"))
    none = F.array().cast("array<string>")
    return businesses.join(accounts, "group_id", "full").join(bought, "group_id", "full").select(
        "group_id", F.coalesce("_erp_name", "_crm_name").alias("nombre"),
        F.coalesce("customers", none).alias("customers"), F.coalesce("accounts", none).alias("accounts"),
        "email", "telefono", "receivables",
        F.coalesce("_amount", F.lit(0)).cast("decimal(28,2)").alias("amount"), "last_purchase",
    )


def receivables_by_executive(current: DataFrame, matches: DataFrame, loaded_sales: DataFrame) -> DataFrame:
    """Per account executive: accounts, receivables and the matched customers' sales.

    ``sales_amount`` sums the loaded sales of the distinct ERP customers the
    executive's accounts are matched to; sales are aggregated per customer
    before joining.
    """
    accounts = current.join(matches, "crm_id", "left")
    per_exec = accounts.groupBy("ejecutivo").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("cartera").alias("receivables"),
        F.count_distinct("cliente").alias("customers"),
    )
    sales = loaded_sales.groupBy("cliente").agg(F.sum("valor").alias("_amount"))
    linked = accounts.filter(F.col("cliente").isNotNull()).select("ejecutivo", "cliente").distinct().join(sales, "cliente", "left")
    amounts = linked.groupBy("ejecutivo").agg(F.sum("_amount").cast("decimal(18,2)").alias("_sales"))
    out = per_exec.join(amounts, "ejecutivo", "left")
    return out.select(
        "ejecutivo", "accounts", "receivables", "customers",
        F.coalesce(F.col("_sales"), F.lit(0).cast("decimal(18,2)")).alias("sales_amount"),
    )


# --- crosswalk suggestions --------------------------------------------------


#: Codes, and products, that one task compares at a time.
SERIES_BLOCK = 16384


def suggest_products(exits: DataFrame, sales: DataFrame, days: Column, top: int = 3, block: int = SERIES_BLOCK) -> DataFrame:
    """The products whose daily sales run most like a code's daily exits.

    ``exits`` (cod_inventario, fecha, units) and ``sales`` (producto, fecha,
    units) have one row per day with any; ``days`` is the number of all days.
    The score is the correlation over all days.

    Every code is compared with every product, about ``block`` of each in one
    task.  A series travels to every block of the other side, so it is packed
    tightly first.  Only the best products of a code leave a task, so what is
    stored grows with the codes and products and not with their pairs.
    """
    codes = stored(_series(exits, "cod_inventario").withColumn("days", days.cast("double")), "exits")
    products = stored(_series(sales, "producto"), "sales")
    code_blocks, product_blocks = (max(1, -(-side.count() // block)) for side in (codes, products))
    own = lambda blocks: F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = codes.withColumn("a", own(code_blocks)).withColumn("b", each(product_blocks)).groupBy("a", "b")
    right = products.withColumn("b", own(product_blocks)).withColumn("a", each(code_blocks)).groupBy("a", "b")
    scored = left.cogroup(right).applyInArrow(
        lambda x, y: best_products(x, y, top), "cod_inventario string, producto string, score double, exit_days long"
    ).withColumn("score", F.round("score", 6))
    best = Window.partitionBy("cod_inventario").orderBy(F.desc("score"), "producto")
    ranked = scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("cod_inventario", "rank", "producto", "score", "exit_days")


def _series(daily: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, as ``name``, with its days and their units packed into ``series``."""
    entry = F.struct(F.unix_date("fecha").alias("day"), F.col("units").cast("double").alias("units"))
    listed = daily.dropna().groupBy(F.col(key).alias("name")).agg(F.array_sort(F.collect_list(entry)).alias("daily"))
    return listed.select("name", "daily.day", "daily.units").mapInArrow(_pack, "name string, series binary")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps between the days and then all units of each row, compressed."""
    for batch in batches:
        days, units = (batch[c].flatten().to_numpy() for c in ("day", "units"))
        ends = np.cumsum(batch["day"].value_lengths().to_numpy())[:-1]
        packed = [
            zlib.compress(np.diff(d, prepend=0).astype("<i4").tobytes() + u.astype("<f8").tobytes(), 1)
            for d, u in zip(np.split(days, ends), np.split(units, ends))
        ] if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([batch["name"], pa.array(packed, pa.binary())], ["name", "series"])


def best_products(codes: pa.Table, products: pa.Table, top: int) -> pa.Table:
    """For each code the ``top`` products by correlation, rounded to 6 decimals; ties go to the least product."""
    codes, products = codes.combine_chunks(), products.sort_by("name").combine_chunks()
    found = {"cod_inventario": [], "producto": [], "score": [], "exit_days": []}
    if codes.num_rows and products.num_rows:
        n = codes["days"][0].as_py()
        (x_row, x_day, x), (y_row, y_day, y) = map(_entries, (codes, products))
        spread = lambda row, unit, size: (total := np.bincount(row, unit, size), n * np.bincount(row, unit * unit, size) - total * total)
        (sx, vx), (sy, vy) = spread(x_row, x, codes.num_rows), spread(y_row, y, products.num_rows)
        shared = np.intersect1d(x_day, y_day)
        sold = _by_day(y_row, y_day, y, products.num_rows, shared)[vy > 0]
        left = _by_day(x_row, x_day, x, codes.num_rows, shared)
        names, sy, vy = products["name"].filter(pa.array(vy > 0)), sy[vy > 0], vy[vy > 0]
        exit_days = np.bincount(x_row, x > 0, codes.num_rows).astype(np.int64)
        varied = np.flatnonzero(vx > 0)
        for at in np.array_split(varied, -(-len(varied) // 512) or 1) if len(names) else ():
            score = left[at] @ sold.T
            score *= n
            score -= np.outer(sx[at], sy)
            score /= np.sqrt(vx[at])[:, None]
            score /= np.sqrt(vy)
            rounded = np.floor(score * 1e6 + 0.5)
            rows = np.arange(len(at))
            for _ in range(min(top, len(names)) if len(at) else 0):
                best = rounded.argmax(1)
                good = rounded[rows, best] > 0
                found["cod_inventario"].append(codes["name"].take(pa.array(at[good])).to_pylist())
                found["producto"].append(names.take(pa.array(best[good])).to_pylist())
                found["score"].append(score[rows, best][good])
                found["exit_days"].append(exit_days[at[good]])
                rounded[rows, best] = -np.inf
    types = (pa.string(), pa.string(), pa.float64(), pa.int64())
    return pa.table({name: pa.array(chain.from_iterable(parts), kind) for (name, parts), kind in zip(found.items(), types)})


def _entries(series: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, day and units of every entry in the packed ``series``."""
    raw = [zlib.decompress(packed) for packed in series["series"].to_pylist()]
    sizes = [len(r) // 12 for r in raw]
    day = np.concatenate([np.cumsum(np.frombuffer(r, "<i4", n)) for r, n in zip(raw, sizes)])
    units = np.concatenate([np.frombuffer(r, "<f8", n, 4 * n) for r, n in zip(raw, sizes)])
    return np.repeat(np.arange(len(raw)), sizes), day, units


def _by_day(row: np.ndarray, day: np.ndarray, units: np.ndarray, size: int, days: np.ndarray) -> np.ndarray:
    """A matrix of ``size`` rows with one column for each of the sorted ``days``."""
    table = np.zeros((size, len(days)))
    known = np.isin(day, days)
    table[row[known], np.searchsorted(days, day[known])] = units[known]
    return table
