"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every language has a binary tree over its documents in the order of their
ids, and the roots of these trees have one above them.  No document is ever
sorted into place: bitmaps of the ids tell how many lower ones there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distrilake.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A block of 2**STEP neighbouring slots is reduced in one array.
STEP = 10


def shift_right(value: Column, by: Column) -> Column:
    return F.call_function("shiftright", value, by)


def document_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Hex SHA-256 of a row: each field as byte count, colon and value, or ``-`` if null."""
    values = [F.col(field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def tree_of(group: str) -> Column:
    """A key that is never null and sorts like ``group``, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def slot_id(id_col: str) -> Column:
    """The id by which a document gets its place; those without one share the lowest."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))


# --- places from bitmaps ----------------------------------------------------


def count_before(entries: DataFrame, low: int, high: int) -> DataFrame:
    """``entries`` (tree, at, count) with ``before``, the sum of ``count`` at lower places.

    A popcount directory: places are summed in groups of 2**STEP, and the
    groups in the same way, so no window holds more than one group.
    """
    last = high - low < 1 << STEP
    entries = entries.withColumn("above", F.lit(0).cast("long") if last else F.shiftright("at", STEP))
    lower = Window.partitionBy("tree", "above").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("before", F.coalesce(F.sum("count").over(lower), F.lit(0)))
    if last:
        return entries.drop("above")
    groups = entries.groupBy("tree", F.col("above").alias("at")).agg(F.sum("count").alias("count"))
    groups = count_before(groups, low >> STEP, high >> STEP)
    groups = groups.select("tree", F.col("at").alias("above"), F.col("before").alias("more"))
    return entries.join(groups, ["tree", "above"]).withColumn("before", F.col("before") + F.col("more")).drop("above", "more")


def with_slots(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, node) with ``slot``, the number of lower ids in their tree.

    Each tree's ids are a bitmap of which only the words with a bit are kept.
    A slot is the number of bits in lower words plus those below the id's own.
    """
    low, high = leaves.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return leaves.withColumn("slot", F.lit(0).cast("long"))
    offset = F.col("id").bitwiseAND(63).cast("int")
    shift_left = lambda value: F.call_function("shiftleft", F.lit(value).cast("long"), offset)
    words = leaves.groupBy("tree", F.shiftright("id", 6).alias("at")).agg(F.bit_or(shift_left(1)).alias("bits"))
    words = count_before(words.withColumn("count", F.bit_count("bits").cast("long")), low >> 6, high >> 6)
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shift_left(-1))))
    placed = leaves.withColumn("at", F.shiftright("id", 6)).join(words, ["tree", "at"])
    return placed.withColumn("slot", F.col("before") + below).select(*leaves.columns, "slot")


# --- trees from slot arrays -------------------------------------------------


def halved(nodes: Column) -> Column:
    """The next level: digests of every two neighbouring nodes, the last one alone if need be."""
    pair = lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256)
    return F.transform(F.sequence(F.lit(0), ((F.size(nodes) - 1) / 2).cast("int")), pair)


def tree_proofs(nodes: DataFrame, most: int) -> DataFrame:
    """Siblings of every node up to the top of its tree, and that top.

    ``nodes`` has ``tree``, ``slot`` (from 0, without gaps), ``size`` (nodes of
    the tree, ``most`` at most), ``id`` and ``node``.  Returns ``tree``, ``id``,
    ``node``, ``siblings`` (digest, empty if there is none, and whether it
    stands left) and ``top``.
    """
    block = F.array_sort(F.collect_list(F.struct("slot", "id", "node")))
    blocks = nodes.groupBy("tree", F.shiftright("slot", STEP).alias("block")).agg(block.alias("members"), F.max("size").alias("size"))
    height = F.when(F.col("size") > 1, F.least(F.lit(STEP), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    blocks = blocks.withColumn("height", height).withColumn(
        "levels",
        F.reduce(
            F.array_repeat(F.lit(0), F.col("height")), F.array(F.col("members.node")),
            lambda levels, _: F.concat(levels, F.array(halved(F.element_at(levels, -1)))),
        ),
    )
    top = F.element_at("levels", -1)[0]
    above = F.array().cast("array<struct<digest:string,left:boolean>>")
    if most > 1 << STEP:
        blocks = stored(blocks, "tree-blocks")
        heads = blocks.select(
            "tree", F.col("block").alias("slot"), F.col("block").alias("id"), top.alias("node"),
            F.shiftright(F.col("size") + ((1 << STEP) - 1), STEP).alias("size"),
        )
        heads = tree_proofs(heads, -(-most >> STEP))
        blocks = blocks.join(heads.select("tree", F.col("id").alias("block"), F.col("siblings").alias("above"), "top"), ["tree", "block"])
        top, above = F.col("top"), F.col("above")

    def sibling(slot: Column, level: Column) -> Column:
        place = shift_right(slot.bitwiseAND((1 << STEP) - 1).cast("int"), level)
        other = F.get(F.get("levels", level), place.bitwiseXOR(1))
        return F.struct(F.coalesce(other, F.lit("")).alias("digest"), (place.bitwiseAND(1) == 1).alias("left"))

    def proof(member: Column) -> Column:
        own = F.transform(F.array_repeat(F.lit(0), F.col("height")), lambda _, level: sibling(member["slot"], level))
        return F.struct(member["id"].alias("id"), member["node"].alias("node"), F.concat(own, above).alias("siblings"))

    return blocks.select("tree", top.alias("top"), F.inline(F.transform("members", proof)))


def fold(node: Column, siblings: Column) -> Column:
    """The top that ``node`` leads to by way of its ``siblings``."""
    join = lambda below, s: F.sha2(F.when(s["left"], F.concat(s["digest"], below)).otherwise(F.concat(below, s["digest"])), 256)
    return F.reduce(siblings, node, join)


# --- manifest ---------------------------------------------------------------


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """One row per id and language: ``tree``, ``id``, ``leaf``, ``siblings``, ``subroot`` and ``root``.

    ``root`` stands for all documents.  A leaf is the digest of ``fields``;
    other columns are ignored and nulls are values of their own.  Equal rows
    share one leaf.  Of different rows with one id and language, or without an
    id in one language, the least digest is the leaf, so that only such rows
    verify.  An empty table gives an empty manifest.

    Languages are few: their roots are numbered in one task.
    """
    leaves = docs.select(tree_of(group_col).alias("tree"), slot_id(id_col).alias("id"), document_digest(fields).alias("node"))
    leaves = stored(leaves.groupBy("tree", "id").agg(F.min("node").alias("node")), "leaves")
    sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    most = sizes.agg(F.max("size")).first()[0] or 0
    proofs = stored(tree_proofs(with_slots(leaves).join(sizes, "tree"), most), "proofs")

    subroots = proofs.groupBy("tree").agg(F.min("top").alias("node"))
    groups = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("slot"),
        F.col("tree").alias("id"), "node", F.count("*").over(Window.partitionBy()).alias("size"),
    )
    roots = stored(tree_proofs(groups, sizes.count()), "roots")
    roots = roots.select(F.col("id").alias("tree"), F.col("siblings").alias("above"), F.col("top").alias("root"))
    return proofs.join(roots, "tree").select(
        "tree", "id", F.col("node").alias("leaf"), F.concat("siblings", "above").alias("siblings"), F.col("top").alias("subroot"), "root"
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "lang"
) -> DataFrame:
    """Check every row of ``docs`` against the manifest, each on its own.

    Returns the id with the manifest's ``leaf``, ``siblings``, ``subroot`` and
    ``root``, ``folded_root`` (what the row as it is now leads to) and
    ``verified`` (they are equal).  Rows that the manifest does not know have
    nulls and are not verified.
    """
    seen = docs.select(id_col, tree_of(group_col).alias("tree"), slot_id(id_col).alias("id"), document_digest(fields).alias("seen"))
    folded = F.when(F.col("root").isNotNull(), fold(F.col("seen"), F.col("siblings")))
    return seen.join(manifest, ["tree", "id"], "left").withColumn("folded_root", folded).select(
        id_col, "leaf", "siblings", "subroot", "root", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    )
