"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distrilake.llm.common import meeting_cells, stored

#: Nodes of a key that meet all others at once.  A group with a third of the
#: nodes has one among them in all but 2 of 1,000 cases.
GREETERS = 16


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node named by ``links``.

    ``links`` has two columns of node ids; their order and repeats do not
    matter, self-links and links with a null end are ignored.  Returns
    ``node`` and ``component``, the smallest node id reachable.

    Each round is a union step: every node hooks onto the member of its
    neighbourhood with the least hash, links are rewritten to the hooks and
    those inside one tree vanish.  Fresh hashes per round make the number of
    rounds logarithmic whatever the shape of the component.  The find step
    then follows the hooks of all rounds.  Only counts reach the driver.
    """
    a, b = links.columns[:2]
    links = stored(_normal(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links")
    hooks: list[DataFrame] = []
    while not links.isEmpty():
        hook = stored(_hooks(links, len(hooks)), "hooks")
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = hook.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        rewritten = links.join(left, "a").select("pa", "b").join(right, "b")
        links = stored(_normal(rewritten.select(F.col("pa").alias("a"), F.col("pb").alias("b"))), "links")
    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = hooks[0].select("node", F.col("parent").alias("root"))
    for hook in hooks[1:]:
        step = hook.select(F.col("node").alias("root"), "parent")
        found = found.join(step, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
    found = stored(found, "roots")
    least = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(least, "root").select("node", "component")


def components_through_keys(keyed: DataFrame, per_cell: int, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of alike nodes, where alike nodes share a key.

    ``keyed`` has ``key``, ``node`` and whatever ``link`` needs.  ``link`` takes
    such rows with a ``cell`` and returns links that connect all alike nodes of
    each cell.  Returns ``node`` and ``component`` of all linked nodes.

    The nodes of a key are dealt to cells of about ``per_cell``, and about
    ``GREETERS`` of them to all of its cells.  This connects a group of near copies of any size
    with rows in proportion to it.  Then only nodes outside the largest
    component under their key still have to meet the key's others.
    """
    keys = stored(keyed.groupBy("key").agg(F.count("*").alias("_all")).filter("_all > 1"), "keys")
    slots = _slots("_all", per_cell)
    greets = F.pmod(F.xxhash64("node", F.lit("greeter")), F.col("_all")) < GREETERS
    dealt = F.when(greets, _each(slots)).otherwise(F.array(_slot(slots)))
    near = keyed.join(keys, "key").withColumn("_slot", F.explode(dealt)).withColumn("cell", F.struct("key", "_slot"))
    found = connected_components(link(near))
    hot = keys.filter(F.col("_all") > per_cell).select("key")
    if hot.isEmpty():
        return found
    members = keyed.join(hot, "key").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stored(members, "members")
    largest = members.groupBy("key", "component").agg(F.count("*").alias("_n")).groupBy("key").agg(
        F.max(F.struct("_n", "component")).alias("_largest"), F.sum("_n").alias("_all")
    )
    largest = largest.select("key", F.col("_largest.component").alias("_main"), F.col("_largest._n").alias("_inside"), (F.col("_all") - F.col("_largest._n")).alias("_outside"))
    split = members.join(largest.filter("_outside > 0"), "key").withColumn("_out", F.col("component") != F.col("_main"))
    inside, outside = _slots("_inside", per_cell), _slots("_outside", per_cell)
    across = split.withColumn("_low", F.explode(F.when(F.col("_out"), _each(inside)).otherwise(F.array(_slot(inside))))).withColumn(
        "_high", F.explode(F.when(F.col("_out"), F.array(_slot(outside))).otherwise(_each(outside)))
    )
    columns = keyed.columns
    across = across.select(*columns, F.struct("key", F.col("_low").alias("low"), (-1 - F.col("_high")).alias("high")).alias("cell"))
    among = meeting_cells(split.filter("_out").select(*columns), "key", "node", per_cell).select(*columns, "cell")
    rest = link(across.unionByName(among)).toDF("node", "component")
    return connected_components(found.unionByName(rest))


def _slots(count: str, per_cell: int) -> Column:
    return F.ceil(F.col(count) / per_cell).cast("int")


def _slot(slots: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit("slot")), slots).cast("int")


def _each(slots: Column) -> Column:
    return F.sequence(F.lit(0), slots - 1)


def _normal(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller end first, without self-links."""
    return (
        links.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _hooks(links: DataFrame, salt: int) -> DataFrame:
    """Each node's parent: whichever of its neighbours and itself hashes lowest."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rank = lambda c: F.struct(F.xxhash64(F.lit(salt), c).alias("rank"), F.col(c).alias("id"))
    return (
        both.groupBy(F.col("a").alias("node"))
        .agg(F.min(rank("b")).alias("near"))
        .select("node", F.least(F.col("near"), rank("node"))["id"].alias("parent"))
    )


class LocalForest:
    """Union-find over positions 0..n-1 inside one task, updated in bulk."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def union(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link each ``a[i]`` with ``b[i]``."""
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A spanning forest: every position that is no root, and its root."""
        node = np.flatnonzero(self.root != np.arange(len(self.root)))
        return node, self.root[node]
