"""Totals over every subtree of very deep or very wide trees, by parallel tree contraction.

Each round removes nodes in two ways. Rake: a leaf adds its total to its parent. Compress: in a chain of
nodes with one child each, about every other node is skipped, and its child hangs from the node above. A
tree of any shape is gone after a number of rounds that grows with the logarithm of its depth, times the
logarithm of its width at worst. The rounds are then run backwards: a skipped node's total is that of the
child that passed it, plus what the node held itself. Every round writes what is left of the tree, so
both directions read and write about as much as a few copies of the tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved


def subtree_totals(tree: DataFrame, measures: list[str]) -> DataFrame:
    """``node`` and, for each measure, its sum over the node and everything below it.

    ``tree`` has ``node`` and ``parent`` (unique numbers; a root's parent is null), ``level`` (0 for roots,
    one more for each step down), ``children`` (how many nodes have this parent) and the measures (whole
    numbers). Several roots are several trees; an empty table gives an empty table.
    """
    left = saved(tree.select("node", "parent", "level", (F.col("level") - 1).alias("parent_level"), "children", *measures,
                             *(F.lit(0).cast("long").alias(f"up_{m}") for m in measures),
                             F.lit(None).cast(tree.schema["node"].dataType).alias("passed"),
                             *(F.lit(0).cast("long").alias(f"passed_{m}") for m in measures)), "tree")
    bits = max(1, int(left.agg(F.max("level")).first()[0] or 0).bit_length())
    rounds = [left]
    while not rounds[-1].where("children > 0").isEmpty():
        rounds.append(saved(_contract(rounds[-1], measures, (len(rounds) - 1) % bits), "tree"))

    raked = [r.where("children = 0").select("node", *measures) for r in rounds]
    known = raked.pop()
    for left in reversed(rounds[1:]):
        # ``known`` holds every node of this round: what passed a skipped node has its total there.
        passed = left.where("passed IS NOT NULL").select("node", "passed", *(f"passed_{m}" for m in measures))
        skipped = passed.join(known, "node").select(
            F.col("passed").alias("node"), *((F.col(m) + F.col(f"passed_{m}")).alias(m) for m in measures))
        known = saved(reduce(DataFrame.unionByName, [known, skipped, raked.pop()]), "totals")
    return known


def _contract(left: DataFrame, measures: list[str], bit: int) -> DataFrame:
    """One round: leaves into their parents, then every other node of a chain out of the way.

    A node of a chain is skipped if its level has this bit and its parent's level has not, so two
    neighbours are never skipped together. ``up_*`` is what skipped nodes above a node held.
    """
    leaf = F.col("children") == 0
    below = left.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~leaf).alias("live"), F.max(F.when(~leaf, F.col("node"))).alias("only"),
        *(F.sum(F.when(leaf, F.col(m) + F.col(f"up_{m}")).otherwise(0)).alias(f"raked_{m}") for m in measures))
    inner = left.where(~leaf).drop("passed", *(f"passed_{m}" for m in measures)).join(below, "node")
    inner = inner.withColumns({m: F.col(m) + F.col(f"raked_{m}") for m in measures})

    def has_bit(level: Column) -> Column:
        return F.shiftright(level, bit).bitwiseAND(1) == 1
    skip = (F.col("live") == 1) & F.col("parent").isNotNull() & has_bit(F.col("level")) & ~has_bit(F.col("parent_level"))
    jumps = inner.where(skip).select(
        F.col("only").alias("node"), F.col("node").alias("passed"), F.col("parent").alias("_parent"),
        F.col("parent_level").alias("_level"), *(F.col(m).alias(f"_{m}") for m in measures),
        *(F.col(f"up_{m}").alias(f"_up_{m}") for m in measures))
    moved = F.col("passed").isNotNull()
    return inner.where(~skip).join(jumps, "node", "left").select(
        "node", F.when(moved, F.col("_parent")).otherwise(F.col("parent")).alias("parent"), "level",
        F.when(moved, F.col("_level")).otherwise(F.col("parent_level")).alias("parent_level"),
        F.col("live").alias("children"), *measures,
        *((F.col(f"up_{m}") + F.when(moved, F.col(f"_{m}") + F.col(f"_up_{m}")).otherwise(0)).alias(f"up_{m}") for m in measures),
        "passed", *(F.when(moved, F.col(f"_{m}") + F.col(f"up_{m}")).otherwise(0).alias(f"passed_{m}") for m in measures))
