"""Connected components of a link table, by repeated contraction.

Each round every node joins one neighbour (or stays), links are rewritten to the
joined nodes, and links within a node disappear. Rounds alternate between joining the
smallest neighbour, which collapses stars at once, and the neighbour with the smallest
hash, which shortens long chains by a constant share. Links and labels stay
distributed; a node with many links is reduced by partial minima before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str = "components") -> DataFrame:
    """For links ``a``, ``b`` (long ids): every linked ``node`` with its ``component``,
    the smallest id reachable from it.

    Repeated links, links in both directions and links of a node to itself change
    nothing; links with a NULL end are left out. No links give an empty table."""

    def tidy(df: DataFrame) -> DataFrame:
        return (df.where("a <> b")
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    links = space.store(tidy(links), f"{name}-links-0")
    joined = []
    while not links.isEmpty():
        turn = len(joined)
        order = F.xxhash64(F.lit(turn), F.col("to")) if turn % 2 else F.col("to")
        ends = links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to")).unionByName(
            links.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("to")))
        choice = space.store(
            ends.groupBy("node").agg(F.min(F.struct(order.alias("order"), "to")).alias("best"))
            .select("node", F.col("best.to").alias("to")), f"{name}-joined-{turn}")
        joined.append(choice)
        of_a, of_b = choice.toDF("a", "to_a"), choice.toDF("b", "to_b")
        links = space.store(
            tidy(links.join(of_a, "a").join(of_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))),
            f"{name}-links-{turn + 1}")
        space.drop(f"{name}-links-{turn}")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = joined[-1]
    for turn in range(len(joined) - 2, -1, -1):
        later = root.toDF("to", "root")
        root = space.store(joined[turn].join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to")),
                           f"{name}-roots-{turn}")
    smallest = space.store(root.groupBy("to").agg(F.min("node").alias("component")), f"{name}-smallest")
    found = space.store(root.join(smallest, "to").select("node", "component"), name)
    space.drop(f"{name}-smallest", f"{name}-links-{len(joined)}",
               *[f"{name}-{kind}-{turn}" for turn in range(len(joined)) for kind in ("joined", "roots")])
    return found
