"""Connected components of records linked in pairs or through shared identifier values.

Links are rewired in rounds until every record points straight at the
smallest record of its component.  Each round has two halves.  First every
record hands the smallest record it knows to its larger neighbours, then to
its smaller ones.  The distance between records shrinks by a factor in every
round, so a chain of any length ends after about the logarithm of its length,
without a limit on rounds.  Both halves are a grouped minimum, which combines
before the shuffle, and an equi-join, whose large keys the engine can split.
Each round is checkpointed, so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.session import checkpoint_root


def link_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every record in ``links (a, b)`` but those that are their own label.

    ``label`` is the smallest record reachable.  Links of a record to itself
    and links with a null end say nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        seen = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")).first()
        if seen == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        before = seen
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        edges = down.select("col.*").where("u <> v").distinct().checkpoint()


def components(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``(node, group_id, group_size)`` for every node.

    ``links`` holds ``(node, ident)`` pairs; nodes sharing an ``ident`` value
    are linked, each to the smallest node that has it.
    """
    least = links.groupBy("ident").agg(F.min(node).alias("a"))
    labels = link_labels(links.join(least, "ident").select("a", F.col(node).alias("b")))
    full = (nodes.select(node).distinct().join(labels.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("label", node).alias("group_id")))
    sizes = full.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return full.join(sizes, "group_id").select(node, "group_id", "group_size")
