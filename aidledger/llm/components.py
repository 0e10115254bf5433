"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.corpus import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in a link.

    In each round every node moves to the neighbour, or itself, that comes first
    in a random order, and links within a node fall away.  The expected number
    of nodes shrinks by a constant factor a round, so even long chains take few
    rounds.  Links and moves are written to the shared folder, never collected.
    """
    # The hash of a 64-bit integer is one to one, so it can stand for the node.
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")
    )
    pairs = written(pairs.distinct(), "links")
    ends = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("end")
    edges = pairs.select(F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y")).select(ends).select("end.*")
    moves = []
    while True:
        move = edges.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("to"))
        moves.append(move := written(move, "moves"))
        edges = (
            edges.join(move, "x")
            .select(F.col("to").alias("from"), F.col("y").alias("x"))
            .join(move, "x")
            .select(F.col("from").alias("x"), F.col("to").alias("y"))
            .where("x != y")
            .distinct()
        )
        edges = written(edges, "links")
        if edges.isEmpty():
            break
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.xxhash64("node"))
    for move in moves:
        step = move.select(F.col("x").alias("at"), "to")
        nodes = nodes.join(step, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
    nodes = written(nodes, "nodes")
    least = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(least, "at").select("node", "component")
