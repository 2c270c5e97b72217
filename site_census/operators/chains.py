"""Follow pointers to their ends by doubling.

Every node has at most one successor.  In each round a node takes over where its
successor points, so a chain of n steps is followed to its end in about log2(n)
rounds, whatever the number of chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from site_census.session import save_table


def chain_ends(pointers: DataFrame) -> DataFrame:
    """``node, end, steps`` from rows of ``node, next``, with one row a node.

    ``end`` is the first node on the way that has no successor, and ``steps`` how
    many pointers lead there.  Both are null for nodes that lead into a loop.
    """
    rows = pointers.select("node", F.col("next").alias("at"), F.lit(1).cast("long").alias("steps"))
    nodes = pointers.select(F.col("node").alias("at"), F.lit(True).alias("goes_on")).distinct()
    rows = save_table(rows.join(nodes, "at", "left").select("node", "at", "steps", F.isnotnull("goes_on").alias("open")), "chain_ends", "")
    left, before = rows.where("open").count(), None
    while left and left != before:  # as long as a chain has an end, the nodes nearest to it get there
        ahead = rows.select(F.col("node").alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"), F.col("open").alias("goes_on"))
        moved = rows.where("open").join(ahead, "at").select(
            "node", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("goes_on").alias("open")
        )
        rows = save_table(rows.where("NOT open").unionByName(moved), "chain_ends", "")
        left, before = rows.where("open").count(), left
    return rows.select("node", F.when(~F.col("open"), F.col("at")).alias("end"), F.when(~F.col("open"), F.col("steps")).alias("steps"))
