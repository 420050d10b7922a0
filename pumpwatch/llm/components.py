"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.session import keep

# Links in one file of a pass, on average. A file costs an executor more than a few thousand links do.
FILE_LINKS = 1 << 17


def rewired(links: DataFrame) -> DataFrame:
    """Links (u, v) led to the smallest node that their larger end ``u`` is linked with; repeated links go.

    Returns all columns, with ``least``, the smallest neighbour of ``u``.
    """
    ordered = Window.partitionBy("u").orderBy("v")
    return (links.withColumns({"least": F.first("v").over(ordered), "before": F.lag("v").over(ordered)})
            .where("before is null or before != v").drop("before"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node reachable from it: (node, component).

    ``links`` has the columns ``a`` and ``b``; nulls and self-links are ignored,
    and nodes that are their own component's smallest are left out. Links are
    rewired towards smaller nodes (first from each node's larger neighbours,
    then from its smaller ones) until every component is a star. A pass sorts the
    links twice by node, so that it takes few tasks, and is kept in the shared
    checkpoint folder, in as many files as the links need: ``links`` is counted
    first, so it is read twice. The links of one node are sorted together, on disk
    if they are many.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    count = edges.count()
    while True:
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = rewired(both).where("v > u").select(
            F.col("v").alias("u"), F.least("least", "u").alias("v"), (F.col("least") < F.col("u")).alias("moved"))
        edges = keep(rewired(larger).select(
            F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("least").alias("v"), (F.col("moved") | (F.col("v") != F.col("least"))).alias("moved"))
            .coalesce(1 + count // FILE_LINKS), "links")
        count, moved = edges.agg(F.count("*"), F.max("moved")).first()
        # If no link moved, each node hangs on one that has no smaller neighbour.
        if not moved:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
