"""Connected components of a large graph by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour, then its
smaller ones, so a component shrinks to a star around its smallest node in a number of
rounds that grows with the logarithm of its size. Rounds are written to the shared
folder; nothing about single links reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.workspace import save_for_run


def _link_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (u > v). Links u's neighbours to the smallest node among them and u."""
    near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else edges
    smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    smallest = save_for_run(smallest, "smallest-neighbours")  # from files, a join can split a node with many links
    links = near.join(smallest, "u")
    if both_ways:
        links = links.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        links = links.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smallest.select("u", F.col("m").alias("v")))
    return save_for_run(links.distinct(), "component-links")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    ``edges`` has two bigint columns; self-links and rows with a null are left out.
    """
    u, v = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"), (u != v).alias("real"))
    links = save_for_run(links.filter("real").drop("real").distinct(), "component-links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = _link_to_smallest(_link_to_smallest(links, both_ways=True), both_ways=False)
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
