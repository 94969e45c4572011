"""Connected components by alternating large-star and small-star steps.

Each step replaces edges by edges to a smaller vertex without changing which
vertices are connected: a large star moves a vertex's larger neighbours to the
smallest one around it, a small star does so for the smaller ones. Even long
chains shrink to stars in a few rounds. Every step is a map-side combined
minimum and a join that adaptive execution can split, so a vertex with very
many edges never lands in one task. The edges are checkpointed every round to
keep the lineage short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, item: str = "item", member: str = "member") -> DataFrame:
    """Edges linking every member of an item to the item's smallest member.

    A shared item with n members yields n - 1 edges instead of all pairs.
    """
    hub = memberships.groupBy(item).agg(F.min(member).alias("_hub"))
    return (
        memberships.join(hub, item, "inner")
        .where(F.col(member) != F.col("_hub"))
        .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return both.where("dst > src").join(lowest, "src").select(
        F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("low", "dst")).distinct()


def component_edges(edges: DataFrame) -> DataFrame:
    """Link every vertex of ``edges`` but the smallest of its component to that one: ``src, dst``."""
    ordered = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    state = None
    while True:
        ordered = _small_star(_large_star(ordered)).checkpoint()
        # Equal edges have equal counts and hash sums.
        now = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return ordered
        state = now


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected). Returns ``id, component``.
    """
    roots = component_edges(edges).select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(roots, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
