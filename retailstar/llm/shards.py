"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring. A row belongs to the first node
clockwise of its position; what a full shard cannot take continues clockwise
to the next free place. Capacities differ by at most one row, so the shards do
too, and only overflowing rows leave their home shard.

The ring is summarised by counts per arc (the stretch before a node), at most
``shards * NODES`` of them whatever the input size. The overflow is planned on
these counts with running sums: the k-th overflowing row, counted clockwise
from the point where nothing is carried over, takes the k-th free place.

Missing ids hash like any value and missing texts have no bytes. Equal rows
are spread by the input partition they come from, so no row value can fill one
task. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Virtual nodes per shard: more of them even out the arcs.
NODES = 32
# Parts into which each arc's rows are dealt for numbering.
PARTS = 16
# The ring is cut into this many equal cells to find the arc of a position.
CELLS = 1 << 14
RING = 1 << 32


def _ring_position(*values: Column) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(RING))


def ring(docs: DataFrame, shards: int) -> DataFrame:
    """Arcs of the ring: ``arc`` (clockwise), owning ``shard``, and its positions ``low < position <= high``."""
    spark = docs.sparkSession
    nodes = spark.range(shards * NODES).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).cast("int").alias("node"))
    whole = Window.partitionBy(F.lit(0)).orderBy("high", "shard", "node")
    arcs = (
        nodes.withColumn("high", _ring_position(F.lit("node"), F.col("shard"), F.col("node")))
        .withColumn("arc", F.row_number().over(whole) - 1)
        .withColumn("low", F.lag("high", 1, -1).over(whole).cast("long"))
    )
    # What lies after the last node belongs to the first one.
    own = F.struct("low", "high")
    top = F.max("high").over(Window.partitionBy(F.lit(0)))
    wrapped = F.struct(top.alias("low"), F.lit(RING - 1).cast("long").alias("high"))
    return arcs.withColumn("stretches", F.when(F.col("arc") == 0, F.array(own, wrapped)).otherwise(F.array(own))).select(
        "arc", "shard", F.inline("stretches"))


def place(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard)."""
    width = RING // CELLS
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _ring_position(F.col(id_col)).alias("position"),
        (F.spark_partition_id() % PARTS).alias("part"))
    arcs = ring(docs, shards).checkpoint()
    cells = arcs.select("arc", "low", "high", F.explode(F.sequence(
        F.floor((F.col("low") + 1) / width), F.floor(F.col("high") / width))).alias("cell"))
    # Written once: the counts and the rows that they number must agree.
    rows = (
        keys.withColumn("cell", F.floor(F.col("position") / width))
        .join(F.broadcast(cells), "cell")
        .where("position > low AND position <= high")
        .select("_id", "size", "text_crc32", "position", "part", "arc")
        .checkpoint()
    )
    in_arc = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy("arc", "part").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(in_arc), F.lit(0)))
    )
    numbered = (
        rows.withColumn("rank", F.row_number().over(Window.partitionBy("arc", "part").orderBy("position", "_id")))
        .join(counts.select("arc", "part", "before"), ["arc", "part"])
        .withColumn("nth", F.col("before") + F.col("rank") - 1)
    )
    moves = plan_moves(arcs.select("arc", "shard").distinct(), counts.groupBy("arc").agg(F.sum("n").alias("n")), shards)
    return (
        numbered.join(F.broadcast(moves), "arc")
        .where("nth >= first AND nth < past")
        .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                (F.col("slot") + F.col("nth") - F.col("first")).alias("slot"))
    )


def plan_moves(arcs: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each arc go: rows ``first`` to ``past`` (excluded) get ``shard`` from ``slot`` on.

    All steps work on one row per arc.
    """
    whole = Window.partitionBy(F.lit(0))
    up_to = whole.orderBy("arc").rowsBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("shard")
    earlier = own.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(whole)
    free, nodes, nth_node = F.greatest(F.col("capacity") - F.col("home"), F.lit(0)), F.col("nodes"), F.col("nth_node")
    state = (
        arcs.join(counts, "arc", "left").fillna(0, ["n"])
        .withColumn("capacity", F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0))
        .withColumn("home", F.sum("n").over(own))
        .withColumn("nodes", F.count(F.lit(1)).over(own))
        .withColumn("nth_node", F.row_number().over(own.orderBy("arc")) - 1)
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("stay", F.greatest(F.least(F.col("capacity") - F.col("before"), F.col("n")), F.lit(0)))
        .withColumn("leave", F.col("n") - F.col("stay"))
        # A shard's free places are dealt over its nodes.
        .withColumn("take", F.floor(free / nodes) + F.when(nth_node < free % nodes, 1).otherwise(0))
        .withColumn("take_slot", F.col("home") + nth_node * F.floor(free / nodes) + F.least(nth_node, free % nodes))
        .withColumn("carried", F.sum(F.col("leave") - F.col("take")).over(up_to))
    )
    # Start right after the arc with the lowest balance: nothing is carried over there.
    start = F.min(F.struct("carried", "arc")).over(whole)["arc"]
    turned = state.withColumn("turn", F.struct((F.col("arc") <= start).alias("later"), F.col("arc").alias("arc")))
    past = whole.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turned = (
        turned.withColumn("left_before", F.coalesce(F.sum("leave").over(past), F.lit(0)))
        .withColumn("taken_before", F.coalesce(F.sum("take").over(past), F.lit(0)))
        .checkpoint()
    )
    leaving = turned.where("leave > 0").select(
        F.col("left_before").alias("at"), F.struct("arc", "stay", F.col("left_before").alias("base")).alias("source"),
        F.lit(None).cast("struct<shard:int,slot:bigint,base:bigint>").alias("target"))
    taking = turned.where("take > 0").select(
        F.col("taken_before").alias("at"), F.lit(None).cast(leaving.schema["source"].dataType).alias("source"),
        F.struct("shard", F.col("take_slot").alias("slot"), F.col("taken_before").alias("base")).alias("target"))
    # Both lists cut the overflow, counted from 0, into stretches: lay the cuts over each other.
    cuts = leaving.unionByName(taking).groupBy("at").agg(
        F.max("source").alias("source"), F.max("target").alias("target"))
    order = whole.orderBy("at")
    stretches = cuts.select(
        "at", F.last("source", ignorenulls=True).over(order).alias("source"),
        F.last("target", ignorenulls=True).over(order).alias("target"),
        F.lead("at").over(order).alias("next"))
    begin = F.col("source.stay") + F.col("at") - F.col("source.base")
    overflow = stretches.select(
        F.col("source.arc").alias("arc"), begin.alias("first"),
        F.when(F.col("next").isNull(), F.lit((1 << 62))).otherwise(begin + F.col("next") - F.col("at")).alias("past"),
        F.col("target.shard").alias("shard"),
        (F.col("target.slot") + F.col("at") - F.col("target.base")).alias("slot"))
    staying = turned.where("stay > 0").select(
        "arc", F.lit(0).cast("long").alias("first"), F.col("stay").alias("past"), "shard",
        F.col("before").alias("slot"))
    return staying.unionByName(overflow)
