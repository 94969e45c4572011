"""Compare the members of groups of any size in tasks of bounded size.

A large group is cut into blocks, and every two of them meet in a part of their
own, so each pair of members is together in at least one part. A group of up to
two blocks is one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 500


def in_parts(members: DataFrame, sizes: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """The members, once for each ``part`` of their group that they belong to.

    ``sizes`` has one row per member with the column ``group``.
    """
    blocks = sizes.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 2 * block).select(
        group, F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: i != own)
    parts = F.transform(others, lambda i: F.struct(F.least(i, own).alias("a"), F.greatest(i, own).alias("b")))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    return members.join(blocks, group, "left").withColumn("part", F.explode(F.coalesce(parts, whole))).drop("_blocks")
