"""Join a table of one row per key to rows in which a few keys may be very common.

The most common keys are joined by broadcast. Their number is fixed, so the
broadcast never grows, and each key that is left has a small share of all rows,
so a shuffle can spread them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, count: str, most: int = MOST) -> DataFrame:
    """``rows`` with the other columns of ``totals``, matched on ``key``; missing keys match each other.

    ``totals`` has one row per key, and in ``count`` how common the key is. Rows without a match
    stay, with nulls. At most one row in ``most`` has any one of the keys that are shuffled. No column
    name may stand in both tables.
    """
    named = totals.withColumnRenamed(key, "_key")
    common = F.broadcast(named.orderBy(F.desc(count), "_key").limit(most).drop(count))
    same = F.col(key).eqNullSafe(F.col("_key"))
    few = rows.join(common, same).drop("_key")
    many = rows.join(common, same, "left_anti").join(named.drop(count), same, "left").drop("_key")
    return few.unionByName(many)
