"""A bit filter over 64-bit keys, to fetch few texts without moving all.

Keys set bits in a table of fixed size, combined on the executors. A task can
then leave out rows whose key is surely not wanted before anything is
shuffled; an exact join on what is left settles the rest. With very many keys
the filter lets more rows through, never fewer than wanted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits each.
WORDS = 1 << 20


class KeyFilter:
    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def build(cls, keys: DataFrame, column: str) -> KeyFilter:
        """Collects at most ``WORDS`` rows, whatever the number of keys."""
        key = F.col(column)
        word = key.bitwiseAND(F.lit(WORDS - 1)).alias("word")
        bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright(`{column}`, 20), 64) AS int))")
        rows = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
        bits = np.zeros(WORDS, dtype=np.int64)
        bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where a key (a signed 64-bit integer) was surely not among those of the filter."""
        return (self.bits[keys & (WORDS - 1)] >> ((keys >> 20) & 63)) & 1 == 1


def drop_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without those whose ``column`` is in ``keys``; only rows that may be there are shuffled."""
    hashed = F.xxhash64(column)
    filter_ = KeyFilter.build(keys.select(hashed.alias("key")), "key")

    @F.pandas_udf("boolean")
    def may_hold(found: pd.Series) -> pd.Series:
        return pd.Series(filter_.may_hold(found.to_numpy(np.int64)))

    return rows.where(~may_hold(hashed)).unionByName(rows.where(may_hold(hashed)).join(keys, column, "left_anti"))
