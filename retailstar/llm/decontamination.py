"""Find benchmark passages in documents by winnowing.

Of every run of neighbouring k-grams of words only the one with the smallest
hash is kept. Two texts that share a window of words share all its k-grams and
so its smallest one: joining these few fingerprints finds every document with a
shared window. Only such documents are then compared window by window; a bit
filter picks them out where they are read, so no text is shuffled.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one
window of its own length, and each such length gets its own fingerprints. Words are
runs of letters and digits, A-Z taken as a-z.

Results depend on the text alone, so equal texts share them whatever their ids.
Missing texts have no words; items without words occur nowhere. Words inside an
item without an id count as shared, though the item can't be listed. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.key_filter import KeyFilter
from retailstar.llm.rows import id_and_text, restore_id
from retailstar.llm.words import ALPHANUMERIC, Words, chunks, find_words, grams

WINDOW = 13


def _words(texts: Sequence[str | None]) -> Words:
    return find_words(texts, ALPHANUMERIC, fold_case=True)


def _by_text(words: Words, values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Split values, placed at word numbers ``first``, by text."""
    return np.split(values, np.searchsorted(first, words.offsets[1:-1]))


def fingerprints(words: Words, length: int) -> list[np.ndarray]:
    """Per text, the smallest k-gram hash of each window of ``length`` words (repeats in a row left out).

    Each text has the fingerprints that it would have alone.
    """
    k = (length + 1) // 2
    hashes, first = grams(words, k)
    n = len(hashes) - (length - k)
    if n <= 0:
        return [np.zeros(0, np.int64)] * (len(words.offsets) - 1)
    smallest = hashes[:n].copy()
    for j in range(1, length - k + 1):
        np.minimum(smallest, hashes[j:j + n], out=smallest)
    # All k-grams of a window start in one text exactly when they start at consecutive words.
    whole = first[length - k:] - first[:n] == length - k
    smallest, first = smallest[whole], first[:n][whole]
    new = np.ones(len(smallest), dtype=bool)
    text = words.text_index()[first]
    new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
    return _by_text(words, smallest[new].view(np.int64), first[new])


def windows(words: Words, length: int) -> list[np.ndarray]:
    """Per text, the hash of the window that starts at each word."""
    hashes, first = grams(words, length)
    return _by_text(words, hashes.view(np.int64), first)


def _run(rows: DataFrame, hashed, lengths: Sequence[int], wanted: KeyFilter | None = None) -> DataFrame:
    """``_id, _key, n_words, _hashes``: for each row and window length, what ``hashed`` gives.

    With ``wanted``, only for rows whose hashed key it may hold, and for few of those that share a key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if wanted is not None:
                batch = batch[wanted.may_hold(batch["_hash"].to_numpy(np.int64))].drop_duplicates("_key")
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                words = _words(part["_text"].tolist())
                lists = [hashed(words, n) for n in lengths]
                yield pd.DataFrame({
                    "_id": part["_id"], "_key": part["_key"], "n_words": np.diff(words.offsets),
                    "_hashes": [[{"length": n, "values": x} for n, x in zip(lengths, per)] for per in zip(*lists)]})

    return rows.select("_id", "_key", "_text", F.xxhash64("_key").alias("_hash")).mapInPandas(
        run, "_id string, _key string, n_words long, _hashes array<struct<length:int,values:array<bigint>>>")


def _exploded(rows: DataFrame) -> DataFrame:
    return rows.select("_id", "_key", F.inline("_hashes")).select(
        "_id", "_key", "length", F.posexplode("values").alias("at", "value"))


def scan(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words inside shared windows), sorted ``items`` (ids as text)
    and ``text_key`` (MD5 of the text)."""
    items = id_and_text(benchmark, item_col, item_text_col).withColumn("_key", F.lit(""))
    sizes = _run(items, lambda words, n: [()] * (len(words.offsets) - 1), [WINDOW])
    # At most WINDOW different lengths.
    lengths = sorted(r[0] for r in sizes.where("n_words > 0").select(
        F.least("n_words", F.lit(WINDOW))).distinct().collect()) or [WINDOW]

    def own_length(hashed):
        def pick(words: Words, n: int) -> list[np.ndarray]:
            fits = np.minimum(np.diff(words.offsets), WINDOW) == n
            return [x if own else x[:0] for x, own in zip(hashed(words, n), fits)]
        return pick

    item_prints = _exploded(_run(items, own_length(fingerprints), lengths)).select("length", "value").distinct()
    item_windows = _exploded(_run(items, own_length(windows), lengths)).select(
        "length", "value", F.col("_id").alias("item")).distinct()

    rows = id_and_text(docs, id_col, text_col).withColumn("_key", F.md5(F.coalesce("_text", F.lit(""))))
    printed = _run(rows, fingerprints, lengths).checkpoint()
    suspects = _exploded(printed).join(item_prints, ["length", "value"], "left_semi").select(
        F.xxhash64("_key").alias("_hash"))
    compared = _run(rows, windows, lengths, KeyFilter.build(suspects, "_hash"))
    hits = _exploded(compared).join(item_windows, ["length", "value"]).select(
        "_key", "length", "at", "item").distinct().checkpoint()
    covered = (
        hits.select("_key", "at", "length").distinct()
        .select("_key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
        .distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    found = hits.groupBy("_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    out = printed.select("_id", "_key", "n_words").join(covered.join(found, "_key"), "_key", "left").select(
        "_id", F.col("_key").alias("text_key"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return restore_id(out, docs, id_col)


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth or more of a scanned document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are not contaminated."""
    gone = scan(docs, benchmark, id_col, text_col).where(contaminated()).select("text_key").distinct()
    return docs.join(gone, F.md5(docs[text_col]) == gone["text_key"], "left_anti")
