"""Remove lines that repeat earlier ones up to a few character edits.

Two lines are near when at most one edit for every ``PER_EDIT`` characters of the
shorter one, and ``EDITS`` at most, turns one into the other. So lines of fewer
characters than that only repeat when they are equal: ``Die.`` is not near ``The.``.

A line within ``n`` edits of another, cut into ``n + 1`` segments, shares at least one
segment with it (the pigeonhole principle). Every line is indexed by its segments,
with its length and the segment's number, and probes the indexes of all lengths in
reach with those of its substrings that can still match. Most lines that meet share
little more than a phrase, so 64-bit sketches of all their character pairs first rule
out what can't be near. The rest forms clusters, and in each cluster a banded
bit-parallel edit distance decides.

A line goes when it is near or equal to an earlier one; order is by id, then position.
Blank lines always stay, since they part paragraphs.

Missing texts stay missing, and empty ones empty. Rows with equal id and text
lose the same lines. All columns are returned as they came, but for the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.blocks import in_parts
from retailstar.llm.key_filter import KeyFilter
from retailstar.llm.rows import id_and_text, restore_id
from retailstar.llm.words import _BASE, _EXACT, _INVERSE, _power_table, chunks, mix
from retailstar.operators.frequent_keys import join_totals
from retailstar.operators.graph import component_edges

EDITS = 2
PER_EDIT = 30
LEAST = 1
# Sketch bits that an edit may change: a character takes part in two pairs, and a substitution replaces both.
BITS_PER_EDIT = 4
# Meetings up to this size are compared pair by pair in one array step.
SMALL = 8
# Larger meetings than two of these are compared block by block.
MEETING_BLOCK = 5_000


def allowed(length: np.ndarray, edits: int) -> np.ndarray:
    """Edits that a line of each length may be away from a longer one."""
    return np.minimum(length // PER_EDIT, edits)


def segments(length: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the ``edits + 1`` segments of lines of each length; the last ones are one longer."""
    parts = edits + 1
    short = length[:, None] // parts
    longer = (length % parts)[:, None]
    nth = np.arange(parts)
    size = short + (nth >= parts - longer)
    return np.cumsum(size, axis=1) - size, size


class Lines:
    """The lines of a batch of texts that are not blank and have ``least`` characters or more, with a hash of any stretch of them."""

    def __init__(self, texts: Sequence[str | None], least: int):
        kept = [(i, n, line) for i, text in enumerate(texts) if isinstance(text, str)
                for n, line in enumerate(text.split("\n")) if len(line) >= least and not line.isspace()]
        self.text = np.array([i for i, _, _ in kept], dtype=np.int64)
        self.number = np.array([n for _, n, _ in kept], dtype=np.int64)
        self.lines = [line for _, _, line in kept]
        # Code points, so that an edit is one character in any script.
        points = np.frombuffer("".join(self.lines).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.length = np.array([len(line) for line in self.lines], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        values = mix(points.astype(np.uint64) + _EXACT[0]) * _power_table(_BASE, len(points) + 1)[:len(points)]
        self.points = points
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.scale = _power_table(_INVERSE, len(points) + 1)

    def hash(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.scale[start])

    def keys(self) -> np.ndarray:
        return self.hash(self.start, self.length).view(np.int64)

    def sketches(self) -> np.ndarray:
        """Per line 64 bits: whether the character pairs that fall to each are odd in number."""
        pairs = self.points[:-1].astype(np.uint64) << np.uint64(32) | self.points[1:]
        odd = np.bitwise_xor.accumulate(np.append(np.uint64(0), np.uint64(1) << (mix(pairs) & np.uint64(63))))
        return odd[self.start + np.maximum(self.length - 1, 0)] ^ odd[self.start]


def _signature(lines: Lines, start: np.ndarray, size: np.ndarray, length: np.ndarray, nth: int) -> np.ndarray:
    own = mix(length.astype(np.uint64) * np.uint64(64) + np.uint64(nth + 1))
    return mix(lines.hash(start, size) ^ own).view(np.int64)


def signatures(lines: Lines, edits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per line: hashes of its segments, and of the substrings that probe for lines of its length or less.

    A substring is left out where matching it there would already take more edits than are allowed.
    """
    index, probes = [], []
    for n in range(1, edits + 1):
        for shorter in range(n + 1):
            length = lines.length - shorter
            begin, size = segments(length, n)
            cut = allowed(length, edits) == n
            for i in range(n + 1):
                # i edits at most lie left of segment i, and n - i right of it, in one view or the other.
                for move in range(max(-i, shorter - (n - i)), min(i, shorter + (n - i)) + 1):
                    at = begin[:, i] + move
                    fits = cut & (at >= 0) & (at + size[:, i] <= lines.length)
                    found = _signature(lines, lines.start + np.where(fits, at, 0), np.where(fits, size[:, i], 0), length, i)
                    (probes if shorter or move else index).append((found, fits))

    def per_line(columns: list) -> list[np.ndarray]:
        found, fits = (np.stack(c, axis=1) for c in zip(*columns))
        return [row[fit] for row, fit in zip(found, fits)]

    return per_line(index), per_line(probes)


def within(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Bit-parallel: a column of the distance table is held as bits of its vertical steps, and only
    the band of ``edits`` rows on either side of the diagonal, which moves down with the columns.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > edits:
        return False
    # Equal ends don't change the distance.
    x, y = (np.frombuffer(s.encode("utf-32-le", "surrogatepass"), dtype="<u4") for s in (a, b))
    differs = np.flatnonzero(x != y[:len(x)])
    head = int(differs[0]) if len(differs) else len(x)
    differs = np.flatnonzero(x[head:][::-1] != y[head:][::-1][:len(x) - head])
    tail = int(differs[0]) if len(differs) else len(x) - head
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or len(b) <= edits:
        return len(b) <= edits
    width = 2 * edits + 1
    full = (1 << width) - 1
    # Bit r of a window at column j stands for row j - edits + r; rows before the first match nothing.
    rows: dict[str, int] = {}
    for i, c in enumerate(b):
        rows[c] = rows.get(c, 0) | 1 << (i + edits)
    up, down = full & ~((1 << edits) - 1), 0
    distance = edits  # at the lowest row of the band
    bottom = len(b)
    for j, c in enumerate(a):
        match = (rows.get(c, 0) >> j) & full
        zero = ((((match & up) + up) ^ up) | match | down) & full
        right_up = (down | ~(zero | up)) & full
        right_down = zero & up
        lowest = j + edits + 1
        if lowest <= bottom:
            distance += not zero >> (width - 1) & 1
        else:
            bit = width - 1 - (lowest - bottom)
            distance += (right_up >> bit & 1) - (right_down >> bit & 1)
        up = (right_down | ~(zero >> 1 | right_up)) & full
        down = (zero >> 1) & right_up
        # From here on it can only fall by the steps along the last row.
        if distance > 3 * edits:
            return False
    return distance <= edits


def _described(rows: DataFrame, edits: int, least: int) -> DataFrame:
    """Per line: ``_id, text_key, number, line`` (its hash), ``sketch``, ``index`` and ``probes``.

    Lines that a batch had before, or that are too short to be near others, have no signatures.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi]
                lines = Lines(part["_text"].tolist(), least)
                if not lines.lines:
                    continue
                index, probes = signatures(lines, edits)
                keys = lines.keys()
                new = []
                for key, length in zip(keys.tolist(), lines.length.tolist()):
                    new.append(key not in seen and length >= PER_EDIT)
                    seen.add(key)
                yield pd.DataFrame({
                    "_id": part["_id"].to_numpy(object)[lines.text], "text_key": part["text_key"].to_numpy()[lines.text],
                    "number": lines.number, "line": keys, "sketch": lines.sketches().view(np.int64),
                    "index": [x if n else None for x, n in zip(index, new)],
                    "probes": [x if n else None for x, n in zip(probes, new)]})

    return rows.mapInPandas(
        run, "_id string, text_key long, number long, line long, sketch long, index array<bigint>, probes array<bigint>")


def _connected(line: np.ndarray, sketch: np.ndarray, edits: int) -> np.ndarray:
    """Pairs that connect all lines whose sketches leave it possible that they are near."""
    group, found = np.arange(len(line)), []
    for i in range(1, len(line)):
        near = group[:i][np.bitwise_count(sketch[:i] ^ sketch[i]) <= BITS_PER_EDIT * edits]
        if len(near):
            for other in near[:1] if (near == near[0]).all() else np.unique(near):
                found.append((i, other))
                group[group == other] = i
            group[i] = i
    return line[np.array(found, dtype=np.int64).reshape(-1, 2)]


def _met(rows: pd.DataFrame, edits: int, block: int = MEETING_BLOCK) -> pd.DataFrame:
    """Links ``src, dst`` between lines of the same signature, whose rows follow each other.

    The lines of a very large meeting are returned as links to themselves, with its ``signature``.
    """
    key, line = rows["signature"].to_numpy(), rows["line"].to_numpy()
    again = np.zeros(len(key), dtype=bool)
    again[1:] = (key[1:] == key[:-1]) & (line[1:] == line[:-1])
    rows, key, line = rows[~again], key[~again], line[~again]
    sketch = rows["sketch"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    counts = np.diff(starts, append=len(key))
    small = np.repeat(counts <= SMALL, counts)
    found = []
    for step in range(1, SMALL):
        a = np.flatnonzero(small[step:] & (key[step:] == key[:-step]))
        a = a[np.bitwise_count(sketch[a] ^ sketch[a + step]) <= BITS_PER_EDIT * edits]
        found.append(pd.DataFrame({"signature": 0, "src": line[a], "dst": line[a + step], "sketch": 0}))
    for lo, n in zip(starts[counts > SMALL], counts[counts > SMALL]):
        if n > 2 * block:
            own = line[lo:lo + n]
            found.append(pd.DataFrame({"signature": key[lo], "src": own, "dst": own, "sketch": sketch[lo:lo + n].view(np.int64)}))
        else:
            pairs = _connected(line[lo:lo + n], sketch[lo:lo + n], edits)
            found.append(pd.DataFrame({"signature": 0, "src": pairs[:, 0], "dst": pairs[:, 1], "sketch": 0}))
    return pd.concat(found)


def _meetings(lines: DataFrame, edits: int) -> DataFrame:
    """Links ``src, dst`` that connect lines which share a signature and may be near."""
    block = MEETING_BLOCK

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for batch in batches:
            # The last signature may go on in the next batch.
            last = int(np.searchsorted(batch["signature"].to_numpy(), batch["signature"].iloc[-1]))
            if last or (kept and kept[0]["signature"].iloc[0] != batch["signature"].iloc[0]):
                yield _met(pd.concat([*kept, batch.iloc[:last]]), edits, block)
                kept = []
            kept.append(batch.iloc[last:])
        if kept:
            yield _met(pd.concat(kept), edits, block)

    def part(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = _connected(rows["line"].to_numpy(), rows["sketch"].to_numpy().view(np.uint64), edits)
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    signed = [lines.where(f"{c} IS NOT NULL").select(F.explode(c).alias("signature"), "line", "sketch") for c in ("index", "probes")]
    met = signed[0].unionByName(signed[1]).repartition("signature").sortWithinPartitions("signature", "line").mapInPandas(
        run, "signature long, src long, dst long, sketch long").checkpoint()
    large = met.where("src = dst").select("signature", F.col("src").alias("line"), "sketch")
    return met.where("src <> dst").select("src", "dst").unionByName(
        in_parts(large, large, "signature", "line", block).groupBy("signature", "part").applyInPandas(
            part, "src long, dst long")).distinct()


def _texts(rows: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """``line, content`` of the wanted lines."""
    filter_ = KeyFilter.build(wanted, "line")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            for lo, hi in chunks(batch["_text"]):
                lines = Lines(batch["_text"].iloc[lo:hi].tolist(), least)
                if lines.lines:
                    keys = lines.keys()
                    at = [i for i in np.flatnonzero(filter_.may_hold(keys)) if keys[i] not in seen]
                    seen.update(keys[at].tolist())
                    if at:
                        yield pd.DataFrame({"line": keys[at], "content": [lines.lines[i] for i in at]})

    return rows.select("_text").mapInPandas(run, "line long, content string").dropDuplicates(["line"])


def _repeats(cluster: pd.DataFrame, edits: int) -> pd.DataFrame:
    """The lines of a part of a cluster that lie within reach of an earlier one."""
    cluster = cluster.sort_values("place", ignore_index=True)
    content, length = cluster["content"].tolist(), cluster["content"].str.len().to_numpy()
    sketch, repeats = Lines(content, 1).sketches(), []
    for i in range(1, len(content)):
        reach = allowed(np.minimum(length[:i], length[i]), edits)
        near = np.flatnonzero((reach > 0) & (np.abs(length[:i] - length[i]) <= reach) & (
            np.bitwise_count(sketch[:i] ^ sketch[i]) <= BITS_PER_EDIT * reach))
        if any(within(content[j], content[i], int(reach[j])) for j in near):
            repeats.append(i)
    return cluster.loc[repeats, ["line"]]


def repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Lines to remove: id, ``text_key`` (hash of the whole text) and their ``numbers``, counted from 0."""
    rows = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("_text"))
    lines = restore_id(_described(rows, edits, least), docs, id_col).withColumnRenamed(id_col, "_id").checkpoint()
    place = F.struct("_id", "text_key", "number")
    first = lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    roots = component_edges(_meetings(lines, edits)).select(F.col("src").alias("line"), F.col("dst").alias("cluster"))
    clusters = roots.unionByName(roots.select(F.col("cluster").alias("line"), "cluster").distinct()).checkpoint()
    members = clusters.join(first.drop("n"), "line").join(_texts(rows, clusters, least), "line")
    members = members.select("cluster", "line", "content", F.col("first").alias("place"))
    near = in_parts(members, clusters, "cluster", "line").groupBy("cluster", "part").applyInPandas(
        lambda c: _repeats(c.assign(place=c["place"].map(_order)), edits), "line long").distinct()
    # A line that occurs once and is near to no earlier one needs no further look.
    repeated = first.join(near.withColumn("near", F.lit(True)), "line", "left").where("n > 1 OR near").checkpoint()
    found = join_totals(lines.select("_id", "text_key", "number", "line"), repeated, "line", "n")
    return found.where(F.col("near") | (place != F.col("first"))).groupBy("_id", "text_key").agg(
        F.collect_set("number").alias("numbers")).withColumnRenamed("_id", id_col)


def _order(place: dict) -> tuple:
    # Missing ids come first, as they do in Spark.
    missing = place["_id"] is None
    return (not missing, 0 if missing else place["_id"], place["text_key"], place["number"])


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents, with repeated lines taken out of their texts."""
    gone = repeated_lines(docs, edits, least, id_col, text_col).select(
        F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key"), "numbers")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    found = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left")
    old = F.col("doc")[text_col]
    kept = F.filter(F.split(old, "\n", -1), lambda line, i: ~F.array_contains("numbers", i.cast("long")))
    text = F.when(F.col("numbers").isNull(), old).otherwise(F.array_join(kept, "\n"))
    return found.select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
