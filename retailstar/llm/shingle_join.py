"""Groups of documents whose word n-grams have a high Jaccard similarity.

The distinct n-grams of a text, as hashes, are counted in ``CELLS`` groups. The
counts are a point, and the sum of the coordinate minima of two points is never
less than the n-grams that their texts share. A tree of bounding corners over
the points finds those that can reach the threshold; only these are verified.

Points alone can't be dealt over tasks, since near texts may differ in any
coordinate. Texts therefore meet at n-grams: two similar texts share at least
one of their first few in any common order (prefix filter). The order puts
n-grams that are common in the corpus last, so a passage that many documents
share brings no crowd together.

``CELLS`` counts tell large sets apart poorly, yet every n-gram that a text
meets at carries them. So they only choose who may be similar; for large sets
``FINE_CELLS`` counts, fetched for those alone, decide again.

Each meeting passes on only as many links as connect what it can't rule out.
The clusters formed by these links hold every true group whole; in each, the
tree and the exact n-gram sets give the final groups, part by part where a
cluster is large. Texts with equal sets
count as one throughout, so copies cost nothing.

Missing texts and texts without words are empty and belong to no group. Repeated
rows and ids are separate documents. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.blocks import in_parts
from retailstar.llm.key_filter import KeyFilter, drop_keys
from retailstar.llm.rows import id_and_text
from retailstar.llm.words import SPACED, Words, chunks, find_words, grams, mix
from retailstar.operators.graph import component_edges
from retailstar.session import scratch_path

CELLS = 64
FINE_CELLS = 1024
# Sets of more n-grams than this need the finer counts.
LARGE = 512
FAN = 32
# Frequencies are known for n-grams and words that make up at least this part of all: there are no
# more of them than its inverse.
COMMON_SHINGLE, COMMON_WORD = 1e-6, 1e-5
SHARES = {0: COMMON_SHINGLE, 1: COMMON_WORD}
# Meetings up to this size are compared pair by pair in one array step.
SMALL = 8


class Frequencies:
    """Counts of common hashes; others count 0."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[at], 0)


def _words(texts: Sequence[str | None]) -> Words:
    return find_words(texts, SPACED, fold_case=True)


def shingle_sets(words: Words, k: int, common: Frequencies | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``k`` words, where each text's begin (plus the total), and
    how common the words of each run are (the rounded logarithms of their counts, added up).

    A text with fewer words has its whole sequence as the only one.
    """
    n_words, text_of = np.diff(words.offsets), words.text_index()
    weight = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if common is not None:
        np.cumsum(np.rint(4 * np.log2(common.of(words.hashes) + 1.0)).astype(np.int64), out=weight[1:])
    hashes, first = grams(words, k)
    parts, at, sizes = [hashes], [first], [np.full(len(first), k)]
    for size in range(1, k):
        hashes, first = grams(words, size)
        own = n_words[text_of[first]] == size
        parts.append(hashes[own])
        at.append(first[own])
        sizes.append(np.full(len(at[-1]), size))
    hashes, first, size = np.concatenate(parts), np.concatenate(at), np.concatenate(sizes)
    order = np.lexsort((hashes, text_of[first]))
    hashes, first, size = hashes[order], first[order], size[order]
    owner = text_of[first]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    weights = weight[first + size] - weight[first]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n_words) + 1)), weights[new]


def _shift(sizes: np.ndarray) -> np.ndarray:
    """Low bits to leave out so that the counts of a set of this size fit a byte."""
    return np.maximum(np.ceil(np.log2(np.maximum(sizes, 1) / 8192)), 0).astype(np.int64)


def points(hashes: np.ndarray, offsets: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Counts per cell of each set, one byte each."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * cells + (hashes % np.uint64(cells)).astype(np.int64), minlength=len(sizes) * cells)
    return np.minimum(counts.reshape(-1, cells) >> _shift(sizes)[:, None], 255).astype(np.uint8)


def corners(stored: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest counts that stored points may stand for."""
    shift = _shift(sizes)[:, None]
    return np.where(stored == 255, sizes[:, None], ((stored.astype(np.int64) + 1) << shift) - 1).astype(np.int32)


def _least_shared(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shared members with which sets of these sizes reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """Points in order of set size, in runs of ``FAN`` under bounding corners, level over level.

    Points from number ``apart`` on are not compared with each other, only with those before.
    """

    def __init__(self, tops: np.ndarray, sizes: np.ndarray, percent: int, apart: int | None = None):
        self.sizes, self.percent = sizes, percent
        self.apart = len(sizes) if apart is None else apart
        self.levels = [tops]
        self.smallest = [sizes]
        while len(self.levels[-1]) > FAN:
            at = np.arange(0, len(self.levels[-1]), FAN)
            self.levels.append(np.maximum.reduceat(self.levels[-1], at))
            self.smallest.append(np.minimum.reduceat(self.smallest[-1], at))

    def may_reach(self, i: int, j: int) -> bool:
        """Whether two points may reach the similarity."""
        if min(i, j) >= self.apart:
            return False
        shared = np.minimum(self.levels[0][i], self.levels[0][j]).sum()
        return shared >= _least_shared(self.sizes[i], self.sizes[j], self.percent)

    def before(self, i: int, group: np.ndarray) -> np.ndarray:
        """Earlier points (with smaller or equal sets) of other groups that may reach the similarity with ``i``."""
        size, top = self.sizes[i], self.levels[0][i]
        first = np.searchsorted(self.sizes, -(-self.percent * size // 100))
        nodes = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            width = FAN ** level
            nodes = nodes[(nodes * width < min(i, self.apart)) & ((nodes + 1) * width > first)]
            if not level:
                nodes = nodes[group[nodes] != group[i]]
            shared = np.minimum(self.levels[level][nodes], top).sum(1)
            nodes = nodes[shared >= _least_shared(self.smallest[level][nodes], size, self.percent)]
            if level:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1])]
        return nodes


def link(tree: CountTree, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Links that connect the groups of similar points; pairs that are connected already are not compared."""
    group = np.arange(len(tree.sizes))
    members = {i: [i] for i in range(len(group))}
    links = []

    def join(i: int, j: int) -> None:
        links.append((i, j))
        small, large = sorted((int(group[i]), int(group[j])), key=lambda g: len(members[g]))
        group[members[small]] = large
        members[large] += members.pop(small)

    for i in range(1, len(group)):
        # Among copies the neighbour is one as a rule, and its whole group needs no search then.
        if tree.may_reach(i, i - 1) and similar(i, i - 1):
            join(i, i - 1)
        left = tree.before(i, group)[::-1]
        while len(left):
            j = int(left[0])
            if similar(i, j):
                join(i, j)
                left = left[group[left] != group[i]]
            else:
                left = left[1:]
    return links


def _meetings(key: np.ndarray, owner: np.ndarray, sizes: np.ndarray, tops: np.ndarray, percent: int,
              fine: bool) -> np.ndarray:
    """Links between sets that meet at a key and can't be ruled out; rows are sorted by key, then size.

    A link is ``(0, a, b)``. Unless the counts are ``fine``, large sets of a larger meeting are not linked to each
    other but returned as ``(key, a, a)``, to meet again by finer counts. Links that only connect a meeting could
    not be ruled out one by one later: the pairs that they stand for would be lost.
    """
    starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    counts = np.diff(starts, append=len(key))
    small = np.repeat(counts <= SMALL, counts)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for step in range(1, SMALL):
        a = np.flatnonzero(small[step:] & (key[step:] == key[:-step]))
        b = a + step
        shared = np.minimum(tops[a], tops[b]).sum(1)
        fits = (shared >= _least_shared(sizes[a], sizes[b], percent)) & (100 * sizes[a] >= percent * sizes[b])
        found.append(np.stack([0 * a[fits], owner[a[fits]], owner[b[fits]]], axis=1))

    def linked(lo: int, hi: int, apart: int) -> np.ndarray:
        tree = CountTree(tops[lo:hi], sizes[lo:hi], percent, apart - lo)
        return owner[lo + np.array(link(tree, lambda i, j: True), dtype=np.int64).reshape(-1, 2)]

    for lo, hi in zip(starts[counts > SMALL], (starts + counts)[counts > SMALL]):
        # Every pair that may be similar lies in one of the two parts.
        few = hi if fine else lo + np.searchsorted(sizes[lo:hi], LARGE, side="right")
        many = hi if fine else lo + np.searchsorted(_large(sizes[lo:hi], percent), True)
        if few - lo > 1:
            found.append(np.insert(linked(lo, few, many), 0, 0, axis=1))
        if hi - many > 1:
            again = np.unique(linked(many, hi, hi))
            found.append(np.stack([np.full(len(again), key[lo]), again, again], axis=1))
    links = np.concatenate(found)
    return np.unique(links[(links[:, 1] != links[:, 2]) | (links[:, 0] != 0)], axis=0)


def _large(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sets that may be similar to one of more than ``LARGE`` n-grams."""
    return 100 * sizes > percent * LARGE


def _often(texts: Sequence[str | None], k: int) -> Iterator[pd.DataFrame]:
    """Counts of what is common among the n-grams (kind 0) and words (kind 1) of these texts, and how many there are."""
    found: dict[int, list[np.ndarray]] = {kind: [np.zeros(0, np.uint64)] for kind in SHARES}
    for lo, hi in chunks(texts):
        # Only hashes outlive their chunk: all else that is known of its words takes far more memory.
        words = _words(texts[lo:hi])
        found[0].append(shingle_sets(words, k)[0])
        found[1].append(words.hashes)
    for kind, share in SHARES.items():
        hashes = np.concatenate(found.pop(kind))
        hashes.sort()
        # What has this share of all has it in at least one batch; single finds say little.
        least = max(int(np.ceil(share * len(hashes))), 2)
        often = np.unique(hashes[least - 1:][hashes[least - 1:] == hashes[:max(len(hashes) - least + 1, 0)]])
        n = np.searchsorted(hashes, often, "right") - np.searchsorted(hashes, often)
        yield pd.DataFrame({"kind": kind, "hash": np.append(often.view(np.int64), 0),
                            "n": np.append(n, 0), "total": np.append(0 * n, len(hashes))})


def _frequencies(rows: DataFrame, k: int) -> tuple[Frequencies, Frequencies]:
    """Counts of the common n-grams (in how many texts) and of the common words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _often(batch["_text"].tolist(), k)

    counted = rows.select("_text").mapInPandas(run, "kind int, hash long, n long, total long").groupBy(
        "kind", "hash").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    totals = {r["kind"]: r["total"] for r in counted.groupBy("kind").agg(F.sum("total").alias("total")).collect()}
    out = []
    for kind, share in SHARES.items():
        least = max(share * totals.get(kind, 0), 1)
        common = counted.where((F.col("kind") == kind) & (F.col("n") >= least)).select("hash", "n").toPandas()
        out.append(Frequencies(common["hash"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)))
    return out[0], out[1]


def _described(rows: DataFrame, k: int, percent: int) -> DataFrame:
    """Per row: ``_id``, ``text_key``, ``set_id``, ``size``, ``point``, ``fine`` (the finer point of a large set) and
    ``keys``, the n-grams to meet at.

    Rows that repeat a set of the same batch have no keys.
    """
    common, common_words = _frequencies(rows, k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                hashes, offsets, weights = shingle_sets(_words(part["_text"].tolist()), k, common_words)
                sizes = np.diff(offsets)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                set_id = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                ordered = hashes[np.lexsort((hashes, weights, common.of(hashes), owner))].view(np.int64)
                prefix = sizes - -(-percent * sizes // 100) + 1
                keys, fine = [], []
                for i, own in enumerate(set_id.tolist()):
                    new = own not in seen and sizes[i] > 0
                    keys.append(ordered[offsets[i]:offsets[i] + prefix[i]] if new else None)
                    fine.append(points(hashes[offsets[i]:offsets[i + 1]], np.array([0, sizes[i]]), FINE_CELLS).tobytes()
                                if new and _large(sizes[i], percent) else None)
                    seen.add(own)
                yield pd.DataFrame({"_id": part["_id"], "text_key": part["text_key"], "set_id": set_id, "size": sizes,
                                    "point": [p.tobytes() for p in points(hashes, offsets)], "fine": fine, "keys": keys})

    return rows.mapInPandas(
        run, "_id string, text_key long, set_id long, size long, point binary, fine binary, keys array<bigint>")


def _links(met: DataFrame, percent: int, cells: int) -> DataFrame:
    """What ``_meetings`` finds among rows of ``key, set_id, size, point``, as ``key, src, dst``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch])
            key = batch["key"].to_numpy()
            # The last key may go on in the next batch.
            last = int(np.searchsorted(key, key[-1]))
            kept = batch.iloc[last:]
            yield from links(batch.iloc[:last])
        if kept is not None:
            yield from links(kept)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        key = rows["key"].to_numpy()
        again = np.zeros(len(key), dtype=bool)
        again[1:] = key[1:] == key[:-1]
        again[:-1] |= again[1:]
        rows = rows[again]
        if len(rows):
            sizes = rows["size"].to_numpy(np.int64)
            tops = corners(np.frombuffer(b"".join(rows["point"]), dtype=np.uint8).reshape(-1, cells), sizes)
            found = _meetings(key[again], rows["set_id"].to_numpy(), sizes, tops, percent, cells == FINE_CELLS)
            yield pd.DataFrame(found, columns=["key", "src", "dst"])

    return met.repartition("key").sortWithinPartitions("key", "size").mapInPandas(
        run, "key long, src long, dst long").distinct()


def _not_ruled_out(pairs: DataFrame, fine: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` that finer counts, where both have them, leave possible."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = batch["fine_a"].notna() & batch["fine_b"].notna()
            both = batch[known]
            sizes = [both[c].to_numpy(np.int64) for c in ("size_a", "size_b")]
            a, b = (corners(np.frombuffer(b"".join(both[c]), dtype=np.uint8).reshape(-1, FINE_CELLS), n)
                    for c, n in zip(("fine_a", "fine_b"), sizes))
            possible = np.minimum(a, b).sum(1) >= _least_shared(*sizes, percent)
            yield pd.concat([batch[~known], both[possible]])[["src", "dst"]]

    a, b = (fine.select(F.col("set_id").alias(end), F.col("size").alias(f"size_{x}"), F.col("fine").alias(f"fine_{x}"))
            for end, x in (("src", "a"), ("dst", "b")))
    return pairs.join(a, "src", "left").join(b, "dst", "left").mapInPandas(run, "src long, dst long")


def _met(described: DataFrame) -> DataFrame:
    """``key, set_id, size, point`` for the keys at which different sets may meet.

    Most n-grams occur in one set only. They are found by keys alone, so that few points are moved.
    """
    rows = described.where("keys IS NOT NULL")
    shared = rows.select(F.explode("keys").alias("key"), "set_id").groupBy("key").agg(
        F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    filter_ = KeyFilter.build(shared, "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.concatenate([np.zeros(0, np.int64), *batch["keys"]])
            owner = np.repeat(np.arange(len(batch)), batch["keys"].map(len))
            met = filter_.may_hold(keys)
            yield batch[["set_id", "size", "point"]].iloc[owner[met]].assign(key=keys[met])

    return rows.select("set_id", "size", "point", "keys").mapInPandas(run, "key long, set_id long, size long, point binary")


def _candidates(described: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` between sets that may be similar."""
    found = _links(_met(described), percent, CELLS).checkpoint()
    fine = described.where("fine IS NOT NULL").select("set_id", "size", "fine").dropDuplicates(["set_id"])
    pairs = _not_ruled_out(found.where("src <> dst").select("src", "dst"), fine, percent)
    again = found.where("src = dst").join(fine, F.col("src") == F.col("set_id")).select(
        "key", "set_id", "size", F.col("fine").alias("point"))
    return pairs.unionByName(_links(again, percent, FINE_CELLS).select("src", "dst")).distinct()


def _groups(cluster: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The true groups within a part of a cluster: ``set_id`` and ``group``, the smallest of each."""
    cluster = cluster.assign(size=cluster["hashes"].map(len) // 8).sort_values("size", ignore_index=True)
    sets = [np.frombuffer(h, dtype=np.uint64) for h in cluster["hashes"]]
    sizes = cluster["size"].to_numpy(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    tree = CountTree(corners(points(np.concatenate(sets), offsets, FINE_CELLS), sizes), sizes, percent)

    def similar(i: int, j: int) -> bool:
        shared = int((sets[i][np.minimum(np.searchsorted(sets[i], sets[j]), len(sets[i]) - 1)] == sets[j]).sum())
        return shared >= _least_shared(sizes[i], sizes[j], percent)

    ids = cluster["set_id"].to_numpy()
    group = np.arange(len(ids))
    for i, j in link(tree, similar):
        group[group == group[i]] = group[j]
    lowest = pd.Series(ids).groupby(group).transform("min")
    return pd.DataFrame({"set_id": ids, "group": lowest})


def near_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (the smallest id that links of similar texts lead to)
    and ``text_key`` (hash of the text).

    Two texts are linked when they share at least ``percent`` of all their distinct runs of ``k`` words.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("_text"))
    # Parquet compresses the points, unlike a checkpoint, and lets later steps read single columns.
    path = scratch_path(docs.sparkSession, "described-texts")
    _described(rows, k, percent).write.parquet(path)
    described = docs.sparkSession.read.parquet(path)
    clusters = component_edges(_candidates(described, percent))
    clusters = clusters.select(F.col("src").alias("set_id"), F.col("dst").alias("cluster")).unionByName(
        clusters.select(F.col("dst").alias("set_id"), F.col("dst").alias("cluster")).distinct())
    # One text for each set in a cluster.
    wanted = described.join(clusters, "set_id").groupBy("set_id", "cluster").agg(
        F.min("text_key").alias("text_key")).checkpoint()
    filter_ = KeyFilter.build(wanted, "text_key")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[filter_.may_hold(batch["text_key"].to_numpy(np.int64))].drop_duplicates("text_key")
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                hashes, offsets, _ = shingle_sets(_words(part["_text"].tolist()), k)
                yield part[["text_key"]].assign(hashes=[hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])])

    members = rows.select("_text", "text_key").mapInPandas(sets, "text_key long, hashes binary").join(
        wanted, "text_key").dropDuplicates(["set_id"]).select("set_id", "cluster", "hashes")
    found = in_parts(members, clusters, "cluster", "set_id").groupBy("cluster", "part").applyInPandas(
        lambda c: _groups(c, percent), "set_id long, group long")
    # Groups of different parts are one where they share a member.
    groups = component_edges(found.select(F.col("set_id").alias("src"), F.col("group").alias("dst"))).select(
        F.col("src").alias("set_id"), F.col("dst").alias("group"))

    named = described.select(F.col("_id").cast(docs.schema[id_col].dataType).alias("_id"), "set_id", "size", "text_key").join(
        groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")).checkpoint()
    lowest = named.where("size > 0").groupBy("group").agg(F.min("_id").alias("lowest"))
    return named.join(lowest, "group", "left").select(
        F.col("_id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("_id")).alias("component_id"), "text_key")


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group stays: of those with the smallest id any one, and one without an id only if none has one.

    Texts without words stay.
    """
    # Numbers hold only for one written copy; ids may be missing or repeated. Parquet compresses the texts, unlike a
    # checkpoint, and lets later steps read single columns.
    path = scratch_path(docs.sparkSession, "numbered-texts")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_groups(rows, k, percent, "_row", text_col).select("_row", "component_id")
    place = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "_row")
    first = groups.join(rows.select("_row", id_col), "_row").groupBy("component_id").agg(
        F.min(place).alias("first"))
    others = groups.join(first, "component_id").where("_row <> first._row").select("_row").checkpoint()
    return drop_keys(rows, others, "_row").drop("_row")
