"""How the sources of each language differ in their choice of words.

Every task folds whole documents into stripes: for each term of a language, in how
many documents of each source it stands and how often. A stripe leaves a task once,
or once more whenever the task's table of stripes is full, so even the commonest
term makes few rows. Stripes of one term meet sorted and are added up; merged ones
hold all that a term contributes to the differences between sources.

A language keeps the terms that stand in enough of its documents. A source uses a
term with the share ``1 + floor(UNIT * (count + SMOOTHING) / (N + SMOOTHING * V))``:
``N`` is the number of kept terms in its texts, ``V`` that of different ones in the
language. Two sources differ by the sum of the differences between their shares.

Missing texts, languages and sources count as empty ones. A source without terms
still has its (even) shares. Repeated rows count once each. Terms are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.llm.words import LETTERS, chunks, find_words

LEAST_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 10**9
TOP_TERMS = 50

# Counts that a task holds before it adds them up, and again before it lets go of its stripes.
FULL = 1 << 21
# Shares that are compared at a time.
CELLS = 1 << 20

_COUNTS = ["source", "docs", "count"]
_STRIPE = "lang int, word long, term string, source array<int>, docs array<bigint>, count array<bigint>"


class Sources(NamedTuple):
    """All pairs of language and source that occur, in order; a source's number is its place here."""

    names: list[tuple[str, str]]
    langs: list[str]

    @classmethod
    def of(cls, docs: DataFrame) -> Sources:
        """One row per source is read: the result itself has a row for every two of them."""
        names = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
        return cls(names, sorted({lang for lang, _ in names}))

    def lang(self) -> np.ndarray:
        """The number of each source's language."""
        number = {lang: i for i, lang in enumerate(self.langs)}
        return np.array([number[lang] for lang, _ in self.names], dtype=np.int32)


def _added_up(entries: pa.Table) -> pa.Table:
    keys = ["lang", "word", "source"]
    table = entries.group_by(keys, use_threads=False).aggregate([("docs", "sum"), ("count", "sum")])
    return table.select([*keys, "docs_sum", "count_sum"]).rename_columns([*keys, "docs", "count"])


def _stripes(entries: pa.Table, terms: dict[int, str]) -> Iterator[pa.RecordBatch]:
    """One row per language and term, from one row per term and source."""
    if not entries.num_rows:
        return
    entries = entries.sort_by([("lang", "ascending"), ("word", "ascending")])
    lang, word = entries["lang"].to_numpy(), entries["word"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (lang[1:] != lang[:-1]) | (word[1:] != word[:-1])]))
    offsets = pa.array(np.append(first, len(lang)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, entries[c].combine_chunks()) for c in _COUNTS]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(lang[first]), pa.array(word[first]), pa.array([terms[w] for w in word[first].tolist()]), *lists],
        ["lang", "word", "term", *_COUNTS])
    for at in range(0, batch.num_rows, 10_000):
        yield batch.slice(at, 10_000)


def _entries(batch: pa.RecordBatch) -> pa.Table:
    """One row per term and source."""
    sizes = pc.list_value_length(batch.column("source")).to_numpy(zero_copy_only=False)
    repeated = {c: np.repeat(batch.column(c).to_numpy(), sizes) for c in ("lang", "word")}
    return pa.table(repeated | {c: batch.column(c).flatten() for c in _COUNTS})


def _counted(texts: list[str | None], source: np.ndarray, lang: np.ndarray, terms: dict[int, str]) -> pa.Table:
    """Counts of the terms in a batch of texts; new terms are added to ``terms``."""
    words = find_words(texts, LETTERS, fold_case=True)
    hashes = words.hashes.view(np.int64)
    found = pa.table({"text": words.text_index(), "word": hashes, "at": np.arange(len(hashes))})
    found = found.group_by(["text", "word"], use_threads=False).aggregate([("at", "min"), ("at", "count")])
    places = found.group_by("word", use_threads=False).aggregate([("at_min", "min")])
    for word, at in zip(places["word"].to_pylist(), places["at_min_min"].to_pylist()):
        if word not in terms:
            terms[word] = words.data[words.starts[at]:words.ends[at]].lower().decode("utf-8")
    of = source[found["text"].to_numpy()]
    return _added_up(pa.table({
        "lang": lang[of], "word": found["word"], "source": of, "docs": np.ones(len(of), dtype=np.int64),
        "count": found["at_count"]}))


def _fold(sources: Sources):
    """Documents to stripes."""
    lang, number = sources.lang(), {name: i for i, name in enumerate(sources.names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[int, str] = {}
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            source = np.array([number[name] for name in names], dtype=np.int32)
            for lo, hi in chunks(texts):
                held.append(_counted(texts[lo:hi], source[lo:hi], lang, terms))
                size += held[-1].num_rows
                if size > FULL:
                    held = [_added_up(pa.concat_tables(held))]
                    size = held[0].num_rows
                    if size > FULL // 2:
                        yield from _stripes(held[0], terms)
                        terms, held, size = {}, [], 0
        if held:
            yield from _stripes(_added_up(pa.concat_tables(held)), terms)

    return run


def _merge(least: int):
    """Stripes sorted by term to one for each term that stands in enough documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[int, str] = {}
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            terms.update(zip(batch.column("word").to_pylist(), batch.column("term").to_pylist()))
            entries = _entries(batch)
            entries = _added_up(pa.concat_tables([held, entries]) if held else entries)
            # More stripes of the last term may follow.
            last = {c: batch.column(c)[-1] for c in ("lang", "word")}
            open_ = pc.and_(pc.equal(entries["lang"], last["lang"]), pc.equal(entries["word"], last["word"]))
            yield from _frequent(entries.filter(pc.invert(open_)), terms, least)
            held = entries.filter(open_)
            terms = {last["word"].as_py(): terms[last["word"].as_py()]}
        if held:
            yield from _frequent(held, terms, least)

    return run


def _frequent(entries: pa.Table, terms: dict[int, str], least: int) -> Iterator[pa.RecordBatch]:
    for stripes in _stripes(entries, terms):
        docs = np.add.reduceat(stripes.column("docs").flatten().to_numpy(), _starts(stripes))
        yield stripes.filter(pa.array(docs >= least))


def _starts(stripes: pa.RecordBatch) -> np.ndarray:
    sizes = pc.list_value_length(stripes.column("source")).to_numpy(zero_copy_only=False)
    return np.cumsum(sizes) - sizes


def term_stripes(docs: DataFrame, sources: Sources, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, word, term`` and the counts in each source, for the terms that each language keeps."""
    partial = docs.select("lang", "source", "text").mapInArrow(_fold(sources), _STRIPE)
    return partial.repartition("lang", "word").sortWithinPartitions("lang", "word").mapInArrow(_merge(least), _STRIPE)


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(UNIT * (count + SMOOTHING) / total)`` exactly, digit by digit, since the product may exceed 64 bits."""
    value, rest = np.int64(0), count + SMOOTHING
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + digits
    return value + 1


def _differences(sources: Sources, used: np.ndarray, kept: np.ndarray, top: int):
    """Merged stripes to what they add to the difference of two sources, and the terms that a source prefers.

    ``used`` has the number of kept terms in each source's texts, ``kept`` that of different ones in each language.
    """
    langs = sources.lang()

    def compared(lang: int, stripes: pa.RecordBatch) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
        own = np.flatnonzero(langs == lang)
        count = np.zeros((stripes.num_rows, len(own)), dtype=np.int64)
        sizes = pc.list_value_length(stripes.column("source")).to_numpy(zero_copy_only=False)
        column = np.searchsorted(own, stripes.column("source").flatten().to_numpy())
        count[np.repeat(np.arange(len(sizes)), sizes), column] = stripes.column("count").flatten().to_numpy()
        share = shares(count, used[own] + SMOOTHING * kept[lang])
        whole = shares(count.sum(axis=1), used[own].sum() + SMOOTHING * kept[lang])
        names = np.array([sources.names[s][1] for s in own], dtype=object)
        terms = np.array(stripes.column("term").to_pylist(), dtype=object)
        for i, source in enumerate(own):
            others = np.arange(len(own)) != i
            yield source, "pair", names[others], np.abs(share - share[:, i:i + 1]).sum(axis=0)[others]
            more = share[:, i] - whole
            liked = np.flatnonzero((count[:, i] > 0) & (more > 0))
            if len(liked) > top:
                # All that tie with the last one stay; the final ranking decides between them.
                liked = liked[more[liked] >= np.partition(more[liked], -top)[-top]]
            yield source, "term", terms[liked], more[liked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in np.unique(batch.column("lang").to_numpy()):
                stripes = batch.filter(pc.equal(batch.column("lang"), pa.scalar(lang, pa.int32())))
                step = max(1, CELLS // int((langs == lang).sum()))
                for at in range(0, stripes.num_rows, step):
                    for source, part, items, values in compared(lang, stripes.slice(at, step)):
                        n = len(items)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([sources.names[source][0]] * n, pa.string()),
                             pa.array([sources.names[source][1]] * n, pa.string()), pa.array([part] * n, pa.string()),
                             pa.array(items, pa.string()), pa.array(values, pa.int64())],
                            ["lang", "source", "part", "item", "value"])

    return run


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: how far every other source differs, and the terms used more than in the whole language.

    ``part`` is ``pair`` or ``term``, ``item`` the other source or the term, ``value`` the difference
    in shares, and ``rank`` counts from the largest, equal ones by item. Only ``top`` terms are listed.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = Sources.of(texts)
    stripes = term_stripes(texts, sources, least).checkpoint()
    used, kept = np.zeros(len(sources.names), dtype=np.int64), np.zeros(len(sources.langs), dtype=np.int64)
    counts = stripes.select(F.explode(F.arrays_zip("source", "count")).alias("c")).groupBy("c.source").agg(F.sum("c.count").alias("n"))
    for r in counts.collect():
        used[r["source"]] = r["n"]
    for r in stripes.groupBy("lang").count().collect():
        kept[r["lang"]] = r["count"]

    found = stripes.mapInArrow(_differences(sources, used, kept, top),
                               "lang string, source string, part string, item string, value long")
    groups = texts.select("lang", "source").distinct()
    # Sources of a language without terms are equally far from each other.
    even = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = found.where("part = 'pair'").unionByName(even).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, found.where("part = 'term'"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
