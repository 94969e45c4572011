"""Compress vectors to one byte per part, with codebooks learned from all vectors.

Vectors are scaled to integers and cut into equal consecutive parts. The codebook
of a part position holds typical parts; a vector's code names the nearest entry
of each. In every round all parts are assigned, and each entry becomes the mean of
its parts, rounded down. All arithmetic is on integers, so the result doesn't depend
on how the rows are spread.

Nearest entries are found by equal-average search: for two parts of ``d``
components whose sums differ by ``g``, the squared distance is at least ``g * g / d``.
Entries are sorted by their sum, and the search moves outward from the part's own
sum until that bound strictly exceeds the best distance so far.

Vectors that are missing or empty, or that hold a missing or non-finite component,
are left out; so are those of another length than the vector of the smallest id.
Components beyond ``LARGEST`` count as that. Where the length is no multiple of the
number of parts, the first parts are one longer; a vector has no more parts than components. Rows with equal ids are each coded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# In scaled units; keeps sums of squares within 64 bits.
LARGEST = 1 << 24

# Per part position, the entries as rows of integers.
Codebooks = list[np.ndarray]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest entry of each part; of equally near ones the first."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[order]
    sums, own = entries.sum(axis=1), parts.sum(axis=1)
    last = len(order) - 1
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), dtype=np.int64)
    rows = np.arange(len(parts))
    while True:
        lo, hi = below[rows], above[rows]
        down = np.where(lo >= 0, own[rows] - sums[lo], np.inf)
        up = np.where(hi <= last, sums[np.minimum(hi, last)] - own[rows], np.inf)
        gap = np.minimum(down, up)
        # The margin covers rounding of very large values; it can only make the search longer.
        on = gap * gap / parts.shape[1] <= best[rows] * (1 + 1e-12)
        if not on.any():
            return index, best
        rows, down = rows[on], (down <= up)[on]
        at = np.where(down, lo[on], hi[on])
        distance = ((parts[rows] - entries[at]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], order[at][better]
        below[rows[down]] -= 1
        above[rows[~down]] += 1


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part position: the batch's parts, the nearest entries and the distances to them."""
    vectors = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    vectors = vectors.reshape(batch.num_rows, -1)
    ends = np.cumsum([book.shape[1] for book in books])
    for parts, book in zip(np.split(vectors, ends[:-1], axis=1), books):
        yield parts, *nearest(parts, book)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Usable rows with the columns ``_id``, ``_vector`` (scaled integers) and ``others``, written once."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where((F.size(vector_col) > 0) & usable).select(
        F.col(id_col).alias("_id"), whole.alias("_vector"), *others).checkpoint()


def learn(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of the vectors, starting from those of the smallest ids; entries that no part is nearest to stay."""
    start = [r["_vector"] for r in whole.orderBy("_id", "_vector").select("_vector").limit(1).collect()]
    if not start:
        return []
    alike = whole.where(F.size("_vector") == len(start[0]))
    start = [r["_vector"] for r in alike.orderBy("_id", "_vector").select("_vector").limit(entries).collect()]
    books = np.array_split(np.array(start, dtype=np.int64), min(parts, len(start[0])), axis=1)
    for _ in range(rounds):
        sums = alike.select("_vector").mapInArrow(_part_sums(books), "part int, entry int, component int, total long")
        found = sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).toPandas()
        tables = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]
        for part, rows in found.groupby("part"):
            tables[part][rows["entry"], rows["component"]] = rows["total"]
        # The last column counts the parts.
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), book) for t, book in zip(tables, books)]
    return books


def _part_sums(books: Codebooks):
    """Sums of the components of the parts nearest to each entry, and their number, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]
        for batch in batches:
            for table, (parts, index, _) in zip(tables, _assigned(batch, books)):
                np.add.at(table, index, np.column_stack([parts, np.ones(len(parts), dtype=np.int64)]))
        for part, table in enumerate(tables):
            entry, component = np.nonzero(table)
            if len(entry):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(entry), part, np.int32)), pa.array(entry.astype(np.int32)),
                     pa.array(component.astype(np.int32)), pa.array(table[entry, component])],
                    ["part", "entry", "component", "total"])

    return run


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``whole`` with ``code`` (two hex digits for each part) and ``error`` (squared distance) instead of ``_vector``."""
    others = [f for f in whole.schema.fields if f.name != "_vector"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["code string", "error long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [(index, distance) for _, index, distance in _assigned(batch, books)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            codes = [digits[i:i + width] for i in range(0, len(digits), width)]
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array(codes), pa.array(errors)],
                [*[f.name for f in others], "code", "error"])

    length = sum(book.shape[1] for book in books)
    return whole.where(F.size("_vector") == length).mapInArrow(run, schema)


def decode(books: Codebooks, code: str = "code") -> Column:
    """The vector that a code stands for."""
    return F.concat(*[
        F.element_at(F.lit((book / SCALE).tolist()), F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int") + 1)
        for i, book in enumerate(books)])


def written(books: Codebooks) -> str:
    """All components in decimal, by part, entry and position."""
    return ",".join(str(x) for book in books for x in book.ravel().tolist())
