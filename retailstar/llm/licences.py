"""Licence scan by digests of canonical text.

A text and a known licence match when their canonical forms are equal: lower
case, copyright statements left out, punctuation and white space reduced to
single blanks, and equivalent spellings unified. Looked up by the SHA-256 digest
of that form are the whole document, each of its lines, and every run of up to
``PARAGRAPHS`` neighbouring paragraphs, so that a licence is also found inside a
longer document and however its lines are wrapped. A scan is one hash join
however many licences are known.

A copyright statement runs from the start of a line to the first word that opens
a notice (``OPENINGS``), or to the end of the line. What follows it starts a new
paragraph.

Missing and empty texts match nothing. Every row gives one row, also for
missing or repeated ids; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.licence_texts import KNOWN

# The longest known text has five paragraphs; its last one is sometimes cut in two.
PARAGRAPHS = 6

# Words that end a copyright statement on the same line.
OPENINGS = ("licen[cs]ed", "released", "distributed", "available", "permission", "redistribution",
            "this (?:work|software|program|library|file|code|source)", "published", "subject to", "under the")
STATEMENT = (
    r"(?m)^[^\p{L}\n]*(?:copyright\b(?!\s+(?:notice|owner|holder|law))|©|\(c\)(?=[^\n]*\b(?:19|20)\d\d\b))"
    rf"[^\n]*?(?:$|(?=\b(?:{'|'.join(OPENINGS)})\b))"
)

# Equivalent spellings, as whole words of the text without punctuation.
SPELLINGS = (
    (r"\blicen[cs](e[ds]?|ing)\b", "licens$1"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\b(?:copyright holders?|regents)\b", "copyright owner"),
    (r"\bneither the names? of .{1,200}? nor the names of (?:its|their) contributors\b", "no contributor name"),
    (r"\b(?:[0-9]|[a-d]) (?=redistributions |no contributor name)", ""),
    (r"\bhttps ", "http "),
    (r"\b(?:version|ver|v) ?(?=[0-9])", "version "),
    (r"\b(?:this work is|this software is|released|distributed|available) (?=licensed |under )", ""),
    (r"\blicensed (?=under )", ""),
)

# Every known text holds one of these. Texts without them are not searched.
MENTIONS = ("licen", "copyright", "creative commons", "(c)", "©")


def _speaks(low: Column) -> Column:
    return reduce(or_, [low.contains(word) for word in MENTIONS])


def _plain(low: Column) -> Column:
    return F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))


def _usual(low: Column) -> Column:
    return reduce(lambda text, pair: F.regexp_replace(text, *pair), SPELLINGS, _plain(low))


def canonical(text: Column) -> Column:
    """The form in which two spellings of one licence text are equal."""
    return _usual(F.regexp_replace(F.lower(text), STATEMENT, "\n\n"))


def digests(spark: SparkSession, known: Iterable[tuple[str, str]] = KNOWN) -> DataFrame:
    """``digest, n_chars, licence`` of known licence texts; the first identifier in order wins a tie.

    Texts without words, or without any of ``MENTIONS``, can't be found and raise an error.
    """
    known = list(known)
    for licence, text in known:
        if not any(word in text.lower() for word in MENTIONS):
            raise ValueError(f"a text of {licence} mentions neither licence nor copyright")
    rows = spark.createDataFrame(known, "licence string, text string").select("licence", canonical(F.col("text")).alias("text"))
    return rows.groupBy(F.sha2("text", 256).alias("digest"), F.length("text").alias("n_chars")).agg(
        F.min("licence").alias("licence"))


def scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, digest of the whole text, and the sorted licences it states.

    ``known`` is as from :func:`digests`.
    """
    # One number per known text at most: only pieces of such lengths are hashed.
    lengths = sorted(r[0] for r in known.select("n_chars").distinct().collect())

    def fitting(pieces: Column) -> Column:
        return F.filter(pieces, lambda piece: F.length(piece).isin(lengths))

    def runs(paragraphs: Column) -> Column:
        sizes = F.array(*[F.lit(n) for n in range(1, PARAGRAPHS + 1)])
        return F.flatten(F.transform(paragraphs, lambda _, at: fitting(
            F.transform(sizes, lambda n: F.array_join(F.slice(paragraphs, at + 1, n), " ")))))

    low = docs.select(F.col(id_col).alias("_id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("_text"),
                      F.monotonically_increasing_id().alias("_row"))
    bare = low.select("_id", "_row", _speaks(F.col("_text")).alias("_speaks"), "_text").withColumn(
        "_text", F.when(F.col("_speaks"), F.regexp_replace("_text", STATEMENT, "\n\n")).otherwise(F.col("_text")))
    split = bare.select(
        "_id", "_row",
        F.when(F.col("_speaks"), _usual(F.col("_text"))).otherwise(_plain(F.col("_text"))).alias("_whole"),
        F.when(F.col("_speaks"), F.transform(F.split("_text", "\n"), _usual)).alias("_lines"),
        F.when(F.col("_speaks"), F.filter(F.transform(F.split("_text", r"\n[^\p{L}\p{N}\n]*\n"), _usual),
                                          lambda p: p != "")).alias("_paragraphs"))
    pieces = split.select(
        "_id", "_row", F.sha2("_whole", 256).alias("text_digest"),
        F.explode_outer(F.concat(fitting(F.array("_whole")), fitting(F.col("_lines")), runs(F.col("_paragraphs"))))
        .alias("_piece"))
    found = pieces.withColumn("digest", F.sha2("_piece", 256)).join(known.select("digest", "licence"), "digest", "left")
    return (
        found.groupBy("_row", "_id", "text_digest")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences"))
        .select(F.col("_id").alias(id_col), "text_digest", "licences")
    )
