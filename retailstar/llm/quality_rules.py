"""Rule ledger: evaluate each quality rule once, keep its outcome as one bit.

``measure`` takes the measurements of every text, ``ledger`` adds a 64-bit
mask with one bit per failed rule. Policies are named sets of rules; applying
one, or comparing many, needs only bitwise operations on the ledger, never the
texts again.

A missing or empty text has all measurements 0. Rows are judged one by one:
missing ids and repeated rows stay as they are, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.rows import id_and_text, restore_id
from retailstar.llm.words import SPACED, chunks, find_words, grams, mix, per_text

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A test that a text fails when ``fails`` holds (SQL over the measurements)."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of the rules in force: a text is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...]


# The position of a rule is its bit: add new rules at the end only.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 3 AND 40 * n_dup_lines > n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_upper > word_chars"),
    Rule("many_marks", "2 * n_marks > n_words"),
)
BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
DEFAULT_POLICY = Policy("2", tuple(r.name for r in RULES))


def _count_bytes(raw: np.ndarray, at: np.ndarray, wanted: bytes | np.ndarray) -> np.ndarray:
    if isinstance(wanted, bytes):
        table = np.zeros(256, dtype=bool)
        table[list(wanted)] = True
        wanted = table
    sums = np.concatenate([[0], np.cumsum(wanted[raw])])
    return sums[at[1:]] - sums[at[:-1]]


def _repeated_lines(text: str | None) -> int:
    if not isinstance(text, str):
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure_texts(texts: Sequence[str | None]) -> pd.DataFrame:
    """Measurements of each text; words lie between ASCII white space."""
    words = find_words(texts)
    raw, at = np.frombuffer(words.data, dtype=np.uint8), words.text_starts
    starts_character = SPACED.copy()
    starts_character[0x80:0xC0] = False
    hashes, first = grams(words, WINDOW)
    repeated = np.zeros(len(words.hashes), dtype=bool)
    if len(hashes):
        own = hashes ^ mix(words.text_index()[first].astype(np.uint64) + np.uint64(1))
        _, inverse, n = np.unique(own, return_inverse=True, return_counts=True)
        again = first[n[inverse] > 1]
        for j in range(WINDOW):
            repeated[again + j] = True
    return pd.DataFrame({
        "n_words": np.diff(words.offsets),
        "word_chars": _count_bytes(raw, at, starts_character),
        "n_symbols": _count_bytes(raw, at, SYMBOLS),
        "n_upper": _count_bytes(raw, at, bytes(range(ord("A"), ord("Z") + 1))),
        "n_marks": _count_bytes(raw, at, b"!?"),
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": per_text(words, repeated),
    }).astype("int64")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and measurements of every row's whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in chunks(batch["_text"]):
                part = batch.iloc[lo:hi].reset_index(drop=True)
                out = measure_texts(part["_text"].tolist())
                out.insert(0, "_id", part["_id"])
                yield out

    schema = "_id string, " + ", ".join(f"{m} long" for m in MEASURES)
    return restore_id(id_and_text(docs, id_col, text_col).mapInPandas(run, schema), docs, id_col)


def mask_of(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def ledger(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed_rules``: bit ``i`` is set when a row fails rule ``i``."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def fails(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy, rules)).cast("long")) != 0


def ablations(entries: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each policy and rule: rows failing it, and rows kept if it alone were dropped.

    Columns ``version, rule, n_failed, n_failed_only``. The ledger is first
    counted per mask, so the rest works on at most one row per distinct mask.
    """
    spark = entries.sparkSession
    cases = [(p.version, name, mask_of(p, rules), mask_of(Policy("", (name,)), rules))
             for p in policies for name in p.rules]
    listed = F.array(*[F.struct(F.lit(v).alias("version"), F.lit(r).alias("rule"),
                                F.lit(m).cast("long").alias("mask"), F.lit(b).cast("long").alias("bit"))
                       for v, r, m, b in cases])
    if not cases:
        return spark.createDataFrame([], "version string, rule string, n_failed long, n_failed_only long")
    failed = F.col("failed_rules")
    return (
        entries.groupBy("failed_rules").count()
        .select("failed_rules", "count", F.inline(listed))
        .groupBy("version", "rule")
        .agg(F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(failed.bitwiseAND(F.col("mask")) == F.col("bit"), F.col("count")).otherwise(0))
             .alias("n_failed_only"))
    )
