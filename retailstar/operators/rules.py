"""Declarative record validation with a reject log.

A :class:`CleaningSpec` describes one source: its raw text columns, the
typed and normalised columns derived from them, an ordered list of rules
and a deduplication key. :func:`tag_records` evaluates it in one pass and
returns every input record once, tagged with the first rule it fails (or
NULL when it is kept). Clean rows and rejected rows are two filters of that
one tagged frame, so they always reconcile.

Keep-first deduplication is skew-proof: the first record of every key is
found within stretches of the record order and then among these, and flags are
joined back on the unique record order key, never on the possibly hot
deduplication key. One key holding a third of all rows therefore neither
lands in a single task nor needs a window over the whole group. This work is
always spread over ``spark.sql.shuffle.partitions`` tasks: adaptive execution
would merge them by their compressed size, which says little about the memory
that so many keys take. The first order keys are stored as bits, ``SPAN``
neighbours in one number: the join hashes only these numbers, so it takes little
memory and the wide records are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import apply_null_tokens

ORD = "_ord"
# Order keys in one number of 64 bits, and the binary digits that tell them apart.
SPAN, DIGITS = 64, 6
# Binary digits of an order key within its stretch: about a million records.
STRETCH_DIGITS = 20


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``fails`` is true for a record that breaks it.

    ``reason`` is the human-readable log text; ``None`` marks a silent rule
    whose records are dropped without being logged.
    """

    code: str
    fails: Column
    reason: Column | None = None

    @property
    def logged(self) -> bool:
        return self.reason is not None


@dataclass(frozen=True)
class Dedup:
    """Keep the first record (smallest order key) per ``key`` among valid rows.

    With ``nulls_equal`` all NULL keys form one group; otherwise records with
    a NULL key are never duplicates.
    """

    key: str
    code: str = "duplicate_key"
    reason: Column | None = None
    nulls_equal: bool = True

    @property
    def logged(self) -> bool:
        return self.reason is not None


@dataclass(frozen=True)
class CleaningSpec:
    """How one source is cleaned.

    ``derive`` maps output names to expressions over the raw columns (after
    null tokens when ``null_tokens`` is set); rules and the dedup key may use
    raw names and derived names prefixed by ``v_``. ``typed`` lists
    (raw, derived) pairs whose derived value must not be NULL when the raw
    text is present; a kept record breaking that carries ``_bad = true``.
    """

    source: str
    id_column: str
    raw_columns: Sequence[str]
    derive: dict[str, Column]
    rules: Sequence[Rule]
    dedup: Dedup
    output: Sequence[str]
    null_tokens: bool = True
    typed: Sequence[tuple[str, str]] = field(default_factory=tuple)

    @property
    def silent_codes(self) -> list[str]:
        codes = [r.code for r in self.rules if not r.logged]
        if not self.dedup.logged:
            codes.append(self.dedup.code)
        return codes


def _first_failure(rules: Sequence[Rule]) -> tuple[Column, Column]:
    code = reason = None
    for r in rules:
        cond = F.coalesce(r.fails, F.lit(False))
        text = r.reason if r.reason is not None else F.lit(None).cast("string")
        code = F.when(cond, F.lit(r.code)) if code is None else code.when(cond, F.lit(r.code))
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    if code is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return code, reason


def _ruled(df: DataFrame, spec: CleaningSpec, order_col: str, passthrough: Sequence[str]) -> DataFrame:
    """Raw columns after null tokens, derived ``v_`` columns, ``_code``, ``_reason``, ``_bad``."""
    tok = apply_null_tokens if spec.null_tokens else (lambda c: F.col(c))
    raw = df.select(
        F.col(order_col).alias(ORD),
        *[tok(c).alias(c) for c in spec.raw_columns],
        *[F.col(c) for c in passthrough],
    )
    derived = raw.select("*", *[e.alias(f"v_{n}") for n, e in spec.derive.items()])

    code, reason = _first_failure(spec.rules)
    bad = F.lit(False)
    for raw_name, derived_name in spec.typed:
        bad = bad | (F.col(raw_name).isNotNull() & F.col(f"v_{derived_name}").isNull())
    ruled = derived.select("*", code.alias("_code"), reason.alias("_reason"), bad.alias("_bad"))
    return ruled


def _bit(order: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), order.bitwiseAND(F.lit(SPAN - 1)).cast("int"))


def _firsts(valid: DataFrame, key: Column, dedup_order: Sequence[str]) -> tuple[DataFrame, Column, Column]:
    """The first record of every key, as bits; how a record finds its number, and whether its bit is set there."""
    rank = F.struct(*[F.col(c) for c in dedup_order], F.col(ORD)) if dedup_order else F.col(ORD)
    lowest = valid.select(key.alias("_k"), F.shiftright(F.col(ORD).cast("bigint"), STRETCH_DIGITS).alias("_stretch"),
                          rank.alias("_lowest"))
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By stretches first, so that no task gets all records of a frequent key.
    for by in (["_k", "_stretch"], ["_k"]):
        lowest = lowest.repartition(tasks, *by).groupBy(*by).agg(F.min("_lowest").alias("_lowest"))
    first = (F.col("_lowest")[ORD] if dedup_order else F.col("_lowest")).cast("bigint")
    spans = lowest.select(F.shiftright(first, DIGITS).alias("_span"), _bit(first).alias("_bits"))
    bits = spans.repartition(tasks, "_span").groupBy("_span").agg(F.bit_or("_bits").alias("_bits"))
    order = F.col(ORD).cast("bigint")
    return (bits.hint("shuffle_hash"), F.shiftright(order, DIGITS) == F.col("_span"),
            F.col("_bits").bitwiseAND(_bit(order)) != 0)


def tag_records(
    df: DataFrame,
    spec: CleaningSpec,
    order_col: str = "rec_no",
    passthrough: Sequence[str] = (),
    dedup_order: Sequence[str] = (),
) -> DataFrame:
    """Tag every record of ``df`` with its outcome under ``spec``.

    Output columns: ``order_col``, ``record_id`` (the id text after null
    tokens), the ``spec.output`` columns, ``reason_code`` and ``reason``
    (NULL for kept records), ``logged`` (NULL for kept records), ``_bad``
    and the ``passthrough`` columns unchanged. ``dedup_order`` names
    columns that decide "first" before the order column (for example an
    arrival time); the order column breaks ties and must hold unique integers.
    """
    ruled = _ruled(df, spec, order_col, passthrough)

    key = F.col(spec.dedup.key)
    candidates = ruled.where(F.col("_code").isNull())
    if not spec.dedup.nulls_equal:
        candidates = candidates.where(key.isNotNull())
    firsts, same_span, is_first = _firsts(candidates, key, dedup_order)
    joined = ruled.join(firsts, same_span, "left")

    in_scope = F.lit(True) if spec.dedup.nulls_equal else key.isNotNull()
    dup = F.col("_code").isNull() & ~F.coalesce(is_first, F.lit(False)) & in_scope
    dup_reason = spec.dedup.reason if spec.dedup.reason is not None else F.lit(None).cast("string")
    final_code = F.when(dup, F.lit(spec.dedup.code)).otherwise(F.col("_code"))
    final_reason = F.when(dup, dup_reason).otherwise(F.col("_reason"))
    silent = spec.silent_codes
    logged = F.when(final_code.isNotNull(), ~final_code.isin(*silent) if silent else F.lit(True))

    return joined.select(
        F.col(ORD).alias(order_col),
        F.col(spec.id_column).alias("record_id"),
        *[F.col(f"v_{n}").alias(n) for n in spec.output],
        final_code.alias("reason_code"),
        final_reason.alias("reason"),
        logged.alias("logged"),
        F.col("_bad"),
        *[F.col(c) for c in passthrough],
    )


def tag_by_rules(df: DataFrame, spec: CleaningSpec, order_col: str = "rec_no",
                 passthrough: Sequence[str] = ()) -> DataFrame:
    """As :func:`tag_records`, but without deduplication, so that streams can be tagged too."""
    silent = [r.code for r in spec.rules if not r.logged]
    logged = F.when(F.col("_code").isNotNull(), ~F.col("_code").isin(*silent) if silent else F.lit(True))
    return _ruled(df, spec, order_col, passthrough).select(
        F.col(ORD).alias(order_col),
        F.col(spec.id_column).alias("record_id"),
        *[F.col(f"v_{n}").alias(n) for n in spec.output],
        F.col("_code").alias("reason_code"),
        F.col("_reason").alias("reason"),
        logged.alias("logged"),
        F.col("_bad"),
        *[F.col(c) for c in passthrough],
    )


def kept_rows(tagged: DataFrame, spec: CleaningSpec, order_col: str = "rec_no") -> DataFrame:
    """The clean records of a tagged frame, with the spec's output columns."""
    return tagged.where(F.col("reason_code").isNull()).select(order_col, *spec.output)


def rejected_rows(tagged: DataFrame, spec: CleaningSpec, order_col: str = "rec_no",
                  passthrough: Sequence[str] = ()) -> DataFrame:
    """The rejected records of a tagged frame in reject-log shape, with the ``passthrough`` columns."""
    return tagged.where(F.col("reason_code").isNotNull()).select(
        F.lit(spec.source).alias("source"),
        F.col(order_col).cast("bigint").alias("rec_no"),
        F.col("record_id").cast("string").alias("record_id"),
        "reason_code",
        "reason",
        "logged",
        *passthrough,
    )


Derivation = Callable[[], CleaningSpec]


def clean_records(
    df: DataFrame,
    spec: CleaningSpec,
    order_col: str = "rec_no",
    passthrough: Sequence[str] = (),
    dedup_order: Sequence[str] = (),
    internal: bool = False,
) -> DataFrame:
    """Only the kept records of ``df`` under ``spec``.

    Equal to the kept rows of :func:`tag_records` without building the
    duplicates: valid records are semi-joined, on their unique order key,
    to the first order key of each deduplication key. The first keys come
    from hash aggregations of narrow columns, and unused columns are pruned
    all the way to the scan. With ``internal`` the ``_bad`` flag and
    ``record_id`` are kept for the warehouse key check.
    """
    ruled = _ruled(df, spec, order_col, passthrough)
    valid = ruled.where(F.col("_code").isNull())
    cols = [F.col(ORD).alias(order_col), *[F.col(f"v_{n}").alias(n) for n in spec.output]]
    if internal:
        cols += [F.col("_bad"), F.col(spec.id_column).alias("record_id")]
    cols += [F.col(c) for c in passthrough]
    key = F.col(spec.dedup.key)
    keyed = valid if spec.dedup.nulls_equal else valid.where(key.isNotNull())
    firsts, same_span, is_first = _firsts(keyed, key, dedup_order)
    kept = keyed.join(firsts, same_span & is_first, "left_semi").select(*cols)
    if spec.dedup.nulls_equal:
        return kept
    return kept.unionByName(valid.where(key.isNull()).select(*cols))
