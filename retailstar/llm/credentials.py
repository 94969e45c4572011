"""Secret scan that links the parts of a credential.

Some patterns are strong enough alone: a value assigned to a word such as
``password``, an access key identifier, a long hexadecimal run. Others are weak:
a login name, an endpoint, a value after ``pwd``. Weak candidates are reported
only where a complementary part stands within ``SCOPE`` characters: a secret
beside an identifier or endpoint, and the other way round. The parts are
linked by an interval join on blocks of the text, so the work per candidate is
bounded by what fits around it.

Offsets count code points; ends are exclusive. The secrets themselves are
never written, only where they are. Missing texts count as empty. Every row
gives one row, also for missing or repeated ids; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Distance in code points within which the parts of one credential lie.
SCOPE = 200


@dataclass(frozen=True)
class Kind:
    """A pattern; its match counts when ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    secret: bool
    least: int
    group: int = 0
    weak: bool = False


_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
KINDS = (
    Kind("assign", r"((?i:password|passwd|secret|token|api_?key))" + _GIVEN + "([A-Za-z0-9+/_.=-]+)", True, 12, 2),
    Kind("access", r"AKIA[A-Z0-9]+", False, 18),
    # A run of 16 or more is found as such, without listing every shorter one.
    Kind("hex", r"[0-9a-f]{16,}", True, 16),
    Kind("phrase", r"\b(?i:pwd|pass|passphrase|credentials?|private_?key)" + _GIVEN + r"([^\s\"',;]+)", True, 6, 1, True),
    Kind("login", r"\b(?i:user(?:_?name)?|login|client_?id|account)" + _GIVEN + "([A-Za-z0-9@._+-]+)", False, 3, 1, True),
    Kind("endpoint", r"\b(?:https?|jdbc:[a-z]+|ftp|ssh|s3)://[^\s\"'<>]+", False, 12, 0, True),
)
STRONG = tuple(k.name for k in KINDS if not k.weak)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind: ``gap`` (code points since the match before), ``size`` and whether it counts."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda m: F.struct(
        F.length(m).alias("size"),
        (F.length(F.regexp_extract(m, kind.pattern, kind.group)) >= kind.least).alias("counts")))
    listed = F.zip_with(gaps, found, lambda gap, m: F.struct(
        F.lit(number).alias("kind"), gap.alias("gap"), m["size"].alias("size"), m["counts"].alias("counts")))
    # The text after the last match is a gap without a match.
    return F.when(text.rlike(kind.pattern), F.filter(listed, lambda x: x["size"].isNotNull()))


def _spans(found: DataFrame) -> DataFrame:
    """``_row, kind, start, end`` of the matches that count."""
    up_to = Window.partitionBy("_row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(up_to)
    return (
        found.select("_row", F.explode("lists").alias("list"))
        .select("_row", F.posexplode("list").alias("nth", "match"))
        .select("_row", "nth", "match.*")
        .withColumn("end", end)
        .where("counts")
        .select("_row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def _linked(spans: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Strong spans, and weak ones with a complementary part within ``SCOPE``."""
    weak = F.col("kind").isin([i for i, k in enumerate(kinds) if k.weak])
    secret = F.col("kind").isin([i for i, k in enumerate(kinds) if k.secret])
    block = F.floor(F.col("start") / SCOPE)
    parts = spans.select(
        F.col("_row").alias("p_row"), F.col("start").alias("p_start"), (~secret).alias("p_fits"),
        F.explode(F.array(block - 1, block, block + 1)).alias("p_block"))
    doubtful = spans.where(weak).withColumn("block", block).withColumn("secret", secret)
    near = ((F.col("_row") == F.col("p_row")) & (F.col("block") == F.col("p_block"))
            & (F.col("secret") == F.col("p_fits")) & (F.abs(F.col("start") - F.col("p_start")) <= SCOPE))
    return spans.where(~weak).unionByName(doubtful.join(parts, near, "left_semi").drop("block", "secret"))


def scan(docs: DataFrame, kinds: Sequence[Kind] = KINDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``spans``, an array of ``start, kind, end`` by start, then kind (its number in ``kinds``)."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    # Written once, without texts, so that row numbers hold for the join below.
    found = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .select("_id", F.monotonically_increasing_id().alias("_row"),
                F.array_compact(F.array(*[_matches(text, i, k) for i, k in enumerate(kinds)])).alias("lists"))
        .checkpoint()
    )
    spans = _linked(_spans(found.where(F.size("lists") > 0)).checkpoint(), kinds)
    per_row = spans.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return found.select("_id", "_row").join(per_row, "_row", "left").select(
        F.col("_id").alias(id_col), F.coalesce("spans", empty).alias("spans"))


def written(spans: Column, kinds: Sequence[Kind] = KINDS) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
