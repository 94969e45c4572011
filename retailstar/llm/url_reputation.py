"""Allow or block web addresses by hand-written rules and by the reputation of their hosts.

Some pages of a host have been judged good or bad. Few judged pages say little
about a host, so its share of bad pages is shrunk towards that of the other hosts of
its registered domain, theirs towards that of the other domains of the suffix (``org``),
and the suffix's towards that of all pages. Each level has a beta-binomial prior whose
strength comes from how much the members of that level differ (the method of moments):
where hosts of one domain are alike, a new host inherits the domain's share.

A host is blocked when the lower bound of its posterior share of bad pages lies
above a limit, so that a host with little evidence against it stays. A missing
address, or one without ``://``, has neither host nor path, counts as evidence
for no host, and is judged by the share of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.frequent_keys import join_totals

# A host is blocked when its share of bad pages surely exceeds this.
MOST_BAD = 0.3
# Standard deviations from the posterior mean to its lower bound: one host in twenty lies below.
DEVIATIONS = 1.645
# Prior strengths, in judged pages, between which the estimates are kept.
STRENGTHS = (1.0, 1000.0)
# Suffixes of two labels under which anyone can register a name.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "com.ua", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``allow`` or ``block`` everything at a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in small letters, and path without query and fragment; both empty for a missing or incomplete address."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """``rule`` (as written) and ``verdict`` of the longest rule that fits; null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        at_host = (F.col(host) == r.host) | F.col(host).endswith("." + r.host)
        fits = at_host & F.col(path).startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _names(host: str, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; a port is left out, and a numeric address is its own domain."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    long = two.isin(*suffixes)
    suffix = F.when(long, two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(long, F.substring_index(name, ".", -3)).otherwise(two)
    numeric = name.rlike(r"^[0-9.]+$")
    return F.when(numeric, name).otherwise(domain), F.when(numeric, "").otherwise(suffix)


def _strength(members: DataFrame) -> float:
    """Prior strength of a level from ``judged``, ``bad`` and the share ``prior`` expected of each member.

    Members that follow their prior exactly differ as draws of single pages do. What they differ
    more is the correlation within a member, and a beta prior of strength ``s`` has ``1 / (s + 1)``.
    """
    expected = F.col("judged") * F.col("prior")
    spread = expected * (1 - F.col("prior"))
    row = members.agg(F.sum((F.col("bad") - expected) ** 2).alias("seen"), F.sum(spread).alias("drawn"),
                      F.sum(spread * (F.col("judged") - 1)).alias("shared")).first()
    least, most = STRENGTHS
    if not row["shared"]:
        return most
    correlation = (row["seen"] - row["drawn"]) / row["shared"]
    return most if correlation <= 1 / (most + 1) else max(least, 1 / correlation - 1)


def _below(members: DataFrame, groups: DataFrame, key: str, strength: float) -> DataFrame:
    """Members with the ``prior`` that the rest of their group gives; without a rest, it is the group's own prior.

    A member's own pages must not count here, or they would back themselves.
    """
    around = groups.select(key, F.col("pages").alias("_n"), F.col("judged").alias("_judged"), F.col("bad").alias("_bad"),
                           F.col("prior").alias("_prior"))
    rest = (F.col("_bad") - F.col("bad") + strength * F.col("_prior")) / (F.col("_judged") - F.col("judged") + strength)
    joined = join_totals(members, around, key, "_n")
    return joined.withColumn("prior", rest).drop("_judged", "_bad", "_prior").checkpoint()


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Per host: ``bad_share`` and its lower bound ``surely_bad``, shrunk by domain, suffix and all pages.

    ``outcomes`` has one row per host: ``host``, all its ``pages``, those ``judged``, and the ``bad`` ones among these.
    """
    domain, suffix = _names("host", suffixes)
    hosts = outcomes.withColumns({"domain": domain, "suffix": suffix}).checkpoint()
    named = hosts.where("host <> ''")
    sums = [F.sum(c).alias(c) for c in ("pages", "judged", "bad")]
    total = named.agg(*sums).first()
    share = ((total["bad"] or 0) + 1) / ((total["judged"] or 0) + 2)

    by_suffix = named.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(share))
    domains = _below(named.groupBy("domain", "suffix").agg(*sums), by_suffix, "suffix", _strength(by_suffix))
    members = _below(named, domains, "domain", _strength(domains))
    strength = _strength(members)
    none = F.lit(0).cast("long")
    nowhere = hosts.where("host = ''").withColumns({"judged": none, "bad": none, "prior": F.lit(share)})
    mean = (F.col("bad") + strength * F.col("prior")) / (F.col("judged") + strength)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("judged") + strength + 1))
    return members.unionByName(nowhere).select(
        "host", "pages", "judged", mean.alias("bad_share"),
        F.greatest(mean - DEVIATIONS * deviation, F.lit(0.0)).alias("surely_bad"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], most_bad: float = MOST_BAD,
          url: str = "url") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``surely_bad``, which replace columns of these names.

    The longest fitting rule decides; where none fits, the host's reputation does. ``outcomes`` is as in
    :func:`host_reputation`; a host that it lacks is allowed.
    """
    host, path = host_and_path(url)
    placed = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    reputation = host_reputation(outcomes).select("host", "pages", "surely_bad")
    found = join_totals(placed, reputation, "host", "pages").withColumn("fits", fitting_rule(rules))
    by_host = F.when(F.col("surely_bad") > most_bad, "block").otherwise("allow")
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("fits.rule"),
           "verdict": F.coalesce("fits.verdict", by_host), "surely_bad": F.col("surely_bad")}
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() not in new]
    return found.select(*kept, *[c.alias(name) for name, c in new.items()])


def _letters(text: Column) -> Column:
    return F.xxhash64(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", ""))


def outcomes_by_text(pages: DataFrame, docs: DataFrame, labels: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Judged pages per host: a page is judged by the labels of the document whose text its article holds.

    Texts are compared by their letters and digits, which mark-up and line breaks don't change. A
    text is bad if a document with it is labelled toxic or of low quality. Pages without letters are not judged.
    """
    article = F.substring_index(F.substring_index(html, "<article>", -1), "</article>", 1)
    body = F.regexp_replace(article, r"(?s)^\s*<h1>.*?</h1>", "")
    shown = _letters(F.regexp_replace(body, r"<[^>]*>|&#?[A-Za-z0-9]+;", " "))
    host, _ = host_and_path(url)
    counted = pages.groupBy(host.alias("host"), shown.alias("text_key")).agg(F.count(F.lit(1)).alias("pages"))
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    verdicts = labels.where("quality IS NOT NULL OR toxic IS NOT NULL").groupBy("doc_id").agg(F.max(bad.cast("long")).alias("bad"))
    judged = docs.select("doc_id", _letters(F.col("text")).alias("text_key")).join(verdicts, "doc_id").where(
        F.col("text_key") != _letters(F.lit(""))).groupBy("text_key").agg(F.max("bad").alias("bad"))
    return counted.join(judged, "text_key", "left").groupBy("host").agg(
        F.sum("pages").alias("pages"), F.sum(F.when(F.col("bad").isNotNull(), F.col("pages")).otherwise(0)).alias("judged"),
        F.sum(F.coalesce(F.col("bad") * F.col("pages"), F.lit(0))).alias("bad"))
