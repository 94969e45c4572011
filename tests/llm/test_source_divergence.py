"""Source differences against a count with dictionaries."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from retailstar.llm import source_divergence
from retailstar.llm.source_divergence import divergence, shares

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    count, docs = {}, {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(SMALL))
        count.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, sources in count.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole = share(sum(sources.values(), Counter()))
        each = {s: share(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - each[s][t], t.encode()) for t in kept if sources[s][t] and each[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    random_ = random.Random(11)
    words = ["the", "The", "of", "Über", "über", "ÜBER", "don't", "a1b", "naïve", "東京", "x_y", "fish", "chips", "🙂", "Zoo"]
    made = [(random_.choice(["en", "de", None, ""]), random_.choice(["a", "b", "c", None]),
             " ".join(random_.choices(words, k=random_.randrange(12)))) for _ in range(400)]
    # A source without terms, a language without kept terms, missing and very long texts, repeated rows.
    return made + [("en", "none", "1 2 3"), ("xx", "a", "rare"), ("xx", "b", None), ("xx", "b", None),
                   ("en", "a", "long " * 50_000 + "w" * 100_000)] + made[:50]


@pytest.mark.parametrize("full,cells", [(1 << 21, 1 << 20), (60, 8)])
def test_equals_a_count_by_hand(spark, monkeypatch, rows, full, cells):
    monkeypatch.setattr(source_divergence, "FULL", full)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    table = spark.createDataFrame([(*r, 7) for r in rows], "lang string, source string, text string, item int").repartition(5)
    got = divergence(table, least=9, top=4)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 9, 4)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts = [0, 1, 10**12 + 7, 3 * 10**14]
    total = 10**15 - 3
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 5) // total for c in counts]
