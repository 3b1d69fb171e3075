"""Source divergence against the same sums over plain dictionaries."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from tradeflow.llm import divergence as D


def expected(rows, least=3, top=200):
    count, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in words]
        count[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in count.items() if l == lang}

        def chances(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: chances(c) for s, c in groups.items()}
        whole = chances(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


ROWS = [
    ("The cat sat. The CAT ran", "en", "a"), ("the dog, the cat", "en", "b"), ("the end", "en", "c"), ("the cat é É", "en", None),
    (None, "en", "empty"), ("", None, None), ("une fois", "fr", "a"), ("une", "fr", "b"), ("x" * 200000 + " the" * 50000, "en", "a"),
    ("the dog, the cat", "en", "b"), ("dog end end", "en", "c"), ("123 !?", "de", "z"),
]


@pytest.mark.parametrize("groups,terms,held", [(64, 4096, 400_000), (2, 1, 1)])
def test_divergence_equals_plain_sums(spark, monkeypatch, groups, terms, held):
    """Also with blocks so small that every source and word has a cell of its own."""
    monkeypatch.setattr(D, "GROUPS", groups)
    monkeypatch.setattr(D, "TERMS", terms)
    monkeypatch.setattr(D, "HELD_TERMS", held)
    docs = spark.createDataFrame([(*r, "m", 1) for r in ROWS], "text string, lang string, source string, member string, n int")
    got = [tuple(r) for r in D.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(ROWS)


def test_chances_beyond_64_bit_products(spark):
    count, total = 9 * 10**12, 9 * 10**12 + 12345
    row = spark.range(1).select(D.chance(D.F.lit(count), D.F.lit(total)).alias("p")).first()
    assert row.p == 1 + 10**9 * (count + 1) // total


def test_whole_table(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang", "source").collect()]
    got = [tuple(r) for r in D.document_source_divergence(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_empty_table(spark):
    assert D.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
