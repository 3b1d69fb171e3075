"""Near duplicates against all pairs compared in Python, on invented documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tradeflow.llm import near_dedup
from tradeflow.llm.near_dedup import Sketcher, drop_near_duplicates, group_near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def components(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {c: min(i for (i, _), d in zip(rows, label, strict=True) if d == c) for c in set(label)}
    return {i: (len(s), least[c]) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def edited_copies(seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice((4, 40, 300)))]
        for _ in range(rng.randint(1, 9)):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 10**6)}"
    return [(100 - i, t) for i, t in enumerate(rows + ["", None, " \t", "Two words", "two WORDS"])]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, texts, width, percent):
    rows = edited_copies()
    want = components(rows, width, percent)
    got = group_near_duplicates(spark, texts(rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_families_split_over_blocks_give_the_same_components(spark, texts, monkeypatch):
    rows = edited_copies(2)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    got = group_near_duplicates(spark, texts(rows), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows, 3, 85)


def test_dropping_keeps_one_row_of_each_component_with_all_columns(spark, texts):
    text = " ".join(f"w{k}" for k in range(50))
    docs = texts([(3, text), (2, text), (2, text), (None, text), (4, "something else"), (4, "something else"), (5, None)])
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]
    assert drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_bit_estimate_is_near_the_true_similarity():
    sketcher = Sketcher(3, 85)
    rng = np.random.default_rng(0)
    both = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    a, b = both[:3000], both[1000:]
    estimate = sketcher.similarity(sketcher.signature(sketcher.minima(a)), sketcher.signature(sketcher.minima(b)))
    assert abs(estimate - 0.5) < 0.15
