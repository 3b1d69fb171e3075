"""Benchmark passages, licence notices and repeated lines, with edits and odd rows."""

from __future__ import annotations

import random

import pytest
from tradeflow.llm.components import connected_components
from tradeflow.llm.decontamination import BenchmarkIndex, find_benchmark_passages
from tradeflow.llm.licences import TEMPLATES, LicenceMatcher, find_licences


def prose(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_benchmark_passages_are_found_in_any_layout(spark, texts):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (5, 7, 15, 23, 40, 59, 400)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, "too short"), (91, None)], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        around = prose(rng, 300)
        rows.append((10 * i, " ".join(around[:137] + item + around[137:])))
        rows.append((10 * i + 1, "\n".join(w.upper() + "," for w in around[:50] + item)))
        edited = list(item)
        edited[-1] = "other"
        rows.append((10 * i + 2, " ".join(edited) if i > 2 else "clean text of its own"))
        rows.append((10 * i + 3, " ".join(around + item[: len(item) // 2])))
    rows += [(900, None), (901, ""), (902, "too short")]
    got = {r.doc_id: [int(x.item) for x in r.leaks] for r in find_benchmark_passages(texts(rows), benchmark).collect()}
    for i in range(len(items)):
        assert got[10 * i] == got[10 * i + 1] == [i]
        assert got[10 * i + 2] == ([i] if i > 2 else [])
        assert got[10 * i + 3] == []
    assert got[900] == got[901] == [] and got[902] == [90]
    assert {len(r.leaks) for r in find_benchmark_passages(texts(rows), benchmark.limit(0)).collect()} == {0}


def test_short_items_and_items_without_blanks_are_found():
    chinese, thai = "水的沸点在海平面上是一百摄氏度", "เมืองหลวงของประเทศไทยคืออะไร"
    index = BenchmarkIndex([("short", "Name the capital."), ("zh", chinese), ("th", thai)])
    texts = ["name the", "capital", f"以前的文字{chinese}以后的文字", f"ก่อน{thai}หลัง", "Now NAME the capital, name the capital", None]
    found = {(text, index.names[item]): start for text, item, _, start, _ in index.search(texts)}
    assert sorted(found) == [(2, "zh"), (3, "th"), (4, "short")]
    assert found[4, "short"] == 1


def test_every_template_is_found_with_small_changes(spark, texts):
    rows = [(i, f"Some words before.\n{t.upper()}\nAnd some after it.") for i, (_, t) in enumerate(TEMPLATES)]
    rows += [(1000, None), (1001, ""), (1002, "The licence of the word is under the version of the work."), (1003, "x " * 60000)]
    got = {r.doc_id: [(x.licence, x.score) for x in r.licences] for r in find_licences(texts(rows)).collect()}
    for i, (name, _) in enumerate(TEMPLATES):
        assert name in [found for found, score in got[i] if score >= 0.8]
    assert got[1000] == got[1001] == got[1002] == got[1003] == []


def test_each_notice_is_told_from_its_relatives():
    matcher = LicenceMatcher(TEMPLATES)
    for name, text in TEMPLATES:
        found = matcher.find(f"Some words before.\n{text}\nAnd some after it.")
        assert [x["licence"] for x in found] == [name], text
    names = {name for name, _ in TEMPLATES}
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-3-Clause", "CC-BY-NC-4.0", "CC-BY-ND-4.0"} <= names


def test_skipped_templates_could_not_have_matched(monkeypatch):
    rng = random.Random(6)
    plain, words = LicenceMatcher(TEMPLATES), [w for _, text in TEMPLATES for w in text.split()]
    made = []
    for _ in range(150):
        _, text = rng.choice(TEMPLATES)
        made.append(" ".join(w if rng.random() > rng.choice([0.02, 0.1, 0.2]) else rng.choice(words) for w in [*rng.choices(words, k=20), *text.split()]))
    found = [plain.find(text) for text in made]
    monkeypatch.setattr(LicenceMatcher, "candidates", lambda self, pairs: self.templates)
    assert found == [plain.find(text) for text in made] and any(found)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(6)
    order = list(range(60))
    rng.shuffle(order)
    links = list(zip(order, order[1:], strict=False)) + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 60)} | {k: 100 for k in range(101, 140)} | {201: 200, 202: 200}
