"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tradeflow.llm import passages as P


def expected(rows, length):
    """The kept bytes per distinct (id, text), with every window looked up in a set of those before it."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for s in range(len(data) - length + 1):
            window = data[s : s + length]
            if window in seen:
                gone[s] += 1
                gone[s + length] -= 1
            seen.add(window)
        out[doc] = bytes(b for b, g in zip(data, np.cumsum(gone)) if not g)
    return out


def made_texts(rng, documents=60):
    shared = ["".join(rng.choices("ab c", k=rng.randint(20, 300))) for _ in range(6)] + ["é" * 90, "-" * 400]
    rows = []
    for i in range(documents):
        parts = [rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=rng.randint(0, 90))) for _ in range(5)]
        rows.append((i, "".join(parts)))
    return rows + [(100, rows[3][1]), (101, rows[3][1] + "x"), (102, None), (103, ""), (None, rows[5][1]), (104, "x y" * 30000), (7, rows[7][1])]


@pytest.mark.parametrize("length", [100, 40, 8])
def test_kept_bytes_equal_a_window_dictionary(spark, length):
    rows = made_texts(random.Random(length))
    docs = spark.createDataFrame([(*r, "m") for r in rows], "doc_id int, text string, mark string").repartition(5)
    got = P.remove_repeated_passages(docs, length=length).collect()
    assert len(got) == len(rows)
    wanted = expected(rows, length)
    text = dict(rows)
    for row in got:
        data = (text[row.doc_id] or "").encode()
        assert bytes(row.kept) == wanted[row.doc_id], row.doc_id
        assert len(data) == len(row.kept) + sum(s.end - s.start for s in row.removed)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_common_marks_are_compared_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(P, "COMMON", 3)
    rows = made_texts(random.Random(1))
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(7)
    assert {r.doc_id: bytes(r.kept) for r in P.remove_repeated_passages(docs, length=50).collect()} == expected(rows, 50)


def test_many_copies_of_one_window_are_sorted_in_parts(monkeypatch):
    monkeypatch.setattr(P, "SORTED_BYTES", 50)
    copies = [(5, doc, 0, 3, 1, b"0123456789", True, doc == 7) for doc in range(40)]
    others = [(9, doc, 0, 0, 2, b"abcdefghijk", False, False) for doc in range(100, 140)]
    batch = P._batch([list(c) for c in zip(*copies, *others)], P._STRETCH)
    got = [tuple(r.values()) for part in P._sorted_batches(iter([batch]), 10) for r in part.to_pylist()]
    assert sorted(got) == sorted([(d, 0, 3, 13) for d in range(1, 40)] + [(d, 0, 0, 11) for d in range(101, 140)])


def test_suffix_sort_survives_hash_collisions(monkeypatch):
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    items, group = rng.permutation(2900), np.sort(rng.integers(0, 40, 2900))
    ranked = P.Suffixes(data, 60, 1).merge_sort(items, group)
    text = data.tobytes()
    for g in set(group):
        wanted = sorted(text[i : i + 60] for i in items[group == g])
        assert [text[i : i + 60] for i in ranked[group == g]] == wanted
    colliding = P.Suffixes(data, 60, 1)
    colliding.hashes.sums = np.zeros_like(colliding.hashes.sums)
    assert colliding.equal_neighbours(items) is None


def test_whole_table(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: bytes(r.kept) for r in P.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows, 100)


def test_empty_table(spark):
    assert P.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
