"""Exact copies against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tradeflow.llm.exact_dedup import group_exact_copies

ROWS = [(5, "a b"), (2, "ab"), (3, "a\tb "), (4, None), (1, ""), (9, " \n"), (None, "ab"), (7, "é x"), (7, "é x"), (8, "x" * 50000), (6, "a b")]


def test_copies_match_a_plain_grouping(spark, texts):
    got = group_exact_copies(spark, texts(ROWS), fan_in=2).collect()
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    assert len(got) == len(ROWS)
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(v, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(v)) for k, v in groups.items()}
    for row in got:
        assert (row.keep_id, row.group_size) == best[row.text_sha256]
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark, texts):
    assert group_exact_copies(spark, texts([])).count() == 0
