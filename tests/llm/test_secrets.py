"""The secrets that format rules find in whole tables, against plain regular expressions."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from tradeflow.llm.secrets import document_secrets

RULES = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_matches_of_whole_tables(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = document_secrets(spark, tables).collect()
    assert {r.doc_id for r in got} == set(texts)
    found = 0
    for row in got:
        spans, counts = [], []
        for order, (kind, pattern, group, least) in enumerate(RULES):
            own = [(*m.span(), kind) for m in pattern.finditer(texts[row.doc_id]) if len(m[group]) >= least]
            counts.append(len(own))
            spans += [(start, order, f"{kind}:{start}:{end}") for start, end, kind in own]
        named = [name for _, _, name in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(row.spans.split(","))
        found += len(named)
    assert found > 10
