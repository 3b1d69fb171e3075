"""Licence notices in texts, by comparison with templates.

Text and templates are reduced to lower-case words. A stretch of words matches
a template when the Dice coefficient of their word bigrams reaches a threshold.
The coefficient bounds both the length of such a stretch and the number of
bigrams it must share, so most texts and stretches are ruled out by counting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.words import ALPHANUMERIC, shingle_hashes, word_hashes
from tradeflow.plans.tables import read_table

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The notice that each GNU licence asks for, and a short one; they differ in few words."""
    for name, kind, version in (
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ):
        for work in ("program", "library"):
            yield name, (
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
                f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
                "(at your option) any later version."
            )
        if name not in ("GPL-2.0", "GPL-3.0"):
            yield name, f"This work is licensed under the GNU {kind} Public License, version {version}."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    """A short and a long notice for each Creative Commons licence that asks for attribution."""
    terms = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        for parts in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
            code = "-".join(("BY", *parts))
            title = "-".join(("Attribution", *(terms[p] for p in parts)))
            if version != "4.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License."


#: Usual notices by SPDX identifier. One licence may have several.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-2-Clause", _BSD_START),
    ("BSD-2-Clause", f"{_BSD_START} {_BSD_CONDITIONS}"),
    (
        "BSD-3-Clause",
        f"{_BSD_START} {_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    *_gnu_notices(),
    *_creative_commons_notices(),
]

_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
FOUND = "array<struct<licence: string, score: double, start: int, end: int>>"


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Words with their character positions: runs of ASCII letters, digits and non-ASCII characters."""
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return [(m[0], *m.span()) for m in _WORD.finditer(folded)]


def _bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


class LicenceMatcher:
    """Templates prepared for comparison; ``threshold`` is the least Dice coefficient."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float = 0.8):
        self.threshold = threshold
        self.templates = []
        #: Per bigram, the templates that hold it and how often.
        self.holders: dict[tuple[str, str], list[tuple[int, int]]] = {}
        hashes = []
        for name, text in templates:
            wanted = Counter(_bigrams([w for w, _, _ in words_of(text)]))
            for pair, times in wanted.items():
                self.holders.setdefault(pair, []).append((len(self.templates), times))
            self.templates.append((name, wanted, wanted.total()))
            for _, words, _ in word_hashes([text], ALPHANUMERIC):
                hashes.append(shingle_hashes(words, 2))
        self.hashes = np.unique(np.concatenate(hashes))
        self.slots = np.zeros(1 << 20, bool)
        self.slots[self.hashes >> np.uint64(44)] = True
        self.fewest = min(self.least_shared(size) for _, _, size in self.templates)

    def least_shared(self, size: int) -> float:
        """Bigrams that a match must share with a template of ``size`` bigrams."""
        return self.threshold * size / (2 - self.threshold)

    def worth_reading(self, texts: list[str | None]) -> Iterator[int]:
        """Positions of the texts that hold enough of the templates' bigrams for any match."""
        for first, words, bounds in word_hashes(texts, ALPHANUMERIC):
            if len(words) < 2:
                continue
            pairs = shingle_hashes(words, 2)
            hits = np.flatnonzero(self.slots[pairs >> np.uint64(44)])
            hits = hits[np.isin(pairs[hits], self.hashes)]
            for i in np.flatnonzero(np.diff(np.searchsorted(hits, bounds)) >= self.fewest):
                yield first + int(i)

    def candidates(self, pairs: list[tuple[str, str]]) -> list[tuple[str, Counter, int]]:
        """The templates that share enough bigrams with the whole text to match a stretch of it."""
        shared = [0] * len(self.templates)
        for pair, times in Counter(pair for pair in pairs if pair in self.holders).items():
            for template, wanted in self.holders[pair]:
                shared[template] += min(times, wanted)
        return [t for t, most in zip(self.templates, shared) if most >= self.least_shared(t[2]) - 1e-9]

    @staticmethod
    def _apart(matches: list[tuple[float, int, int, str, int]]) -> list[tuple[float, int, int, str, int]]:
        """The ``matches`` that overlap none kept before them."""
        kept: list[tuple[float, int, int, str, int]] = []
        for match in matches:
            if all(match[2] + 1 < k[1] or k[2] + 1 < match[1] for k in kept):
                kept.append(match)
        return kept

    def find(self, text: str) -> list[dict]:
        """The best matches that do not overlap, by position.

        Each template first settles its own best stretches. Of different templates
        the one that shares most with the text wins, then the higher score, so
        the opening of a longer notice does not stand for the whole.
        """
        words = words_of(text)
        pairs = _bigrams([w for w, _, _ in words])
        matches = []
        for name, wanted, size in self.candidates(pairs):
            hits = [i for i, pair in enumerate(pairs) if pair in wanted]
            longest = (2 - self.threshold) / self.threshold * size
            own = []
            for k, first in enumerate(hits):
                shared, seen = 0, Counter()
                for last in hits[k:]:
                    length = last - first + 1
                    if length > longest:
                        break
                    seen[pairs[last]] += 1
                    shared += seen[pairs[last]] <= wanted[pairs[last]]
                    score = 2 * shared / (length + size)
                    if score >= self.threshold:
                        own.append((-score, first, last, name, shared))
            matches += self._apart(sorted(own))
        kept = self._apart(sorted(matches, key=lambda m: (-m[4], *m)))
        return [
            {"licence": name, "score": -score, "start": words[first][1], "end": words[last + 1][2]}
            for score, first, last, name, _ in sorted(kept, key=lambda m: m[1])
        ]


def find_licences(
    docs: DataFrame, text_column: str = "text", templates: list[tuple[str, str]] | None = None, threshold: float = 0.8
) -> DataFrame:
    """``docs`` with the column ``licences``: every notice with its score and character positions.

    A text without notices, an empty or a null text has an empty array, and an
    input column of that name is replaced. Where
    notices overlap, see :meth:`LicenceMatcher.find`.
    """
    matcher = LicenceMatcher(templates or TEMPLATES, threshold)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.tolist()
            out: list[list[dict]] = [[] for _ in texts]
            for i in matcher.worth_reading(texts):
                out[i] = matcher.find(texts[i])
            yield pd.Series(out, dtype=object)

    # Marked so that a filter on the result does not scan the texts a second time.
    return docs.withColumn("licences", F.pandas_udf(scan, FOUND).asNondeterministic()(F.col(text_column)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents: licence, Dice coefficient, position and wording."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licences(docs).where(F.size("licences") > 0)
    return found.select("doc_id", "text", F.inline("licences")).select(
        "doc_id", "licence", "score", "start", "end", F.expr("substring(text, start + 1, end - start)").alias("notice")
    )
