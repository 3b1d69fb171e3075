"""Benchmark passages in training texts.

Windows about as long as a benchmark item slide over each text and get a
SimHash fingerprint. Fingerprints are cut into four blocks: two that differ in
at most seven bits agree in some block up to one bit, so looking up every block
with each of its one-bit neighbours finds all pairs within that radius. Each
candidate is then confirmed on its word shingles, weighted by how rare they are
among the benchmark items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.words import ALPHANUMERIC, shingle_hashes, word_hashes
from tradeflow.plans.tables import read_table

RADIUS, BLOCKS, BLOCK_BITS = 7, 4, 16
#: Items that one pass over the texts compares with; a larger benchmark takes several passes.
PASS_ITEMS = 5000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words; there, every character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
FOUND = "array<struct<item: string, similarity: double, start: int, words: int>>"


def _folded(text: str | None) -> str | None:
    """``text`` in lower case, with blanks around the characters of scripts that have none."""
    if not isinstance(text, str):
        return None
    return text.lower() if text.isascii() else UNSPACED.sub(r" \g<0> ", text.lower())


def bit_counts(words: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """How often each of the 64 hash bits is set in the words before every position.

    The counts may wrap around; differences are right for windows that ``kind`` can count.
    """
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    running = np.zeros((len(words) + 1, 64), kind)
    np.cumsum(bits, axis=0, dtype=kind, out=running[1:])
    return running


def fingerprints(running: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """SimHash of ``size`` words from every ``stride``-th word: each bit is the majority of the words' hash bits."""
    ones = running[size::stride] - running[: len(running) - size : stride]
    return np.packbits(ones > size // 2, axis=1).view(np.uint64)[:, 0]


@dataclass
class _SizeClass:
    """All fingerprints of one window size over the items of matching length, with their block directories."""

    size: int
    stride: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    directory: list[tuple[np.ndarray, np.ndarray]]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, own fingerprint) within the radius; a pair may come up for several blocks."""
        queries, own = [], []
        for block, (first, members) in enumerate(self.directory):
            value = (prints >> np.uint64(BLOCK_BITS * block) & np.uint64(0xFFFF)).astype(np.int64)
            count = first[value + 1] - first[value]
            query = np.repeat(np.arange(len(prints)), count)
            at = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[value], count)
            member = members[at]
            close = np.bitwise_count(prints[query] ^ self.prints[member]) <= RADIUS
            queries.append(query[close])
            own.append(member[close])
        return np.concatenate(queries), np.concatenate(own)


def _directory(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per block, the fingerprints under each value they hold or are one bit away from."""
    out = []
    flips = np.array([0, *(1 << b for b in range(BLOCK_BITS))])
    for block in range(BLOCKS):
        value = (prints >> np.uint64(BLOCK_BITS * block) & np.uint64(0xFFFF)).astype(np.int64)
        values = (value[:, None] ^ flips).ravel()
        order = np.argsort(values, kind="stable")
        first = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))
        out.append((first, (order // len(flips)).astype(np.int64)))
    return out


class BenchmarkIndex:
    """Benchmark items prepared for the search; items with fewer words than ``width`` are found where all their words stand in order."""

    def __init__(self, items: Sequence[tuple[str, str | None]], width: int = 5, threshold: float = 0.8):
        self.width, self.threshold = width, threshold
        self.names, self.lengths, self.shingles = [], [], []
        self.short: dict[int, dict[int, list[int]]] = {}
        classes: dict[int, list[tuple[int, np.ndarray]]] = {}
        for name, text in items:
            for _, words, _ in word_hashes([_folded(text)], ALPHANUMERIC):
                if len(words):
                    if len(words) >= width:
                        classes.setdefault(self._window(len(words)), []).append((len(self.names), words))
                    else:
                        whole = int(shingle_hashes(words, len(words))[0])
                        self.short.setdefault(len(words), {}).setdefault(whole, []).append(len(self.names))
                    self.names.append(name)
                    self.lengths.append(len(words))
                    self.shingles.append(np.unique(shingle_hashes(words, width), return_counts=True))
        self.sets = [set(own.tolist()) for own, _ in self.shingles]
        spread = Counter(s for own in self.sets for s in own)
        self.weights = [np.log1p(len(self.names) / np.array([spread[s] for s in own.tolist()])) for own, _ in self.shingles]
        self.classes = [self._size_class(size, members) for size, members in sorted(classes.items())]

    @staticmethod
    def _window(length: int) -> int:
        """Window size for an item: the largest step of a scale of quarters that is at most 0.6 of its length."""
        size = 3
        while (longer := max(size + 1, size * 5 // 4)) <= 0.6 * length:
            size = longer
        return size

    @staticmethod
    def _size_class(size: int, members: list[tuple[int, np.ndarray]]) -> _SizeClass:
        prints, item, offset = [], [], []
        for i, words in members:
            starts = np.arange(len(words) - size + 1)
            prints.append(fingerprints(bit_counts(words), size))
            item.append(np.full(len(starts), i))
            offset.append(starts)
        stride = max(1, min(len(words) for _, words in members) // 10)
        joined = np.concatenate(prints)
        return _SizeClass(size, stride, joined, np.concatenate(item), np.concatenate(offset), _directory(joined))

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Share of the item's weighted shingles that ``words`` hold, counting repeats."""
        own, wanted = self.shingles[item]
        held, counts = np.unique(shingle_hashes(words, self.width), return_counts=True)
        at = np.minimum(np.searchsorted(held, own), len(held) - 1)
        common = np.where(held[at] == own, np.minimum(counts[at], wanted), 0)
        return float((common * self.weights[item]).sum() / (wanted * self.weights[item]).sum())

    def _short_items(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, first word)`` of the first place of each item with fewer words than ``width``."""
        seen = set()
        for length, items in self.short.items():
            if len(words) < length:
                continue
            grams = shingle_hashes(words, length)
            places = np.flatnonzero(np.isin(grams, np.array(list(items), np.uint64)))
            for at, text in zip(places.tolist(), (np.searchsorted(bounds, places, side="right") - 1).tolist(), strict=True):
                for item in items[int(grams[at])]:
                    if at + length <= bounds[text + 1] and (text, item) not in seen:
                        seen.add((text, item))
                        yield text, item, at - int(bounds[text])

    def search(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, item, similarity, first word, words)`` of the best place of each item in each text."""
        for first, words, bounds in word_hashes([_folded(t) for t in texts], ALPHANUMERIC):
            for text, item, start in self._short_items(words, bounds):
                yield first + text, item, 1.0, start, self.lengths[item]
            if len(words) < self.width or not self.classes:
                continue
            running = bit_counts(words, np.int16 if self.classes[-1].size < 1 << 15 else np.int64)
            grams = shingle_hashes(words, self.width)
            text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            places = set()
            for group in self.classes:
                if len(words) < group.size:
                    continue
                starts = np.arange(0, len(words) - group.size + 1, group.stride)
                inside = text_of[starts] == text_of[starts + group.size - 1]
                query, own = group.near(fingerprints(running, group.size, group.stride)[inside])
                at = starts[inside][query]
                found = text_of[at], group.item[own], at - group.offset[own]
                places.update(zip(*(f.tolist() for f in found), strict=True))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for text, item, start in sorted(places):
                length, slack = self.lengths[item], self.lengths[item] // 10
                low = max(int(bounds[text]), start - slack)
                high = min(int(bounds[text + 1]), start + length + slack)
                if not self.sets[item].isdisjoint(grams[low : max(low, high - self.width + 1)].tolist()):
                    share = self.similarity(item, words[low:high])
                    if share >= self.threshold and share > best.get((text, item), (0.0,))[0]:
                        low = max(low, start)
                        best[text, item] = share, low - int(bounds[text]), min(high, start + length) - low
            for (text, item), (share, start, length) in best.items():
                yield first + text, item, share, start, length


def _search_pass(items: list[tuple[str, str | None]], width: int, threshold: float):
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = BenchmarkIndex(items, width, threshold)
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for text, item, share, start, length in index.search(texts.tolist()):
                out[text].append({"item": index.names[item], "similarity": share, "start": start, "words": length})
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(scan, FOUND)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    output: str = "leaks",
) -> DataFrame:
    """``docs`` with the column ``output`` (new or replaced): the benchmark items that each text holds.

    An item counts as held where a passage has at least ``threshold`` of its
    weighted ``width``-word shingles, and an item of fewer words where all of
    them stand in order; case and punctuation don't matter. Each
    item is listed once per text, at its best place, in words. Texts without a
    leak, empty and null ones have an empty array. The driver reads the
    benchmark, ``PASS_ITEMS`` items at a time.
    """
    rows = benchmark.select(F.col(item_column).cast("string"), item_text_column).toLocalIterator()
    passes = []
    while items := [tuple(row) for row in islice(rows, PASS_ITEMS)]:
        passes.append(_search_pass(items, width, threshold)(F.col(text_column)))
    return docs.withColumn(output, F.concat(*passes) if passes else F.array().cast(FOUND))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its similarity and place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = find_benchmark_passages(docs, benchmark).select("doc_id", "leaks").where(F.size("leaks") > 0)
    item_type = benchmark.schema["item_id"].dataType
    return found.select("doc_id", F.inline("leaks")).select(
        "doc_id", F.col("item").cast(item_type).alias("item_id"), "similarity", "start", "words"
    )
