"""Remove long passages that occurred earlier in the corpus, byte for byte.

A byte goes when it lies in any string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one. A
suffix array of the whole corpus would show all such strings side by side. Here
only those suffixes are sorted that can have a partner:

1. Every window of ``length`` bytes is known by the smallest hash among its runs of
   ``SEED`` bytes. Equal windows have the same one, and neighbouring windows mostly
   share it, so a text becomes a few *stretches* of windows with one such mark.
2. Stretches with the same mark meet. If the whole stretch is the same text, all but
   the earliest are repeats. A mark with a single text is done, unless its run of
   bytes comes more than once in the stretch, as in periodic text.
3. For the other marks, the suffixes at all windows are sorted, first by eight bytes
   at once and then, where these are equal, in a merge sort. Two suffixes are compared through prefix hashes: a binary search finds how
   far they agree, and the next byte decides. Equal windows end up side by side, are
   checked byte by byte, and all but the earliest are repeats.

Tasks merge repeats among their own documents before anything is shuffled, so one
passage in very many documents reaches the shuffle once per batch of documents.
Texts are shuffled once; steps 1 to 3 move hashes and positions, and step 3 the
stretches it sorts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.staging import staged
from tradeflow.llm.words import _powers, mixed
from tradeflow.plans.tables import read_table

#: Bytes of the runs whose hashes mark the windows.
SEED = 32
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
#: With more different texts than this under one mark, every window is compared on its own.
COMMON = 4096
#: Bytes of stretches that are sorted together.
SORTED_BYTES = 1 << 21

_FIRST = -(1 << 63)


@lru_cache
def _byte_numbers(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class PrefixHashes:
    """Hashes of any part of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray, seed: int):
        self.powers, self.inverse = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_numbers(seed)[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def every(self, size: int) -> np.ndarray:
        """The hashes of all runs of ``size`` bytes, in order."""
        sums = self.sums[size:] - self.sums[:-size]
        return sums * self.inverse[: len(sums)]


def _smallest_in_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions.

    Also returns the places that may hold such a minimum: those where a running minimum is reached.
    """
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    reached = np.flatnonzero((padded == ahead) | (padded == behind))
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)]), reached


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(mark, content, start, windows, periodic)`` of the stretches of a text, block by block.

    A stretch has at most ``length`` windows, which only periodic text would exceed.
    """
    data, seed = np.frombuffer(text, np.uint8), min(SEED, length)
    for block in range(0, len(data) - length + 1, BLOCK):
        part = data[block : block + BLOCK + length - 1]
        hashes = mixed(PrefixHashes(part, 1).every(seed))
        marks, lowest = _smallest_in_windows(hashes, length - seed + 1)
        first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        pieces = -(-np.diff(np.append(first, len(marks))) // length)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(first, pieces) + within * length
        windows = np.diff(np.append(start, len(marks)))
        content = mixed(PrefixHashes(part, 2).of(start, windows + (length - 1)))
        begin = np.searchsorted(lowest, start)
        reach = np.searchsorted(lowest, start + windows + (length - seed)) - begin
        at = np.cumsum(reach) - reach
        inside = hashes[lowest[np.arange(reach.sum()) + np.repeat(begin - at, reach)]] == np.repeat(marks[start], reach)
        yield marks[start], content, start + block, windows, np.add.reduceat(inside, at, dtype=np.int64) > 1


def _later(keys: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """True for rows that share all ``keys`` with a row of an earlier ``place``."""
    order = np.lexsort([*place[::-1], *keys[::-1]])
    if len(order) == 0:
        return np.zeros(0, bool)

    def changes(columns: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(order), bool)
        new[0] = True
        for column in columns:
            column = column[order]
            new[1:] |= column[1:] != column[:-1]
        return new

    group = np.maximum.accumulate(np.where(changes(keys), np.arange(len(order)), 0))
    spot = np.cumsum(changes([*keys, *place]))
    out = np.empty(len(order), bool)
    out[order] = spot != spot[group]
    return out


def _joined(doc: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Unite spans of one text that touch or overlap, as far as they follow each other."""
    order = np.lexsort([start, key, doc])
    doc, key, start, end = (column[order] for column in (doc, key, start, end))
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return [doc[first], key[first], start[first], np.maximum.reduceat(end, first) if len(first) else end]


_FOUND = "mark long, content long, doc long, key long, start long, windows long, periodic boolean, repeat boolean"
_STRETCH = "mark long, doc long, key long, start long, windows long, bytes binary, single boolean, repeat boolean"
_SPAN = "doc long, key long, start long, end long"


def _batch(columns: list, names: str) -> pa.RecordBatch:
    fields = [field.split() for field in names.split(", ")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = [c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _encoded(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _mark_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts; those repeated within a batch leave as spans under a mark of their own."""
    for batch in batches:
        doc, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found = []
        for row, text in enumerate(_encoded(batch.column(2))):
            if len(text) >= length:
                found += [(*part, np.full(len(part[0]), row)) for part in stretches(text, length)]
        if not found:
            continue
        mark, content, start, windows, periodic, row = (np.concatenate(c) for c in zip(*found))
        later = _later([mark, content], [doc[row], key[row], start])
        new = ~later
        yield _batch([mark[new], content[new], doc[row][new], key[row][new], start[new], windows[new], periodic[new], np.zeros(new.sum(), bool)], _FOUND)
        spans = _joined(doc[row][later], key[row][later], start[later], (start + windows)[later])
        flags = np.zeros(len(spans[0]), bool), np.ones(len(spans[0]), bool)
        yield _batch([mixed(spans[1].view(np.uint64)), spans[2], *spans[:3], spans[3] - spans[2], *flags], _FOUND)


def _stretch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the stretches to be sorted out of their texts; those under common marks in single windows."""
    for batch in batches:
        out, single = [], []
        docs, keys, open_stretches = (batch.column(i).to_pylist() for i in (0, 1, 3))
        for doc, key, text, found in zip(docs, keys, _encoded(batch.column(2)), open_stretches):
            for stretch in found:
                start, windows = stretch["start"], stretch["windows"]
                part = text[start : start + windows + length - 1]
                if not stretch["common"]:
                    out.append((stretch["mark"], doc, key, start, windows, part, False, False))
                    continue
                data = np.frombuffer(part, np.uint8)
                hashes = [mixed(PrefixHashes(data, seed).every(length)) for seed in (1, 2)]
                single += [(a, b, doc, key, start + i, part[i : i + length]) for i, (a, b) in enumerate(zip(*hashes))]
        if single:
            *columns, parts = zip(*single)
            a, b = (np.array(c, np.uint64) for c in columns[:2])
            doc, key, start = (np.array(c, np.int64) for c in columns[2:])
            later = _later([a, b], [doc, key, start])
            rows = zip(a.view(np.int64).tolist(), doc.tolist(), key.tolist(), start.tolist(), parts, later.tolist())
            out += [(mark, d, k, s, 1, None if repeat else part, True, repeat) for mark, d, k, s, part, repeat in rows]
        if out:
            yield _batch([list(c) for c in zip(*out)], _STRETCH)


class Suffixes:
    """Suffixes of ``data``, compared over at most ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int, seed: int):
        self.data, self.length, self.hashes = data, length, PrefixHashes(data, seed)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes shares, by binary search over equal prefix hashes."""
        shared = np.full(len(a), self.length)
        rest = np.flatnonzero(self.hashes.of(a, self.length) != self.hashes.of(b, self.length))
        a, b = a[rest], b[rest]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        shared[rest] = low
        return shared

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """True where suffix ``a`` sorts before ``b``, or is equal where that counts."""
        shared = self.common(a, b)
        equal = shared == self.length
        next_byte = np.minimum(shared, self.length - 1)
        return np.where(equal, or_equal, self.data[a + next_byte] < self.data[b + next_byte])

    def merge_sort(self, items: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Sort ``items`` within each run of equal ``group``, all groups at once.

        Sorted runs double in every round. An item's new place is its place in its
        own run plus the number of items before it in the neighbouring run.
        """
        items = items.copy()
        new = np.concatenate([[True], group[1:] != group[:-1]]) if len(group) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(items)))
        begin, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while len(items) and width < size.max():
            active = np.flatnonzero(size > width)
            place = active - begin[active]
            run = place // width
            neighbour = np.minimum((run ^ 1) * width, size[active])
            low, high = neighbour.copy(), np.minimum(neighbour + width, size[active])
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                other = items[begin[active[todo]] + middle]
                ahead = self.before(other, items[active[todo]], (run[todo] & 1) == 1)
                low[todo] = np.where(ahead, middle + 1, low[todo])
                high[todo] = np.where(ahead, high[todo], middle)
            target = begin[active] + (run & ~1) * width + place % width + low - neighbour
            items[target] = items[active]
            width *= 2
        return items

    def equal_neighbours(self, items: np.ndarray) -> np.ndarray | None:
        """True where an item equals the one before it; None when bytes show a hash collision."""
        equal = np.zeros(len(items), bool)
        if len(items):
            equal[1:] = self.common(items[1:], items[:-1]) == self.length
        offsets = np.arange(self.length)
        pairs = np.flatnonzero(equal)
        for i in range(0, len(pairs), 1 << 15):
            some = pairs[i : i + (1 << 15)]
            if (self.data[items[some, None] + offsets] != self.data[items[some - 1, None] + offsets]).any():
                return None
        return equal


def later_windows(marks: np.ndarray, parts: list[bytes], windows: np.ndarray, place: list[np.ndarray], length: int) -> np.ndarray:
    """True for every window of the stretches ``parts`` that occurs at an earlier place under the same mark.

    Under each mark the stretches must come in the order of ``place``.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = windows + length - 1
    stretch = np.repeat(np.arange(len(parts)), windows)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = (np.cumsum(sizes) - sizes)[stretch] + offset
    head = np.zeros(len(suffix), np.uint64)
    for i in range(min(8, length)):
        head = (head << np.uint64(8)) | data[suffix + i]
    order = np.lexsort([head, marks[stretch]])
    groups = np.cumsum(np.append(True, (np.diff(head[order]) != 0) | (np.diff(marks[stretch][order]) != 0)))
    seed, equal = 3, None
    while equal is None:
        suffixes = Suffixes(data, length, seed)
        ranked = suffixes.merge_sort(suffix[order], groups)
        equal, seed = suffixes.equal_neighbours(ranked), seed + 1
    same = np.ones(len(parts), bool)
    same[0] = False
    for column in [marks, *place]:
        same[1:] &= column[1:] == column[:-1]
    order_of_place = np.maximum.accumulate(np.where(same, 0, np.cumsum(windows) - windows))[stretch] + offset
    at = np.empty(len(data), np.int64)
    at[suffix] = np.arange(len(suffix))
    window, first = at[ranked], np.flatnonzero(~equal)
    earliest = np.minimum.reduceat(order_of_place[window], first)
    later = np.empty(len(suffix), bool)
    later[window] = order_of_place[window] > np.repeat(earliest, np.diff(np.append(first, len(window))))
    return later


def _sorted_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that occur earlier, for stretches sorted by mark, then by place.

    A sort takes whole marks. Only single windows, whose marks tell their whole
    content, are split: the earliest of them stays for the next sort.
    """

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        mark, doc, key, start, windows = (np.array(c, np.int64) for c in list(zip(*rows))[:5])
        later = later_windows(mark, [r[5] for r in rows], windows, [doc, key, start], length)
        stretch = np.repeat(np.arange(len(rows)), windows)
        first = (start[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows))[later]
        stretch = stretch[later]
        return _batch(_joined(doc[stretch], key[stretch], first, first + length), _SPAN)

    held, size = [], 0
    for batch in batches:
        known = [(row[1], row[2], row[3], row[3] + length) for row in zip(*(c.to_pylist() for c in batch.filter(batch["repeat"]).columns))]
        if known:
            yield _batch([list(c) for c in zip(*known)], _SPAN)
        for *row, single, _ in zip(*(column.to_pylist() for column in batch.filter(pc.invert(batch["repeat"])).columns)):
            if size > SORTED_BYTES and (row[0] != held[-1][0] or single):
                yield repeats(held)
                held = [next(r for r in held if r[0] == row[0])] if row[0] == held[-1][0] else []
                size = 0
            held.append(row)
            size += len(row[5])
    if held:
        yield repeats(held)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        all_spans, kept = [], []
        for text, spans in zip(_encoded(batch.column(1)), batch.column(2).to_pylist()):
            united, parts, at = [], [], 0
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if united and s["start"] <= united[-1]["end"]:
                    united[-1]["end"] = max(united[-1]["end"], s["end"])
                else:
                    united.append(dict(s))
            for s in united:
                parts.append(text[at : s["start"]])
                at = s["end"]
            all_spans.append(united)
            kept.append(b"".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_spans, span), pa.array(kept, pa.binary())], names=["doc", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts earlier.

    Returns one row per document: its id, ``removed`` (the dropped spans in bytes of
    the UTF-8 text, in order and apart from each other) and ``kept`` (the remaining
    bytes; a cut may fall inside a character). Other columns are ignored.

    Ids are whole numbers. A null id comes before all others, a null text is empty,
    and texts shorter than ``length`` stay whole. Rows that repeat both id and text
    count as one document, and each gets its result; different texts of one id come
    in a fixed order. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(id).cast("long"), F.lit(_FIRST)).alias("doc"),
        F.xxhash64(F.col(text)).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    place = F.struct("doc", "key", "start")
    same = Window.partitionBy("mark", "content")
    found = (
        texts.mapInArrow(lambda batches: _mark_batches(batches, length), _FOUND)
        .repartition("mark")
        .withColumn("first", F.min(place).over(same) == place)
        .withColumn("texts", F.sum(F.col("first").cast("long")).over(Window.partitionBy("mark")))
        .withColumn("repeat", F.col("repeat") | ~F.col("first"))
        .where(F.col("repeat") | F.col("periodic") | (F.col("texts") > 1))
        .select("doc", "key", "mark", "start", "windows", "repeat", (F.col("texts") > COMMON).alias("common"))
    )
    found = staged(spark, found, "repeated-stretches")

    open_stretches = found.where(~F.col("repeat")).groupBy("doc", "key").agg(F.collect_list(F.struct("mark", "start", "windows", "common")).alias("open"))
    compared = (
        texts.join(open_stretches, ["doc", "key"])
        .select("doc", "key", "text", "open")
        .mapInArrow(lambda batches: _stretch_batches(batches, length), _STRETCH)
        .repartition("mark")
        .sortWithinPartitions("mark", "doc", "key", "start")
        .mapInArrow(lambda batches: _sorted_batches(batches, length), _SPAN)
    )
    copies = found.where("repeat").select("doc", "key", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    spans = copies.unionByName(compared).groupBy("doc", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = (
        texts.join(spans, ["doc", "key"], "left")
        .select("doc", "text", "spans")
        .mapInArrow(_cut_batches, "doc long, removed array<struct<start:long,end:long>>, kept binary")
    )
    doc = F.when(F.col("doc") != _FIRST, F.col("doc")).cast(docs.schema[id].dataType)
    return cut.select(doc.alias(id), "removed", "kept")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages of 100 bytes or more that occurred earlier."""
    cut = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
