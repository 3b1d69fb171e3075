"""Packing of tokenised documents into fixed windows with little padding.

Documents are tokenised where they lie and packed in blocks of bounded size.
For each block, short combinations of lengths that fill a window are listed,
and non-negative least squares finds how often to use each so that together
they use up the histogram of lengths. The rounded plan packs most documents
whole; what is left over is chained and cut at window ends.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.tables import read_table

WINDOW = 4096
END_ID = 2
#: Tokens that one block holds at most (a longer document is a block of its own), 4 bytes each.
BLOCK_TOKENS = 8_000_000
#: Length classes of a window's combinations, and documents in a combination.
CLASSES, DEPTH = 64, 4
#: Chunks whose ids a worker remembers; after as many new ones, those not seen again are forgotten.
MEMO_CHUNKS = 500_000
#: White space to ``str.split`` but not to tokenizers.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering chunks between white space.

    Only for tokenizers that ignore case, drop white space, and never join text
    across it or letters with ASCII punctuation; then a text's ids are those of
    its chunks in order, and a word's ids serve it with any punctuation around.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = "<|endoftext|>"
        self.separator_id = self.tokenizer.token_to_id(self.separator)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _tokenize(self, parts: list[str]) -> None:
        """Remember the ids of new ``parts``, all tokenised in one call with a separator between them."""
        plain = [part for part in parts if "<|" not in part]
        ids = np.frombuffer(self._ids(self.separator.join(plain)), "<u4")
        ends = np.flatnonzero(ids == self.separator_id).tolist()
        data = ids.tobytes()
        for part, start, end in zip(plain, [0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=bool(plain)):
            self.recent[part] = data[4 * start : 4 * end]
        for part in parts:
            if "<|" in part:
                self.recent[part] = self._ids(part)

    def _learn(self, chunks: set[str]) -> None:
        pieces = {}
        for chunk in chunks:
            if (known := self.older.get(chunk)) is not None:
                self.recent[chunk] = known
                continue
            word = chunk.strip(string.punctuation)
            # In lower case, a letter such as İ can end in a combining mark, which joins the punctuation after it.
            if word != chunk and word.lower().isalpha() and "'" not in chunk and "<|" not in chunk:
                start = chunk.index(word)
                pieces[chunk] = [p for p in (chunk[:start], word, chunk[start + len(word) :]) if p]
            else:
                pieces[chunk] = [chunk]
        parts = {part for split in pieces.values() for part in split}.difference(self.recent)
        new = parts.difference(self.older)
        for part in parts - new:
            self.recent[part] = self.older[part]
        if new:
            self._tokenize(sorted(new))
        for chunk, split in pieces.items():
            if len(split) > 1:
                self.recent[chunk] = b"".join(map(self.recent.__getitem__, split))

    def encode(self, text: str) -> bytes:
        if any(control in text for control in NOT_SPACE):
            return self._ids(text)
        with suppress(UnicodeEncodeError):  # lower case is only sure to be the tokenizer's own for these characters
            text.encode("latin-1")
            text = text.lower()
        chunks = text.split()
        if len(self.recent) > MEMO_CHUNKS:
            self.recent, self.older = {}, self.recent
        if unknown := set(chunks).difference(self.recent):
            self._learn(unknown)
        return b"".join(map(self.recent.__getitem__, chunks))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


@lru_cache(maxsize=2)
def combinations(classes: int, depth: int) -> np.ndarray:
    """One column per way to write ``classes`` as a sum of at most ``depth`` numbers: how often each occurs."""

    def parts(rest: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for part in range(min(rest, largest), -(-rest // left) - 1, -1):
                for more in parts(rest - part, part, left - 1):
                    yield (part, *more)

    columns = [np.bincount(p, minlength=classes + 1)[1:] for p in parts(classes, classes, depth)]
    return np.array(columns, float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The ``x >= 0`` that brings ``a @ x`` closest to ``b`` (active-set method of Lawson and Hanson)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance * max(1.0, float(np.abs(b).max())):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solution = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solution > 0).all():
                x[:] = 0
                x[columns] = solution
                break
            low = solution <= 0
            step = (x[columns][low] / np.maximum(x[columns][low] - solution[low], 1e-12)).min()
            x[columns] += step * (solution - x[columns])
            x[columns[low & (x[columns] <= 1e-9)]] = 0
            active &= x > 1e-9
            if not active.any():
                break
    return x


class _Stock:
    """Whole documents on hand by length, with the longest that fits found in near-constant time."""

    def __init__(self, lengths: np.ndarray, window: int):
        self.by_length: dict[int, list[int]] = defaultdict(list)
        for i, length in enumerate(lengths.tolist()):
            if length:
                self.by_length[length].append(i)
        self.below = list(range(window + 1))
        for length in range(1, window + 1):
            if length not in self.by_length:
                self.below[length] = length - 1

    def take(self, most: int) -> tuple[int, int] | None:
        """Remove and return (document, length) of the longest document of at most ``most`` tokens."""
        at = most
        while self.below[at] != at:
            self.below[at] = self.below[self.below[at]]
            at = self.below[at]
        if at == 0:
            return None
        held = self.by_length[at]
        document = held.pop()
        if not held:
            self.below[at] = at - 1
        return document, at


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token of documents of these lengths once.

    Documents longer than a window give full windows first; the planned
    combinations then hold whole remainders. Only the last sequences of a block
    are shorter than a window, each a power of two long.
    """
    sequences = [
        [(i, start, window)] for i, n in enumerate(lengths.tolist()) for start in range(0, n - n % window, window)
    ]
    rest = lengths % window
    base = lengths - rest
    width = window // CLASSES
    histogram = np.bincount(-(-rest[rest > 0] // width), minlength=CLASSES + 1)[1:].astype(float)
    patterns = combinations(CLASSES, DEPTH)
    stock = _Stock(rest, window)
    left: list[tuple[int, int, int]] = []
    if histogram.any():
        repeats = np.floor(non_negative_least_squares(patterns, histogram) + 1e-6).astype(int)
        for column in np.flatnonzero(repeats):
            classes = np.repeat(np.arange(1, CLASSES + 1), patterns[:, column].astype(int))[::-1]
            for _ in range(repeats[column]):
                sequence, room = [], window
                for k, size in enumerate(classes):
                    last = k == len(classes) - 1
                    if found := stock.take(room if last else min(room, int(size) * width)):
                        sequence.append((found[0], int(base[found[0]]), found[1]))
                        room -= found[1]
                while room and (found := stock.take(room)):
                    sequence.append((found[0], int(base[found[0]]), found[1]))
                    room -= found[1]
                if room <= width // 4:
                    sequences.append(sequence)
                else:
                    left += sequence
    while found := stock.take(window):
        left.append((found[0], int(base[found[0]]), found[1]))
    tokens = sum(length for _, _, length in left)
    sizes = [window] * (tokens // window) + [1 << k for k in range(window.bit_length() - 1, -1, -1) if tokens % window >> k & 1]
    pieces = iter(left)
    piece = next(pieces, None)
    for size in sizes:
        sequence = []
        while size:
            document, start, length = piece
            cut = min(size, length)
            sequence.append((document, start, cut))
            size -= cut
            piece = (document, start + cut, length - cut) if cut < length else next(pieces, None)
        sequences.append(sequence)
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """Tokenise ``docs`` and lay out every token, and one end token per document, in sequences.

    One row per piece: the id, ``start`` and ``length`` in the document,
    ``ids_crc32`` (of its ids as unsigned little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id``, and ``offset`` in the sequence. A null text
    counts as empty and is just the end token. Repeated rows are packed each;
    other columns are ignored. ``tokenizer_path`` must exist on every executor.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()
    columns = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        sequence_id = TaskContext.get().partitionId() << 33
        names, ids, tokens = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence_id
            rows = []
            for sequence in pack_lengths(np.array([len(data) // 4 for data in ids]), window):
                offset = 0
                for i, start, length in sequence:
                    crc = zlib.crc32(ids[i][4 * start : 4 * (start + length)])
                    rows.append((names[i], start, length, crc, len(ids[i]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
            out = pd.DataFrame(rows, columns=columns)
            return out.astype({id_column: object})

        for batch in batches:
            for name, text in zip(batch["id"].astype(object), batch["text"], strict=True):
                data = (tokenizer.encode(text) if isinstance(text, str) else b"") + end
                if ids and tokens + len(data) // 4 > BLOCK_TOKENS:
                    yield packed()
                    names, ids, tokens = [], [], 0
                names.append(None if pd.isna(name) else name)
                ids.append(data)
                tokens += len(data) // 4
        if ids:
            yield packed()

    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    packed = rows.mapInPandas(
        pack, f"`{id_column}` string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumn(id_column, F.col(id_column).cast(id_type))


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into windows of 4,096 tokens; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
