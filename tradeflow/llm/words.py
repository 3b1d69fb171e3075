"""64-bit hashes of words and word shingles for whole batches of texts, in numpy.

A batch is laid out as one byte buffer. A word's hash is the sum of a random
number per byte times a power of an odd base, taken from one running sum over
the buffer, so no word is ever cut out as a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 17


def _byte_numbers(seed: int, separators: bytes) -> np.ndarray:
    """A random odd number per byte, the same for A-Z and a-z; 0 marks a separator."""
    numbers = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    numbers[list(separators)] = 0
    return numbers


#: Words are runs of anything but ASCII white space.
PLAIN = _byte_numbers(11, b" \t\n\x0b\x0c\r")
#: Words are runs of letters, digits and non-ASCII characters; punctuation only separates.
ALPHANUMERIC = _byte_numbers(11, bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from 0 to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base & _MASK, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _hash_group(encoded: Sequence[bytes], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    value = numbers[data]
    inside = value != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # start, end, start, end, ...
    starts, ends = edges[::2], edges[1::2]
    value *= power[: len(value)]
    running = np.cumsum(value)
    hashes = mixed((running[ends - 1] - running[starts - 1]) * inverse[starts])
    bounds = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return hashes, np.searchsorted(starts, bounds)


def word_hashes(texts: Sequence[str | None], numbers: np.ndarray = PLAIN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of ``texts`` group by group.

    Yields ``(first, hashes, bounds)``: text ``first + i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``. A null text has no words.
    """
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        encoded = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(encoded) > GROUP_BYTES:
            yield first, *_hash_group(group, numbers)
            first, group, size = i, [], 0
        group.append(encoded)
        size += len(encoded) + 1
    if group:
        yield first, *_hash_group(group, numbers)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, in order; fewer words make one shorter shingle."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mixed(out + np.uint64(width))
