"""A small byte convolutional network in numpy.

Filters of several widths slide over fixed-length windows of bytes, max pooling
keeps the best match of each, and a softmax layer turns the matches into class
probabilities. A filter is a table with one weight per byte and offset, so a
convolution is a sum of table rows and only the best match of each filter is
touched by the gradient.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class ByteConvNet:
    """Class probabilities of byte windows; ``fit`` is repeatable for a given seed."""

    def __init__(self, n_classes: int, widths: Sequence[int] = (2, 3, 4), filters: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.widths, self.filters, self.seed = tuple(widths), filters, seed
        self.tables = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in self.widths]
        self.dense = np.zeros((len(self.widths) * filters, n_classes), np.float32)
        self.bias = np.zeros(n_classes, np.float32)

    def _match(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        size = windows.shape[1] - len(table) + 1
        match = table[0].take(windows[:, :size], axis=0)
        for k in range(1, len(table)):
            match += table[k].take(windows[:, k : k + size], axis=0)
        return match

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray, batch: int = 32) -> np.ndarray:
        """Probabilities, one row per window; small batches stay in the processor's cache."""
        out = [np.zeros((0, len(self.bias)), np.float32)]
        for at in range(0, len(windows), batch):
            part = windows[at : at + batch]
            out.append(self._softmax(np.hstack([self._match(part, t).max(axis=1) for t in self.tables])))
        return np.concatenate(out)

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01
    ) -> ByteConvNet:
        """Train with Adam on random batches that draw every class equally often."""
        rng = np.random.default_rng(self.seed)
        by_class = [np.flatnonzero(labels == c) for c in range(len(self.bias))]
        by_class = [rows for rows in by_class if len(rows)]
        parameters = [*self.tables, self.dense, self.bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(r, -(-batch // len(by_class))) for r in by_class])
            part, wanted = windows[rows], labels[rows]
            pooled, best = [], []
            for table in self.tables:
                match = self._match(part, table)
                at = match.argmax(axis=1)
                best.append(at)
                pooled.append(np.take_along_axis(match, at[:, None], axis=1)[:, 0])
            hidden = np.hstack(pooled)
            error = self._softmax(hidden)
            error[np.arange(len(rows)), wanted] -= 1
            error /= len(rows)
            active = np.maximum(hidden, 0)
            back = (error @ self.dense.T) * (hidden > 0)
            gradients = []
            for i, (table, at) in enumerate(zip(self.tables, best, strict=True)):
                gradient = np.zeros_like(table)
                share = back[:, i * self.filters : (i + 1) * self.filters]
                for k in range(len(table)):
                    codes = np.take_along_axis(part, at + k, axis=1)
                    np.add.at(gradient[k], (codes, np.arange(self.filters)[None, :]), share)
                gradients.append(gradient)
            gradients += [active.T @ error + 1e-4 * self.dense, error.sum(axis=0)]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self
