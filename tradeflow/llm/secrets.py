"""Secrets in texts: format rules, and a character network for what the rules miss.

Rules find credentials of known shape. Every other long token of letters and
digits is a candidate for a convolutional network that reads it together with the text
around it. The network learns from the rules' own findings, from tokens they
pass over, and from invented examples of both. Its probabilities are calibrated
on examples kept from training. The threshold is one half, or less where that
would find less than the required share of secrets among those.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.convnet import ByteConvNet
from tradeflow.llm.staging import free_name, staged
from tradeflow.plans.tables import read_table

#: Kinds of spans in the order in which they are listed; the last holds the network's findings.
KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}+")

BEFORE, INSIDE, AFTER = 32, 48, 16
WINDOW = BEFORE + INSIDE + AFTER
#: Codes of ASCII characters; others share one code. Characters of the candidate are 128 higher.
_CODES = str.maketrans({c: "\x7f" for c in map(chr, range(128, 256))})

SPAN = "struct<kind: int, start: int, end: int, windows: binary>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every rule match, leftmost first and non-overlapping per kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def other_candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens of both letters and digits that no rule match touches."""
    found = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        mixed = not match[0].isdigit() and any(c in string.digits for c in match[0])
        if mixed and not any(s < end and start < e for _, s, e in spans):
            found.append((start, end))
    return found


def candidate_windows(text: str, start: int, end: int) -> bytes:
    """The whole candidate in windows of ``INSIDE`` characters, each with the text before and after it."""

    def codes(part: str) -> bytes:
        return part.encode("latin-1", "replace").decode("latin-1").translate(_CODES).encode("latin-1")

    out = b""
    for at in range(start, end, INSIDE):
        stop = min(end, at + INSIDE)
        before = codes(text[max(0, at - BEFORE) : at]).rjust(BEFORE, b"\0")
        inside = bytes(c | 128 for c in codes(text[at:stop]))
        out += (before + inside + codes(text[stop : stop + AFTER])).ljust(WINDOW, b"\0")
    return out


def invented_examples(n: int, seed: int = 3) -> tuple[list[bytes], list[int]]:
    """Made-up labelled findings: random keys in typical surroundings, and harmless tokens with digits."""
    rng = random.Random(seed)
    letters, digits = string.ascii_letters, string.digits
    alphabets = ("0123456789abcdef", letters + digits, string.ascii_uppercase + digits, letters + digits + "+/", letters + digits + "_-")

    def some(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    def word() -> str:
        return some("etaoinshrdlu", 2, 9)

    def harmless() -> str:
        return rng.choice(
            (
                lambda: some(digits, 16, 19),
                lambda: f"{some(digits, 4, 4)}-{some('01', 2, 2)}-{some('012', 2, 2)}T{some('012', 2, 2)}.{some(digits, 3, 6)}",
                lambda: ".".join(word() for _ in range(3)) + some(digits, 1, 3) + ".example.com",
                lambda: "/".join(word() for _ in range(4)) + "/" + some(digits, 1, 5),
                lambda: "-".join([word(), word(), word(), some(digits, 1, 4)]),
                lambda: word() + word() + word() + some(digits, 1, 4),
                lambda: "-".join(some(digits, 3, 4) for _ in range(4)),
            )
        )().ljust(16, "0")

    leads = ("key: ", "Bearer ", "auth=", "secret ", "credential ", "export KEY=", "")
    windows, labels = [], []
    for i in range(n):
        token = harmless() if i % 2 else some(rng.choice(alphabets), 20, 64)
        before = " ".join(word() for _ in range(6)) + " " + ("" if i % 2 else rng.choice(leads))
        text = f"{before}{token} {word()} {word()} {word()}"
        windows.append(candidate_windows(text, len(before), len(before) + len(token))[:WINDOW])
        labels.append(1 - i % 2)
    return windows, labels


@dataclass
class SecretModel:
    net: ByteConvNet
    slope: float
    offset: float
    threshold: float

    def probability(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        return _sigmoid(self.slope * _log_odds(self.net, windows) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _log_odds(net: ByteConvNet, windows: np.ndarray) -> np.ndarray:
    odds = np.clip(net.predict(windows)[:, 1].astype(float), 1e-7, 1 - 1e-7)
    return np.log(odds / (1 - odds))


def fit_secret_model(windows: list[bytes], labels: list[int], recall: float = 0.99) -> SecretModel:
    """Train on three quarters of the examples; calibrate and set the threshold on the rest."""
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    y = np.array(labels)
    kept = np.random.default_rng(1).random(len(y)) < 0.25
    net = ByteConvNet(2, widths=(2, 4, 6)).fit(x[~kept], y[~kept])
    odds, wanted = _log_odds(net, x[kept]), y[kept]
    slope, offset = 1.0, 0.0
    for _ in range(200):  # logistic regression on the log-odds
        error = _sigmoid(slope * odds + offset) - wanted
        slope -= 0.05 * float((error * odds).mean())
        offset -= 0.5 * float(error.mean())
    scores = np.sort(_sigmoid(slope * odds[wanted == 1] + offset))
    threshold = float(scores[int((1 - recall) * len(scores))]) if len(scores) else 0.5
    return SecretModel(net, slope, offset, min(0.5, threshold))


def scan_texts(docs: DataFrame, text_column: str, output: str) -> DataFrame:
    """``docs`` with the column ``output`` (rule matches and other candidates) in place of the text."""

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                text = text if isinstance(text, str) else ""
                spans = rule_spans(text)
                spans += [(3, start, end) for start, end in other_candidates(text, spans)]
                out.append([{"kind": k, "start": s, "end": e, "windows": candidate_windows(text, s, e)} for k, s, e in spans])
            yield pd.Series(out, dtype=object)

    return docs.withColumn(output, F.pandas_udf(scan, f"array<{SPAN}>")(F.col(text_column))).drop(text_column)


def learn_from_findings(candidates: DataFrame, examples: int = 3000) -> SecretModel:
    """Fit the network on at most ``examples`` rule matches, as many other tokens, and invented ones."""
    found = candidates.select(F.explode(candidates.columns[0]).alias("c")).select(
        (F.col("c.kind") < 3).cast("int").alias("label"), F.substring("c.windows", 1, WINDOW).alias("window")
    )
    windows, labels = invented_examples(examples)
    for label in (1, 0):
        rows = found.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window").limit(examples).collect()
        more = [bytes(row["window"]) for row in rows]
        if label == 0 and more:  # a key that the rules miss must not be learned as harmless
            first = fit_secret_model(windows, labels)
            doubtful = first.probability(np.frombuffer(b"".join(more), np.uint8).reshape(-1, WINDOW)) > 0.99
            more = [window for window, doubt in zip(more, doubtful, strict=True) if not doubt]
        windows += more
        labels += [label] * len(more)
    return fit_secret_model(windows, labels)


def find_secrets(spark: SparkSession, docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` in place of the text: an array of ``kind, start, end, score``.

    Positions are in characters, ``end`` exclusive, ordered by start and kind.
    Rule matches are always kept, whatever the network says of them; of the
    other candidates, those at or above its threshold are added with the kind
    ``network``. A null text counts as empty and has no secrets. A column
    ``secrets`` of ``docs`` is replaced.
    """
    found = free_name(docs, "candidates")
    scanned = staged(spark, scan_texts(docs, text_column, found), "secrets")
    model = learn_from_findings(scanned.select(found))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            sizes = [len(c["windows"]) // WINDOW for row in rows for c in row]
            windows = np.frombuffer(b"".join(c["windows"] for row in rows for c in row), np.uint8).reshape(-1, WINDOW)
            scores = np.maximum.reduceat(model.probability(windows), np.cumsum([0, *sizes[:-1]])) if sizes else []
            score = iter(np.asarray(scores).tolist())
            out = []
            for row in rows:
                judged = [(c["start"], c["kind"], c["end"], next(score)) for c in row]
                kept = sorted(j for j in judged if j[1] < 3 or j[3] >= model.threshold)
                out.append([{"kind": KINDS[k], "start": s, "end": e, "score": p} for s, k, e, p in kept])
            yield pd.Series(out, dtype=object)

    kind = "array<struct<kind: string, start: int, end: int, score: double>>"
    return scanned.withColumn("secrets", F.pandas_udf(judge, kind)(found)).drop(found)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets each rule finds, a digest of those, and all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(spark, docs)
    ruled = F.filter("secrets", lambda s: s["kind"] != "network")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
