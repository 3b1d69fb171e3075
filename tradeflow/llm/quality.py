"""Quality scores of texts from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics. Every class is
described by its mean and a shrunken covariance, gathered over all labelled
rows; the score compares the two log-densities, each a Mahalanobis distance
taken with the Cholesky factor kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.language import held_out
from tradeflow.llm.staging import staged
from tradeflow.plans.tables import read_table

#: Byte groups whose shares describe a text; a byte of none of them is a letter outside ASCII.
GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\x0b\x0c",
    "line": b"\r\n",
    "stop": b".,;:'\"-()",
    "bang": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
N_STATISTICS = len(GROUPS) + 5
_MEMBERSHIP = np.zeros((256, len(GROUPS)))
for _column, _members in enumerate(GROUPS.values()):
    _MEMBERSHIP[list(_members), _column] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """Log-odds of each byte group's share, log length, log word and line length, evenness of bytes, repetition of words.

    A null text counts as empty; its shares are those of no evidence.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256)
    size = len(data)
    groups = counts @ _MEMBERSHIP
    shares = (groups + 0.5) / (size + len(GROUPS))
    words, lines = groups[3] + groups[4] + 1, groups[4] + 1
    tokens = (text or "").split()
    repetition = np.log((len(set(tokens)) + 1) / (len(tokens) + 1))
    used = counts[counts > 0] / max(size, 1)
    evenness = -(used * np.log2(used)).sum()
    return np.concatenate(
        [
            np.log(shares / (1 - shares)),
            [np.log1p(size), np.log1p(size / words), np.log1p(size / lines), evenness, repetition],
        ]
    )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``statistics`` in place of the text."""

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t if isinstance(t, str) else None) for t in texts], dtype=object)

    statistics = F.pandas_udf(describe, "array<double>")(F.col(text_column))
    return docs.withColumn("statistics", statistics).drop(text_column)


@dataclass
class QualityModel:
    """Per class (0, 1): log prior, mean, and inverse Cholesky factor with its log determinant."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_dets: list[float]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``statistics``."""
        densities = []
        for prior, mean, factor, log_det in zip(self.priors, self.means, self.factors, self.log_dets, strict=True):
            distance = (((statistics - mean) @ factor.T) ** 2).sum(axis=1)
            densities.append(prior - log_det - distance / 2)
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Row count, sum and sum of squares and products of ``statistics`` per ``label``, over all rows."""
    size = 1 + N_STATISTICS + N_STATISTICS**2

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size))
        for batch in batches:
            for label, rows in batch.groupby("label")["statistics"]:
                x = np.stack(rows.to_list())
                sums[int(label)] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pd.DataFrame({"label": np.repeat([0, 1], size), "at": np.tile(np.arange(size), 2), "value": sums.ravel()})

    rows = labelled.mapInPandas(partial, "label int, at int, value double").groupBy("label", "at").agg(F.sum("value")).collect()
    sums = np.zeros((2, size))
    for label, at, value in rows:
        sums[label, at] = value
    d = N_STATISTICS
    return {c: (s[0], s[1 : d + 1], s[d + 1 :].reshape(d, d)) for c, s in enumerate(sums)}


def fit_quality_model(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on every row of ``labelled`` (``label`` 0 or 1, ``statistics``).

    Each class covariance is drawn towards the pooled one, and that towards its
    diagonal, both by ``shrinkage``, so a class with few rows or constant
    statistics still has a density. Without any rows all scores are 0.5.
    """
    moments = class_moments(labelled)
    total = sum(n for n, _, _ in moments.values())
    means = [s / max(n, 1) for n, s, _ in moments.values()]
    scatters = [p - n * np.outer(m, m) for (n, _, p), m in zip(moments.values(), means, strict=True)]
    pooled = sum(scatters) / max(total, 1)
    pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-3 * np.eye(N_STATISTICS)
    model = QualityModel([], [], [], [])
    for (n, _, _), mean, scatter in zip(moments.values(), means, scatters, strict=True):
        own = n / (n + N_STATISTICS) * (1 - shrinkage)
        lower = np.linalg.cholesky(own * scatter / max(n, 1) + (1 - own) * pooled)
        model.priors.append(float(np.log((n + 1) / (total + 2))))
        model.means.append(mean if n else sum(s for _, s, _ in moments.values()) / max(total, 1))
        model.factors.append(np.linalg.inv(lower))
        model.log_dets.append(float(np.log(np.diag(lower)).sum()))
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described`` with ``score`` (0 to 1, higher: label 1 likelier) in place of ``statistics``."""

    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(statistics.to_list())) if len(statistics) else [], dtype=float)

    return described.withColumn("score", F.pandas_udf(score, "double")("statistics")).drop("statistics")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document after learning from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text")
    described = staged(spark, with_statistics(docs), "quality")
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_quality_model(described.where("not held_out").join(labels, "doc_id").select("label", "statistics"))
    return score_quality(described, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
