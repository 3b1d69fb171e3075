"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each text becomes a set of word shingles; texts with equal sets are one node.
2. A node keeps two bits of each of 256 minima, and one key per band of minima.
   Nodes that share a key are candidates of each other.
3. Candidates are gathered into families, and every family is settled at once:
   bit counts estimate the similarity of its pairs, corrected for bits that
   agree by chance; pairs near or over the threshold whose documents are not
   connected yet are compared on their full sets.

A family is compared in blocks of bounded size, and only the resulting
connections leave a task, never pairs, so large groups stay linear in output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.staging import staged
from tradeflow.llm.words import PLAIN, mixed, shingle_hashes, word_hashes
from tradeflow.plans.tables import read_table

MINIMA = 256
#: Shingles in one block of a family; a task holds two blocks at most.
BLOCK_SHINGLES = 2_000_000
_LOW_BITS = np.uint64(0x5555555555555555)


@dataclass(frozen=True)
class Sketcher:
    """Shingle sets and their MinHash sketches for one shingle width and threshold (in percent)."""

    width: int = 5
    percent: int = 80
    seed: int = 7
    rows: int = field(init=False)

    def __post_init__(self) -> None:
        """Take the longest bands that still miss fewer than one link in 100,000 at the threshold."""
        s = self.percent / 100
        fits = [r for r in range(1, 33) if (1 - s**r) ** (MINIMA // r) < 1e-5]
        object.__setattr__(self, "rows", max(fits, default=1))

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text; fewer words than the width make one shingle."""
        for _, words, bounds in word_hashes(texts, PLAIN):
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield np.unique(shingle_hashes(words[start:end], self.width))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        flip, factor = rng.integers(1, 1 << 32, (2, MINIMA, 1), dtype=np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 4096):
            np.minimum(least, ((short[at : at + 4096] ^ flip) * (factor | 1)).min(axis=1), out=least)
        return least

    def signature(self, minima: np.ndarray) -> np.ndarray:
        """Two bits of each minimum, packed into 64-bit words."""
        bits = mixed(minima.astype(np.uint64)) & np.uint64(3)
        return np.bitwise_or.reduce(bits.reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=1)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        bands = MINIMA // self.rows
        parts = minima[: bands * self.rows].reshape(bands, self.rows).astype(np.uint64)
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            keys = mixed(keys + parts[:, k])
        return keys.view(np.int64)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimated Jaccard similarity of signatures: agreeing minima less a quarter that agree by chance."""
        differ = a ^ b
        differ = (differ | differ >> np.uint64(1)) & _LOW_BITS
        share = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int32) / MINIMA
        return (share - 0.25) / 0.75

    @property
    def least_estimate(self) -> float:
        """Estimates below this are links in fewer than one case in 30,000: four standard errors under the threshold."""
        s = self.percent / 100
        share = s + (1 - s) / 4
        return s - 4 * (share * (1 - share) / MINIMA) ** 0.5 / 0.75


def settle(
    shingle_sets: list[np.ndarray], signatures: np.ndarray, sketcher: Sketcher, side: np.ndarray | None = None
) -> np.ndarray:
    """Connected groups under exact links among these sets: for each, the position of the group's first member.

    With ``side``, only sets on different sides are compared. Pairs that are
    already connected are skipped, so their number, not that of all pairs,
    decides the work on full sets.
    """
    sizes = np.array([len(s) for s in shingle_sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    everything = np.concatenate(shingle_sets)
    group = np.arange(len(sizes))

    def shared(i: int, others: np.ndarray) -> np.ndarray:
        parts = np.concatenate([everything[starts[j] : starts[j + 1]] for j in others])
        at = np.searchsorted(shingle_sets[i], parts)
        hit = shingle_sets[i][np.minimum(at, sizes[i] - 1)] == parts
        return np.add.reduceat(hit, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)

    for i in range(1, len(sizes)):
        fits = group[:i] != group[i]
        fits &= 100 * np.minimum(sizes[:i], sizes[i]) >= sketcher.percent * np.maximum(sizes[:i], sizes[i])
        if side is not None:
            fits &= side[:i] != side[i]
        others = np.flatnonzero(fits)
        estimate = sketcher.similarity(signatures[others], signatures[i])
        near = estimate >= sketcher.least_estimate
        others = others[near][np.argsort(-estimate[near], kind="stable")]
        tried = 1
        while len(others):
            part, others = others[:tried], others[tried:]
            common = shared(i, part)
            linked = part[100 * common >= sketcher.percent * (sizes[part] + sizes[i] - common)]
            if len(linked):
                joined = np.unique(np.append(group[linked], group[i]))
                group[np.isin(group, joined)] = joined[0]
                others = others[group[others] != group[i]]
            tried = min(4 * tried, 4096)
    return group


def sketch_documents(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """``id, text_hash, n_shingles, set_key, signature, bands`` for every row of ``docs`` (``id, text``)."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for shingles in sketcher.sets(texts.tolist()):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                minima = sketcher.minima(shingles)
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), key, sketcher.signature(minima).tobytes(), sketcher.band_keys(minima)))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature", "bands"])

    made = F.pandas_udf(sketch, "n_shingles long, set_key binary, signature binary, bands array<long>")
    return docs.select("id", F.xxhash64("text").alias("text_hash"), made("text").alias("s")).select(
        "id", "text_hash", "s.*", F.monotonically_increasing_id().alias("row_id")
    )


def _families(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``node, family`` for all nodes that share a band key with another one, directly or in steps."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = staged(spark, keys.join(shared, "key").where("node > first").select("node", "first").distinct(), "near-dedup")
    found = connected_components(spark, ties)
    return found.select("node", F.col("component").alias("family")).unionByName(
        found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct()
    )


def _settle_families(docs: DataFrame, members: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Exact connections ``node, first`` inside the families of ``members``."""
    blocks = members.groupBy("family").agg((F.floor(F.sum("n_shingles") / BLOCK_SHINGLES) + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        members.join(blocks, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("id", "text_hash", "node", "signature", "family", "own", "low", "high")
    )
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    same = (texts["text_hash"] == placed["text_hash"]) & texts["id"].eqNullSafe(placed["id"])
    rows = placed.join(texts, same).select("family", "low", "high", "own", "node", "signature", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        if len(group) < 2:
            return pd.DataFrame({"node": [], "first": []}, dtype="int64")
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint64).reshape(len(group), -1)
        side = group["own"].to_numpy() if group["low"].iloc[0] != group["high"].iloc[0] else None
        first = settle(list(sketcher.sets(group["text"].tolist())), signatures, sketcher, side)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "first": nodes[first]})[nodes != nodes[first]]

    return rows.groupBy("family", "low", "high").applyInPandas(compare, "node long, first long")


def group_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Connect documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space and compare without regard to the
    case of A-Z. A text with fewer words is one shingle; null texts and texts
    without words are linked with nothing. Repeated rows are connected like any
    equal texts. An empty table gives an empty result.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id connected with it, itself included) and ``kept``, true for
    one row of each component. Ids may be null; a null id comes last.
    """
    groups = _grouped(spark, docs, id_column, text_column, Sketcher(width, percent))
    return groups.select(F.col("id").alias(id_column), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The rows of ``docs`` that :func:`group_near_duplicates` keeps, one of each component, with all columns."""
    groups = _grouped(spark, docs, id_column, text_column, Sketcher(width, percent))
    key = F.xxhash64("id", "text_hash").alias("row_key")
    kept = groups.where("kept").select(key, "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    found = rows.select("row", key, "text_hash").join(kept, ["row_key", "text_hash"], "left_semi")
    return found.dropDuplicates(["row_key", "text_hash"]).select("row.*")


def _grouped(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str, sketcher: Sketcher) -> DataFrame:
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = staged(spark, sketch_documents(docs, sketcher), "near-dedup")
    first = F.min(F.struct("row_id", "id", "text_hash", "n_shingles", "signature", "bands")).alias("first")
    nodes = sketches.where("n_shingles > 0").groupBy("set_key").agg(first)
    nodes = staged(spark, nodes.select("set_key", F.col("first.row_id").alias("node"), "first.*").drop("row_id"), "near-dedup")
    members = staged(spark, nodes.drop("bands", "set_key").join(_families(spark, nodes), "node"), "near-dedup")
    links = connected_components(spark, _settle_families(docs, members, sketcher))
    classes = nodes.select("set_key", "node").join(links, "node", "left")
    classes = classes.select("set_key", F.coalesce("component", "node").alias("component"))
    placed = sketches.select("id", "text_hash", "row_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    placed = staged(
        spark,
        placed.select("id", "text_hash", "row_id", "n_shingles", F.coalesce("component", "row_id").alias("component")),
        "near-dedup",
    )
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_id")
    heads = placed.groupBy("component").agg(F.min(order).alias("head"), F.count("*").alias("n")).where("n > 1")
    return placed.join(heads, "component", "left").select(
        "id",
        "text_hash",
        "n_shingles",
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        F.coalesce(F.col("head.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or in steps."""
    return group_near_duplicates(spark, read_table(spark, tables_dir, "documents"), width=3, percent=85)
