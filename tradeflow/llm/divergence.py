"""How the sources of a corpus differ in the words they use, per language.

For every source the operator tells how far it lies from each other source of
its language, and which words set it apart from the language as a whole. The
distance is the chi-square divergence of the two word distributions, in whole
numbers: every word has a smoothed chance in parts per thousand million, and each
word adds ``(p - q)**2 / q`` rounded down, so results are the same on any cluster.

Comparing all sources over all words is a cube of (source, source, word). It is
cut into cells of at most ``GROUPS`` x ``GROUPS`` sources and about ``TERMS``
words. A task gets the counts of one cell, which do not grow with the corpus,
fills in the words that a source lacks, and returns one partial sum for each pair;
adding them along the word axis gives the divergence. Words that neither block of
sources uses are the same sum for every word and are added in one step.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.staging import staged
from tradeflow.plans.tables import read_table

#: Chances are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Sources along each side of a cell, and words in it on average.
GROUPS, TERMS = 64, 4096
#: Words held while counting before they are passed on, and bytes of a text that are split at once.
HELD_TERMS, PIECE = 400_000, 1 << 20

#: A-Z becomes a-z, other letters and all bytes of non-ASCII characters stay, the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: str) -> Iterator[list[bytes]]:
    data = text.encode("utf-8", "surrogatepass").translate(_LETTERS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE) if len(data) - start > PIECE else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_batches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Word counts per language and source; the empty word stands for the source itself."""

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in held.items():
            used = documents[lang, source]
            columns = [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())]
            columns.append(pa.array([used[t] for t in terms], pa.int64()))
            same = [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*same, *columns], names=["lang", "source", "term", "n", "documents"])

    held, documents = (defaultdict(lambda: Counter({b"": 0})) for _ in range(2))
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms, used, seen = held[lang, source], documents[lang, source], set()
            size -= len(terms)
            for words in _pieces(text):
                terms.update(words)
                seen.update(words)
            used.update(seen)
            size += len(terms)
            if size > most:
                yield from counted()
                held.clear()
                documents.clear()
                size = 0
    yield from counted()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` and ``documents`` of every word per language and source.

    Each source also has one row with an empty word. Tasks count before anything is shuffled.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (lang, source, text)))
    most = HELD_TERMS
    counts = named.mapInArrow(lambda batches: _count_batches(batches, most), "lang string, source string, term string, n long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def chance(count: Column, total: Column) -> Column:
    """``1 + floor(PARTS * (count + 1) / total)``, divided in two steps so that no product leaves 64 bits."""
    total = F.greatest(total, F.lit(1))
    first = (count + 1) * 100_000
    rest = (first % total) * (PARTS // 100_000)
    return 1 + F.call_function("div", first, total) * (PARTS // 100_000) + F.call_function("div", rest, total)


def _share(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(key: tuple, cell: pd.DataFrame, size: int) -> pd.DataFrame:
    """Partial divergences of all pairs between two blocks of sources, over the words of one cell."""
    lang, low, high, _ = key
    lacking = cell["term"].isna().to_numpy()
    members = cell[lacking].sort_values("member")
    numbers, base = members["member"].to_numpy(), members["p"].to_numpy()
    used = cell[~lacking]
    codes, terms = pd.factorize(used["term"])
    p = np.repeat(base[:, None], len(terms), axis=1)
    p[np.searchsorted(numbers, used["member"].to_numpy()), codes] = used["p"].to_numpy()
    right = np.flatnonzero(numbers // size == high)
    out = []
    for a in np.flatnonzero(numbers // size == low):
        gap = (p[a] - p[right]) ** 2
        out.append((numbers[a], numbers[right], (gap // p[right]).sum(axis=1)))
        if low != high:
            out.append((numbers[right], numbers[a], (gap // p[a]).sum(axis=1)))
    frames = [pd.DataFrame({"lang": lang, "a": a, "b": b, "value": value, "terms": len(terms)}) for a, b, value in out]
    result = pd.concat(frames)
    return result[result["a"] != result["b"]]


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """Divergence between sources, and the words that set each source apart.

    Words are runs of ASCII letters and non-ASCII characters, with A-Z in lower
    case; those in fewer than ``least_documents`` documents of their language are
    left out. Null texts, languages and sources count as empty; every row is a
    document of its own, whatever its other columns hold, and an empty table
    gives no rows. A source without any word still takes part.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is
    another source of the language and the value the divergence from it. In part
    ``term`` it is a word that the source uses more than its language does, with
    what it adds to the divergence, for the ``top_terms`` largest. Ranks go by
    falling value, then by item in UTF-8 order.
    """
    spark = docs.sparkSession
    per_term = Window.partitionBy("lang", "term")
    counts = (
        term_counts(docs, text, lang, source)
        .withColumns({"lang_documents": F.sum("documents").over(per_term), "lang_n": F.sum("n").over(per_term)})
        .where((F.col("term") == "") | (F.col("lang_documents") >= least_documents))
        .drop("documents", "lang_documents")
    )
    counts = staged(spark, counts, "source-terms")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
    langs = kept.agg(F.sum("n").alias("lang_total"), (F.count("term") - 1).alias("vocabulary"))
    by_source = Window.partitionBy("lang").orderBy("source")
    sources = (
        totals.join(langs, "lang")
        .withColumn("member", F.row_number().over(by_source).cast("long") - 1)
        .withColumn("blocks", F.expr(f"count(*) over (partition by lang) + {GROUPS - 1}") / GROUPS)
        .withColumn("base", chance(F.lit(0), F.col("total") + F.col("vocabulary")))
    )
    sources = staged(spark, sources.withColumn("blocks", F.floor("blocks")), "sources")

    used = (
        counts.where("term != ''")
        .join(sources, ["lang", "source"])
        .withColumn("p", chance(F.col("n"), F.col("total") + F.col("vocabulary")))
    )

    slices = F.greatest(F.ceil(F.col("vocabulary") / TERMS), F.lit(1))
    mine = F.floor(F.col("member") / GROUPS)
    members = sources.select("lang", "blocks", "member", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), F.lit(None).cast("string").alias("term"), F.col("base").alias("p"))
    entries = used.select("lang", "blocks", "member", F.pmod(F.xxhash64("term"), slices).alias("slice"), "term", "p")
    cells = (
        members.unionByName(entries)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lang", F.least(mine, "other").alias("low"), F.greatest(mine, "other").alias("high"), "slice", "member", "term", "p")
    )
    size = GROUPS
    partial = cells.groupBy("lang", "low", "high", "slice").applyInPandas(
        lambda key, cell: _cell(key, cell, size), "lang string, a long, b long, value long, terms long"
    )
    summed = partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    left = sources.select("lang", F.col("member").alias("a"), "source", F.col("base").alias("p"), "vocabulary")
    right = sources.select("lang", F.col("member").alias("b"), F.col("source").alias("item"), F.col("base").alias("q"))
    pairs = (
        summed.join(left, ["lang", "a"])
        .join(right, ["lang", "b"])
        .withColumn("value", F.col("value") + (F.col("vocabulary") - F.col("terms")) * _share(F.col("p"), F.col("q")))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    q = chance(F.col("lang_n"), F.col("lang_total") + F.col("vocabulary"))
    terms = (
        used.withColumn("q", q)
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _share(F.col("p"), F.col("q")).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        pairs.withColumn("rank", F.row_number().over(by_value)),
        terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms),
    ]
    return ranked[0].unionByName(ranked[1])


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents``, over all texts."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
