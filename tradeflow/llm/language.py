"""Language identification with a byte convolutional network.

The network learns from passages of labelled documents and is applied to every
fixed-length window of every text; a text's language is the one with the
highest probability on average over its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflow.llm.convnet import ByteConvNet
from tradeflow.llm.staging import free_name
from tradeflow.plans.tables import read_table

WINDOW = 256
PASSAGE_CHARS = 1500
UNDETERMINED = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
#: A-Z count as a-z, and all digits are one character.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[ord("0") : ord("9") + 1] = ord("0")


@dataclass
class LanguageModel:
    languages: list[str]
    net: ByteConvNet


def has_letter(text: str) -> bool:
    """True when some character is a letter; numbers such as ½, ² and Ⅷ are none."""
    return any(match[0].isalpha() for match in _WORD_CHARACTER.finditer(text))


def text_windows(text: str, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The whole text as rows of ``size`` bytes, the last one filled up with zeros, and their lengths."""
    data = _FOLD[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    rows = -(-len(data) // size)
    lengths = np.full(rows, size)
    if rows:
        lengths[-1] = len(data) - (rows - 1) * size
    return np.pad(data, (0, rows * size - len(data))).reshape(rows, size), lengths


def train_language_model(
    docs: DataFrame, text_column: str = "text", label_column: str = "lang", passages: int = 500, seed: int = 5
) -> LanguageModel:
    """Fit the network on one passage of at most ``passages`` documents per language.

    The documents are chosen by a hash of their text and the passage by the
    same hash, so the sample is repeatable. Rows without text or label are left
    out. The driver holds ``passages`` times 1,500 characters per language.
    """
    text, label = F.col(text_column), F.col(label_column)
    order = F.xxhash64(text)
    labelled = docs.where(label.isNotNull() & text.isNotNull() & (text != "")).select(
        label.cast("string").alias("label"),
        order.alias("order"),
        F.substring(text, (F.pmod(order, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))) + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"),
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    sample = labelled.withColumn("rank", rank).where(F.col("rank") <= passages).orderBy("label", "rank").collect()
    languages = sorted({row["label"] for row in sample})
    net = ByteConvNet(max(1, len(languages)), seed=seed)
    if len(languages) > 1:
        rng = np.random.default_rng(seed)
        windows, labels = [], []
        for row in sample:
            parts, lengths = text_windows(row["passage"])
            short = parts[:1].copy()  # texts shorter than a window are learned too
            short[0, rng.integers(15, 120) :] = 0
            windows += [parts[lengths >= min(WINDOW, lengths.max())], short]
            labels += [languages.index(row["label"])] * (len(windows[-2]) + 1)
        net.fit(np.concatenate(windows), np.array(labels))
    return LanguageModel(languages, net)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for the whole of ``text``.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text when the model learned no language.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for i, text in enumerate(texts):
                if model.languages and isinstance(text, str) and has_letter(text):
                    windows, lengths = text_windows(text)
                    odds = np.average(model.net.predict(windows), axis=0, weights=lengths)
                    names[i], scores[i] = model.languages[int(odds.argmax())], min(1.0, float(odds.max()))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the fields of :func:`language_of` as columns, in place of any of the same names."""
    guess = free_name(docs, "guess")
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    guessed = docs.withColumn(guess, language_of(F.col(text_column), model))
    return guessed.select(*columns, f"{guess}.lang_pred", f"{guess}.score")


def held_out(id_column: Column, parts: int, part: int) -> Column:
    """True for the ids that are kept from training: CRC-32 of the id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(id_column.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document after learning from the labelled three quarters."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = train_language_model(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
