"""Language identification: multinomial naive Bayes over hashed character n-grams.

``train`` counts the n-grams of a bounded sample of labelled documents as a Spark
job and keeps one small log-probability matrix. ``identify`` broadcasts it and
scores whole texts in Arrow batches, gathering matrix rows with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Characters scored at once, which bounds the memory of a batch.
CHUNK_CHARS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """``weights[n-gram slot, language]`` holds log probabilities; ``prior[language]`` the log share of documents."""

    languages: tuple[str, ...]
    weights: np.ndarray
    prior: np.ndarray
    orders: int
    bits: int


def _slots(chars: np.ndarray, orders: int, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, the matrix slot of the n-gram that starts at each character."""
    grams = np.zeros(len(chars), np.uint32)
    padded = np.concatenate([chars, np.full(orders, 32, np.uint32)])
    for n in range(orders):
        grams = (grams + padded[n : n + len(chars)] + np.uint32(1)) * np.uint32(0x9E3779B1)
        yield ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits)) + np.uint32(n << bits)


def _packed(texts: list[str], orders: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts as (first text, characters, starts, ends); spaces after each text keep n-grams apart."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts):
        group.append(text.lower())
        size += len(group[-1])
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            lengths = np.array([len(x) for x in group])
            chars = np.frombuffer((" " * orders).join([*group, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = np.cumsum(lengths + orders) - lengths - orders
            yield first, chars, starts, starts + lengths
            first, size, group = i + 1, 0, []


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    documents_per_language: int = 1500, orders: int = 3, bits: int = 15, smoothing: float = 0.05, max_languages: int = 500,
) -> LanguageModel:
    """Fits the model on about ``documents_per_language`` whole documents of each language.

    The sample is drawn by a hash of ``key``, so reruns agree. Rows without a label,
    a key or a letter teach nothing; without any row left the model knows no
    language. More than ``max_languages`` labels are an error: the matrix is
    broadcast, and this bounds it.
    """
    usable = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).filter(
        F.col("k").isNotNull() & F.col("l").isNotNull())
    sizes = {r["l"]: r["count"] for r in usable.groupBy("l").count().orderBy("l").limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((orders << bits, 0), np.float32), np.zeros(0), orders, bits)
    rates = F.create_map(*[F.lit(x) for name in languages for x in (name, documents_per_language / sizes[name])])
    sample = usable.filter(
        (F.pmod(F.xxhash64("k"), F.lit(1_000_000)) / 1e6 < rates[F.col("l")]) & F.col("t").rlike(r"\p{L}"))
    index = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("l").to_pylist(), object)
            texts = np.array(batch.column("t").to_pylist(), object)
            for name in set(names):
                total = totals.setdefault(name, np.zeros(orders << bits, np.int64))
                for _, chars, starts, ends in _packed(list(texts[names == name]), orders):
                    inside = np.zeros(len(chars) + 1, np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    inside = np.cumsum(inside[:-1]).astype(bool)
                    for slots in _slots(chars, orders, bits):
                        total += np.bincount(slots[inside], minlength=orders << bits)
        for name, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "language": pa.array(np.full(len(slots), index[name], np.int32)),
                "slot": pa.array(slots.astype(np.int32)), "n": pa.array(total[slots])})

    counted = sample.select("l", "t").mapInArrow(count, "language int, slot int, n long")
    table = counted.groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((orders << bits, len(languages)))
    counts[table["slot"], table["language"]] = table["n"]
    per_order = counts.reshape(orders, 1 << bits, len(languages)) + smoothing
    weights = np.log(per_order / per_order.sum(axis=1, keepdims=True)).reshape(orders << bits, -1)
    documents = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, weights.astype(np.float32), np.log(documents / documents.sum()), orders, bits)


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of its likeliest language and that language's posterior probability."""
    scores = np.tile(model.prior, (len(texts), 1))
    for first, chars, starts, ends in _packed(texts, model.orders):
        rows = sum(model.weights[slots] for slots in _slots(chars, model.orders, model.bits))
        bounds = np.column_stack([starts, ends]).ravel()
        scores[first : first + len(starts)] += np.where(
            (ends > starts)[:, None], np.add.reduceat(rows, bounds, axis=0, dtype=np.float64)[::2], 0)
    best = scores.argmax(axis=1)
    return best, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)


def predictor(model: LanguageModel, documents: DataFrame) -> Column:
    """``predictor(model, df)("text")``: a column of (lang, score), with the matrix broadcast once."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        best, score = score_texts(known, list(texts))
        return pd.DataFrame({"lang": np.array(known.languages, object)[best], "score": score})

    return predict


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns, and ``lang_pred`` and ``score`` (0 to 1; existing columns of these names are replaced).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Repeated texts get equal answers.
    """
    if not model.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    guess = predictor(model, documents)(F.when(has_letter, F.col(text)).otherwise(""))
    found = documents.select(F.struct("*").alias("row"), has_letter.alias("known"), guess.alias("guess"))
    keep = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("lang_pred", "score")]
    return found.select(
        *keep, F.when(F.col("known"), F.col("guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), F.col("guess.score")).otherwise(0.0).alias("score"))
