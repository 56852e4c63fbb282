"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained by follow-the-regularised-leader with an elastic-net
penalty on a bounded sample; the document frequencies cover every labelled
text.  A temperature fitted on held-back sample rows calibrates the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FEATURES = 1 << 15
ORDERS = (1, 2, 3)
#: Labelled texts that the weights are trained on, shared evenly among the languages.
TRAINING_ROWS = 5_000
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character n-gram occurs in the whole text, lower-cased."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    counts = np.zeros(FEATURES)
    mixed = np.zeros(len(codes), np.uint64)
    for order in ORDERS:
        mixed = mixed[: len(codes) - order + 1] * np.uint64(0x100000001B3) + codes[order - 1:]
        hashed = ((mixed + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
        counts += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
        if len(codes) <= order:
            break
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = counts * idf
    norm = math.sqrt(weighted @ weighted)
    return weighted / norm if norm else weighted


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) from sparse rows (feature numbers, values, class)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, values, label in rows:
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    grid = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and in how many each n-gram occurs, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([seen.tobytes()], pa.binary())], ["n", "seen"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        seen = sum(np.frombuffer(b, np.int64) for b in parts["seen"])
        return pd.DataFrame({"n": [parts["n"].sum()], "seen": [seen.tobytes()]})

    # partial sums of the tasks are added in 32 groups, so the driver gets 32 vectors at most
    sums = (texts.select("text").mapInArrow(count, "n long, seen binary").withColumn("_part", F.spark_partition_id() % 32)
            .groupBy("_part").applyInPandas(add, "n long, seen binary").collect())
    return sum(r["n"] for r in sums), sum((np.frombuffer(r["seen"], np.int64) for r in sums), np.zeros(FEATURES, np.int64))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(tf_idf(ngram_counts(text), self.idf) @ self.weights / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the rows (doc_id, text, lang) that have both a text and a language."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one for each language
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros(0), 1.0)
    languages = sorted(sizes)
    total, seen = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + seen)) + 1e-3
    share = training_rows / len(sizes)
    chance = F.lit(0.0)
    for lang, size in sizes.items():
        chance = F.when(F.col("lang") == lang, F.lit(share / size)).otherwise(chance)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                x = tf_idf(ngram_counts(text.as_py()), idf)
                at = np.flatnonzero(x)
                rows.append((lang, at.astype(np.int32).tobytes(), x[at].astype(np.float32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.string(), pa.binary(), pa.binary()))], ["lang", "features", "vals"])

    sample = drawn.orderBy(F.xxhash64("doc_id", F.lit("order"))).select("text", "lang")
    rows = [(np.frombuffer(r["features"], np.int32), np.frombuffer(r["vals"], np.float32).astype(float),
             languages.index(r["lang"])) for r in sample.mapInArrow(vectors, "lang string, features binary, vals binary").collect()]
    kept_back, train = rows[::5] if len(rows) >= 50 else rows, rows if len(rows) < 50 else [
        r for i, r in enumerate(rows) if i % 5]
    weights = train_ftrl(train, len(languages))
    logits = np.array([v @ weights[at] for at, v, _ in kept_back])
    temperature = fit_temperature(logits, np.array([c for *_, c in kept_back])) if len(kept_back) else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every whole text, learning from the rows that are not held out.

    Reads ``doc_id``, ``text`` and, for learning only, ``lang``; other columns
    are ignored.  Texts that are null or have no letter are ``und`` with score
    0, and so is every text when there is nothing to learn from.  Repeated rows
    are returned as often as they occur.  Returns doc_id, held_out, lang_pred,
    score.
    """
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    fitted = fit_languages(rows.where(~F.col("held_out")))
    sent = docs.sparkSession.sparkContext.broadcast(  # of fixed size for each language
        (fitted.languages, fitted.idf, fitted.weights, fitted.temperature))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*sent.value)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
