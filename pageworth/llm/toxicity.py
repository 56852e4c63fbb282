"""Toxicity by nearest labelled examples, with exact TF-IDF cosine.

Texts are compared on terms that mark toxic examples: words, and the beginnings
of words, which also catch compounds never seen before.  The examples' vectors
lie in an inverted index whose postings are cut into blocks with the largest
weight of each.  A search adds up these largest weights to bound every block,
goes through the blocks from the highest bound down and stops when no block left
can beat the neighbours it has, so the neighbours are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text
from pageworth.session import stored

#: Labelled texts that serve as examples, at most about this many; either label may fill half of them.
EXAMPLES = 10_000
VOCABULARY = 5_000
STEMS = (4, 5, 6)
#: Chance that random labels give even one marking term.
CHANCE = 0.05
#: Words whose terms a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
BLOCK = 64
NEIGHBOURS = 15
WORD = re.compile(r"\w+")


def word_terms(word: str) -> list[str]:
    """The word and, where it is longer, its stems, marked by a trailing ``-``."""
    return [word, *[word[:size] + "-" for size in STEMS if len(word) > size]]


class WordTerms(dict):
    """The numbers of the chosen terms that a word stands for; most words have none."""

    def __init__(self, terms: dict[str, int]) -> None:
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        return found

    def counts(self, text: str) -> Counter:
        """How often each chosen term occurs in the text."""
        return Counter(chain.from_iterable(map(self.__getitem__, WORD.findall(text.lower()))))


class ExampleIndex:
    """Block-max inverted index of unit vectors with labels."""

    def __init__(self, vectors: list[dict[int, float]], labels: list[int], ids: list[int]) -> None:
        # examples with the same main term lie together, so that few blocks have high bounds
        order = sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get), ids[i]))
        self.labels, self.ids = np.array([labels[i] for i in order]), [ids[i] for i in order]
        self.blocks = -(-len(order) // BLOCK)
        self.most: dict[int, np.ndarray] = {}
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for at, i in enumerate(order):
            for term, weight in vectors[i].items():
                most = self.most.setdefault(term, np.zeros(self.blocks))
                most[at // BLOCK] = max(most[at // BLOCK], weight)
                places, weights = self.postings.setdefault((term, at // BLOCK), ([], []))
                places.append(at % BLOCK)
                weights.append(weight)

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` examples of highest cosine above 0 as (cosine, place); of equal ones the first places."""
        bounds = np.zeros(self.blocks)
        for term, weight in vector.items():
            if term in self.most:
                bounds += weight * self.most[term]
        found: list[tuple[float, int]] = []
        for block in np.lexsort((np.arange(self.blocks), -bounds)):
            if not bounds[block] or len(found) == k and bounds[block] < found[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in vector.items():
                if (term, block) in self.postings:
                    places, weights = self.postings[term, block]
                    scores[places] += weight * np.array(weights)
            hits = np.flatnonzero(scores)
            found = sorted([*found, *((round(float(scores[i]), 12), int(block) * BLOCK + int(i)) for i in hits)],
                           key=lambda x: (-x[0], x[1]))[:k]
        return found


class ToxicityModel:
    """Scores texts by their nearest examples."""

    def __init__(self, terms: dict[str, int], idf: list[float], vectors: list[dict[int, float]], labels: list[int],
                 ids: list[int], weights: list[float], blank: float, prior: float) -> None:
        self.terms, self.idf, self.blank, self.prior = WordTerms(terms), idf, blank, prior
        self.index = ExampleIndex(vectors, labels, ids)
        self.weights = dict(zip(labels, weights))  # by label
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def score(self, text: str) -> tuple[float, list[int]]:
        """Probability of label 1 and the ids of the nearest examples."""
        vector = unit_vector(text, self.terms, self.idf)
        key = tuple(sorted(vector.items()))
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            near = self.index.nearest(vector) if vector else []
            shares = [(s * self.weights[self.index.labels[i]], self.index.labels[i]) for s, i in near]
            total = sum(s for s, _ in shares)
            votes = sum(s * label for s, label in shares)
            # one neighbour's worth of prior belief keeps scores of few or far neighbours moderate
            self.known[key] = (float((votes + self.prior) / (total + 1)) if near else self.blank,
                               [self.index.ids[i] for _, i in near[:3]])
        return self.known[key]


def unit_vector(text: str, terms: WordTerms, idf: list[float]) -> dict[int, float]:
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in terms.counts(text).items()}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in sorted(weights.items())} if norm else {}


def marking_terms(examples: DataFrame, size: int = VOCABULARY) -> list[str]:
    """Terms that are far more frequent in toxic examples than in others, strongest first."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for term in set(chain.from_iterable(map(word_terms, set(WORD.findall(text.as_py().lower()))))):
                    seen.setdefault(term, [0, 0])[toxic] += 1
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([c for c, _ in seen.values()]),
                                              pa.array([t for _, t in seen.values()])], ["term", "clean", "toxic"])

    sizes = examples.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    if not toxic or not clean:
        return []
    counts = stored(examples.select("text", "toxic").mapInArrow(terms, "term string, clean long, toxic long")
                    .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                    .withColumn("n", F.col("clean") + F.col("toxic")).where("n >= 5"), "term-counts")
    # how unlikely so many toxic examples are if labels were dealt at random: the tail of a binomial is below exp(-evidence)
    share, expected = F.col("toxic") / F.col("n"), toxic / (toxic + clean)
    evidence = F.col("n") * (share * F.log(share / expected)
                             + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0))
    odds = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    marking = counts.where("toxic > 0").withColumn("evidence", evidence).where(
        (odds > 8) & (F.col("evidence") > math.log(max(1, counts.count()) / CHANCE)))
    return [r["term"] for r in marking.orderBy(F.desc("evidence"), "term").limit(size).collect()]


def inverse_frequencies(docs: DataFrame, terms: dict[str, int]) -> list[float]:
    """Inverse document frequency of each term over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total, chosen = Counter(), 0, WordTerms(terms)
        for batch in batches:
            for text in batch.column(0):
                seen.update(chosen.counts(text.as_py()).keys())
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array([-1, *seen], pa.int32()), pa.array([total, *seen.values()], pa.int64())],
                                         ["term", "n"])

    counts = {r["term"]: r["n"] for r in docs.select(whole_text()).mapInArrow(count, "term int, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one for each term
    return [math.log((1 + counts[-1]) / (1 + counts.get(i, 0))) + 1 for i in range(len(terms))]


def draw_examples(docs: DataFrame, labels: DataFrame, held_out: Column, size: int = EXAMPLES) -> DataFrame:
    """Distinct labelled texts (doc_id, text, toxic, weight), drawn by a hash of the id, outside the held-out part.

    A rare label is drawn whole, up to half of ``size``.  ``weight`` makes up for
    it: how many labelled texts an example stands for, 1 for the label drawn more fully.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1) & ~held_out)
    counts = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    shares = [min(1.0, (size - min(counts[1 - label], size // 2)) / max(1, counts[label])) for label in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    drawn = stored(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
                   .groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "example-labels")
    weight = F.when(F.col("toxic") == 1, max(shares) / shares[1]).otherwise(max(shares) / shares[0])
    return stored(docs.select("doc_id", whole_text().alias("text")).join(drawn, "doc_id")
                  .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
                  .withColumn("weight", weight), "examples")


def toxic_share(rows: list) -> float:
    """Share of toxic texts among those that the examples stand for."""
    return sum(r["weight"] * r["toxic"] for r in rows) / sum(r["weight"] for r in rows) if rows else 0.0


def learn_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> Broadcast:
    """The examples and statistics that ``ToxicityModel`` scores by; see ``score_toxicity``."""
    examples = draw_examples(docs, labels, held_out)
    terms = {t: i for i, t in enumerate(marking_terms(examples))}
    idf = inverse_frequencies(docs, terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = WordTerms(terms)
        for batch in batches:
            found = [unit_vector(t.as_py(), chosen, idf) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array([list(v) for v in found], pa.list_(pa.int32())),
                 pa.array([list(v.values()) for v in found], pa.list_(pa.float64()))], ["id", "toxic", "weight", "terms", "weights"])

    rows = (examples.select(F.col("doc_id").cast("long"), "text", "toxic", "weight")
            .mapInArrow(vectors, "id long, toxic int, weight double, terms array<int>, weights array<double>").collect())  # EXAMPLES rows
    blank = [r for r in rows if not r["terms"]]
    marked = [r for r in rows if r["terms"]]
    return docs.sparkSession.sparkContext.broadcast((
        terms, idf, [dict(zip(r["terms"], r["weights"])) for r in marked], [r["toxic"] for r in marked],
        [r["id"] for r in marked], [r["weight"] for r in marked], toxic_share(blank), toxic_share(rows)))

def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text by the labelled examples nearest to it.

    Reads ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``toxic``
    (0 or 1, other values are ignored) of the labels; ``held_out`` is a
    condition on ``doc_id`` that marks documents never to learn from.  Texts
    without any marking term, empty and null ones included, get the share of
    toxic texts among such examples; without examples every score is 0.
    Repeated rows are returned as often as they occur.  Returns doc_id,
    held_out, score, predicted and evidence, the ids of the nearest examples.
    """
    sent = learn_toxicity(docs, labels, held_out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in batches:
            found = [model.score(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([int(s >= 0.5) for s, _ in found], pa.int32()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "held_out", "score", "predicted", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out.alias("held_out"), whole_text().alias("text")).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int, evidence array<long>")


def drop_toxic(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` without the texts predicted toxic, all columns kept; each row is decided by its own text."""
    sent, text = learn_toxicity(docs, labels, held_out), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*sent.value)
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py() or "")[0] < 0.5 for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
