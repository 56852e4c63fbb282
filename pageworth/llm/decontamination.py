"""Benchmark decontamination: find test passages in training texts by winnowing.

A shared passage is a window of consecutive words.  Both sides are fingerprinted
alike: of all k-grams in a window the one with the smallest hash is kept, so
equal windows keep the same k-gram, and few k-grams are looked up at all.  Where a
document's fingerprint meets one of the benchmark, the windows around it are
compared word by word, which extends the hit and removes chance matches.

Benchmarks are small beside corpora.  Their windows are sent to the tasks in
blocks of a fixed size, and each block reads the documents once, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import row_key, whole_text, without_rows
from pageworth.session import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Words in a fingerprinted k-gram.
GRAM = 5
#: Benchmark windows compared in one pass over the documents: some 50 MB with their words.
BLOCK_WINDOWS = 250_000
#: Characters of documents handled at once.
BATCH_CHARACTERS = 3_000_000
#: Spellings whose numbers a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Number of each word in any spelling of A-Z; words that the benchmark lacks count as 0."""

    def __init__(self, numbers: dict[str, int]) -> None:
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = number = self.numbers.get(word.translate(LOWER), 0)
        return number


def gram_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word numbers along the last axis."""
    count = max(0, ids.shape[-1] - size + 1)
    hashes = np.zeros((*ids.shape[:-1], count), np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ ids[..., i:i + count].astype(np.uint64)) * MULTIPLIER
    return hashes


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every run of ``window`` hashes, the first of equal ones."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = np.argmin(np.lib.stride_tricks.sliding_window_view(hashes, window), axis=1) + np.arange(len(hashes) - window + 1)
    return np.unique(least)


def window_tables(windows: dict[str, list[str]]) -> tuple[dict[str, int], dict[int, tuple]]:
    """Word numbers from 1, and for each window length its windows as (sorted hashes, rows of numbers, item ids).

    ``windows`` maps each window, its words joined by blanks, to the ids of its items.
    """
    numbers: dict[str, int] = {}
    by_length: dict[int, list[tuple[list[int], list[str]]]] = {}
    for text, items in windows.items():
        numbered = [numbers.setdefault(w, len(numbers) + 1) for w in text.split(" ")]
        by_length.setdefault(len(numbered), []).append((numbered, items))
    tables = {}
    for length, rows in by_length.items():
        ids = np.array([r for r, _ in rows], np.int64)
        hashes = gram_hashes(ids, length)[:, 0]
        order = np.argsort(hashes, kind="stable")
        tables[length] = (hashes[order], ids[order], [rows[i][1] for i in order])
    return numbers, tables


class WindowIndex:
    """Finds a benchmark's windows of ``size`` or fewer words in texts."""

    def __init__(self, numbers: dict[str, int], tables: dict[int, tuple], size: int) -> None:
        self.numbers, self.tables, self.size, self.gram = WordNumbers(numbers), tables, size, min(GRAM, size)
        self.fingerprints = np.zeros(0, np.uint64)
        if size in tables:
            self.fingerprints = np.unique(gram_hashes(tables[size][1], self.gram).min(axis=1))

    def starts(self, ids: np.ndarray, length: int) -> np.ndarray:
        """Where windows of this length may begin: around shared fingerprints, or anywhere for shorter ones."""
        last = len(ids) - length + 1
        if length < self.size:
            return np.arange(max(0, last))
        hashes, span = gram_hashes(ids, self.gram), self.size - self.gram + 1
        at = winnowed(hashes, span)
        at = at[np.isin(hashes[at], self.fingerprints)]
        starts = np.unique((at[:, None] - np.arange(span)).ravel())
        return starts[(starts >= 0) & (starts < last)]

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All occurrences as (window length, starts, rows of that length's table)."""
        for length, (hashes, windows, _) in self.tables.items():
            starts = self.starts(ids, length)
            if not len(starts):
                continue
            found = gram_hashes(ids, length)[starts]
            row = np.searchsorted(hashes, found)
            while True:  # different windows with the same hash follow each other
                inside = row < len(hashes)
                starts, found, row = starts[inside], found[inside], row[inside]
                inside = hashes[row] == found
                starts, found, row = starts[inside], found[inside], row[inside]
                if not len(starts):
                    break
                equal = np.ones(len(starts), bool)
                for i in range(length):
                    equal &= ids[starts + i] == windows[row, i]
                yield length, starts[equal], row[equal]
                starts, found, row = starts[~equal], found[~equal], row[~equal] + 1


def mark_texts(texts: list[str], index: WindowIndex) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text its number of words, the spans of hit words (start, end) and the ids of the items found."""
    numbered = [[*map(index.numbers.__getitem__, WORD.findall(t))] for t in texts]
    # texts lie behind each other, with a 0 in between that no window has
    begins = np.cumsum([0, *[len(n) + 1 for n in numbered]])
    ids = np.zeros(begins[-1], np.int64)
    for begin, row in zip(begins, numbered):
        ids[begin:begin + len(row)] = row
    change = np.zeros(len(ids) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for length, starts, rows in index.find(ids):
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        places = np.searchsorted(begins, starts, side="right") - 1
        for place, row in np.unique(np.stack([places, rows], axis=1), axis=0):
            items.setdefault(int(place), set()).update(index.tables[length][2][row])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)))
    spans: dict[int, list[tuple[int, int]]] = {}
    for place, start, end in zip(np.searchsorted(begins, edges[::2], side="right") - 1, edges[::2], edges[1::2]):
        spans.setdefault(int(place), []).append((int(start - begins[place]), int(end - begins[place])))
    return [(len(row), spans.get(i, []), sorted(items.get(i, ()))) for i, row in enumerate(numbered)]


def parts_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where their texts, in the second column, exceed BATCH_CHARACTERS; a longer text is a part of its own."""
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, before + BATCH_CHARACTERS, side="right")))
            yield batch.slice(start, end - start)
            start = end


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans without overlaps, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows with the ids of their items: window, items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = [w.translate(LOWER) for w in WORD.findall(text.as_py())]
                found = list({" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} - {""})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([item] * len(found), pa.string())],
                                                 ["window", "item"])

    return (benchmark.select(F.col("item_id").cast("string"), whole_text()).mapInArrow(cut, "window string, item string")
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Which words of each document also stand in a benchmark item, in a run of at least ``size`` words.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark.  Words are runs of letters and digits with A-Z in lower case.
    An item of fewer than ``size`` words counts where all of it occurs; null and
    empty texts have no words.  Rows that repeat an ``item_id`` are parts of one
    item; words of items without an id are hit, but no item is named.  Repeated
    documents are returned as often as they occur.

    Returns doc_id, n_words, spans (start and end of the hit words, counted in
    words) and items (sorted ids).
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    blocks = max(1, math.ceil(windows.count() / block_windows))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    names = ["doc_id", "text", "n_words", "spans", "items"]
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
    rows = docs.select("doc_id", whole_text().alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"))

    def marker(sent: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = WindowIndex(*sent.value, size)
            for part in parts_by_length(batches):
                marked = mark_texts(part.column(1).to_pylist(), index)
                if blocks > 1:
                    before = zip(part.column(3).to_pylist(), part.column(4).to_pylist())
                    marked = [(n, merged_spans([*((s["start"], s["end"]) for s in old), *spans]), sorted({*ids, *items}))
                              for (n, spans, items), (old, ids) in zip(marked, before)]
                columns = [[n for n, _, _ in marked], [[{"start": a, "end": b} for a, b in s] for _, s, _ in marked],
                           [i for _, _, i in marked]]
                text = pa.nulls(part.num_rows, pa.string()) if last else part.column(1)
                yield pa.RecordBatch.from_arrays([part.column(0), text, *map(pa.array, columns, types)], names)

        return mark

    for block in range(blocks):
        found = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()  # about block_windows rows
        sent = spark.sparkContext.broadcast(window_tables({r["window"]: r["items"] for r in found}))
        rows = rows.mapInArrow(marker(sent, block == blocks - 1), schema)
        if block < blocks - 1:
            rows = stored(rows, "marked-documents")
    return rows.drop("text")


def overlap_report(overlap: DataFrame) -> DataFrame:
    """Counts and digests of an overlap: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return overlap.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                          (hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark, all columns kept."""
    found = benchmark_overlap(docs.withColumn("doc_id", row_key()), benchmark, size)
    return without_rows(docs, found.where(F.size("spans") > 0))
