"""Benchmark passages in documents against a search of every window; all texts are made up for the tests."""

import random
import re

import pytest

from pageworth.llm.decontamination import benchmark_overlap, drop_contaminated, overlap_report

DOCS = "doc_id long, text string, items string, spans long"


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected_overlap(docs, items, size):
    found = {}
    for doc_id, text in docs:
        words, hit, named = words_of(text), set(), set()
        for item_id, item in items:
            wanted = words_of(item)
            length = min(size, len(wanted))
            windows = {tuple(wanted[i:i + length]) for i in range(len(wanted) - length + 1)} if length else set()
            for i in range(len(words) - length + 1):
                if tuple(words[i:i + length]) in windows:
                    hit.update(range(i, i + length))
                    named.add(str(item_id))
        found[doc_id] = (len(words), sorted(hit), sorted(named))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["a", "the", "Sun", "é", "東京", "x1", "B", "of"]  # so few words that windows meet by chance

    def text(count):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(count))

    items = [(i, text(rng.choice([0, 1, 3, 5, 6, 7, 12, 25]) + 4)) for i in range(12)]
    items += [(0, items[1][1]), (20, None), (21, ""), (22, "?!"), (23, "only"), (24, "the the the the the the the")]
    docs = [(i, text(rng.choice([3, 40, 400]))) for i in range(80)]
    docs += [(100 + i, f"{text(7)} {(t or '').upper()} {text(5)}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "!"), (203, "the " * 5_000), (204, text(30_000)), (205, "An only child")]
    return docs, items


@pytest.mark.parametrize(("size", "block_windows"), [(10, 250_000), (6, 20), (3, 250_000)])
def test_overlap_equals_search_of_all_windows(spark, texts, size, block_windows):
    docs, items = texts
    overlap = benchmark_overlap(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS),
                                spark.createDataFrame(items, "item_id long, text string"), size, block_windows)
    found = {r["doc_id"]: (r["n_words"], [w for s in r["spans"] for w in range(s["start"], s["end"])], r["items"])
             for r in overlap.collect()}
    assert found == expected_overlap(docs, items, size)


def test_empty_tables_and_filter(spark):
    docs = spark.createDataFrame([(1, "one two three four", "x", 1), (None, "free", "x", 1), (2, "free", "x", 1)], DOCS)
    items = spark.createDataFrame([(7, "Two, three")], "item_id long, text string")
    assert [tuple(r)[:4] + (r["contaminated"],) for r in overlap_report(benchmark_overlap(docs.where("doc_id = 1"), items)).collect()] \
        == [(1, 4, 2, 1, True)]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert {tuple(r["items"]) for r in benchmark_overlap(docs, items.limit(0)).collect()} == {()}
    assert sorted(str(r["doc_id"]) for r in drop_contaminated(docs, items).collect()) == ["2", "None"]
