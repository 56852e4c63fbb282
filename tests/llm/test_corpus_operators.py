"""The corpus operators against brute force on small tables; all texts are made up for the tests."""

import base64
import functools
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pageworth.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from pageworth.llm.components import connected_components
from pageworth.llm.tokens import byte_level_encoder, read_tokenizer, text_ids
from pageworth.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, kept string, component long"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Odd documents: null, empty, blank, very long, repeated, nearly equal."""
    long = words(1, 300)
    near = [long.replace(" ", "  ", 1), long.upper(), long + " tail", long[: len(long) // 2], long.replace("a", "b", 2)]
    odd = [None, "", " \n\t", "word", "Word", "é中\U0001f600 <|endoftext|> x", words(2, 20_000)]
    return dict(enumerate([*odd, *odd, long, *near, *[words(100 + i, 30) for i in range(60)]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "extra", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        group = groups[t or ""]
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group), hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert sorted(exact_dedup.drop_exact_duplicates(docs).columns) == sorted(docs.columns)


@pytest.mark.parametrize("bits", [0, 3])
def test_filters_merge_without_loss(bits):
    rng = np.random.default_rng(1)
    parts = [rng.integers(-(1 << 63), 1 << 63, 500).repeat(rng.integers(1, 4, 500)) for _ in range(3)]
    blocks = defaultdict(list)
    for part in parts:
        for quotient, remainders, counts in exact_dedup.filter_blocks(part, bits):
            blocks[quotient].append((remainders, counts))
    merged = Counter()
    for quotient, held in blocks.items():
        for remainder, count in zip(*exact_dedup.merge_block(*map(list, zip(*held)))):
            merged[(quotient << (64 - bits)) + int(remainder)] = int(count)
    assert merged == Counter(np.concatenate(parts).view(np.uint64).tolist())


def shingle_set(text, n=2):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    w = [x for x in w if x]
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def test_near_duplicates(docs, texts, empty):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    part = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if all(part[part[i]] == part[i] for i in part):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, 2).collect()}
    assert got == {i: (len(sets[i]), part[i], part[i] == i) for i in texts}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_nodes_are_branched_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SETS", 8)
    base = words(5, 200).split()
    rows = [(i, " ".join([*base[:i % 20], f"new{i}", *base[i % 20 + 1:]])) for i in range(60)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_shards(docs, texts, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty).count() == 0


def test_small_groups_of_equal_texts_stay_in_one_shard(spark):
    rows = [(i, f"text {i % 4_000} " + "x" * 50) for i in range(12_000)]  # groups of three, each far below a shard
    found = defaultdict(set)
    sizes = Counter()
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(found) == 4_000 and all(len(s) == 1 for s in found.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_written_shards_hold_every_row(spark, docs, texts, tmp_path):
    odd = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    sharding.write_shards(odd, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards")).select(*odd.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, odd.collect()))


def test_shards_split_a_hot_text(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same text").otherwise(
        F.concat(F.lit("own "), (F.col("id") + 10_000).cast("string"))).alias("text"))
    sizes = [r["b"] for r in sharding.assign_shards(rows, 8).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.01}, {"a": 0.99, "b": 0.01},
    {"large": 249.0} | {f"s{i}": 1.0 for i in range(249)}, {f"s{i}": 1.0 for i in range(1000)},
    {f"s{i}": 1.62 ** i for i in range(20)}])
def test_mixture_stays_within_one_block_of_exact_weights(spark, weights):
    total, length = sum(weights.values()), 3000
    rows = spark.createDataFrame([(k, int(length * w / total) + 3) for k, w in weights.items()], "source string, n int")
    rows = rows.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id"))
    # a document fills half a block
    mixed = mixing.mix_sources(rows, weights, size=F.lit(50), block_size=100).select("slot", "source").collect()
    order = [r["source"] for r in sorted(mixed) if r["slot"] < length]
    assert len({r["slot"] for r in mixed}) == len(mixed) and len(order) == length
    share = np.array([w / total for w in weights.values()])
    taken = np.cumsum(np.array(order)[:, None] == np.array(list(weights)), axis=0)
    assert np.abs(taken - np.arange(1, length + 1)[:, None] * share).max() < 2


@pytest.mark.parametrize("weight", [1, 2, 50, 317, 500])
def test_slots_lie_between_release_and_deadline(spark, weight):
    weights, slots = {"a": weight, "b": 1000 - weight}, 3000
    steps = mixing.schedule_steps(weights)
    taken = []
    for lane, w in weights.items():
        count = slots * w // 1000
        way = spark.createDataFrame([([dict(zip(("own", "both", "first"), s)) for s in steps[lane]],)],
                                    "_steps array<struct<own: long, both: long, first: int>>")
        found = way.crossJoin(spark.range(count).withColumnRenamed("id", "_turn")).select("_turn", F.expr(mixing.SLOT).alias("slot"))
        for turn, slot in found.collect():
            assert turn * 1000 // w <= slot < -(-(turn + 1) * 1000 // w)
            taken.append(slot)
    assert sorted(taken) == list(range(slots))


def test_every_source_has_its_own_weight(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000).cast("string").alias("source"))
    mixed = mixing.mix_sources(rows, size=F.lit(50), block_size=100).orderBy("slot").limit(1000)
    assert mixed.select("source").distinct().count() == 1000


def test_mixture_holds_every_document_once(docs, texts, empty):
    rows = mixing.mix_sources(docs, {"s0": 1.0, None: 2.0}, block_size=100).select("document.doc_id", "slot", "source").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_token_counts_and_cache(docs, texts, empty, tmp_path):
    known = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    cache = str(tmp_path / "cache")
    for _ in range(2):  # the second run finds all counts in the cache
        got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), cache).collect()}
        assert got == {i: len(known.encode(t or "", add_special_tokens=False)) for i, t in texts.items()}
    assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(empty, tokenizer("word_bpe_49k.json"), str(tmp_path / "none")).count() == 0


def test_fast_encoder_gives_the_tokenizer_files_ids(texts):
    known = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    fast = byte_level_encoder(read_tokenizer(tokenizer("byte_bpe_50k.json")))
    for t in [*texts.values(), "a  b \n\n c\r\n\x1c  it's I'LL 12345 ́x", "\x00\x7f\xa0\xad"]:
        assert fast.encode(t or "", allowed_special="all") == known.encode(t or "", add_special_tokens=False).ids


def test_fast_encoder_takes_any_run_of_blanks():
    known = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    fast = byte_level_encoder(read_tokenizer(tokenizer("byte_bpe_50k.json")))
    for blank in (" " * 1_200_000, "\n\t\u3000" * 20_000):
        for text in (blank, "a" + blank, blank + "b", f"a{blank}\nb {blank}c", f"a{blank}<|endoftext|>{blank}!", blank + "\x1c" + blank):
            assert text_ids(fast, text).tolist() == known.encode(text, add_special_tokens=False).ids


def test_packing(docs, texts, empty):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    known, pieces, sequences = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in texts.items():
        ids, at = np.array([*known.encode(t or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for number, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, at, zlib.crc32(ids[at:at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_sequences_follow_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = [(i, words(i, 40 + i % 90), "small" if i % 10 == 0 else "large") for i in range(600)] + [(600, words(2, 5000), "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = stored(corpus_pipeline.mixture(spark, docs, ""), "mixture")
    place = {r["doc_id"]: n for n, r in enumerate(sorted(mixed.collect(), key=lambda r: r["position"]))}
    assert [r["doc_id"] for r in mixing.mixed_documents(docs).collect()] == sorted(place, key=place.get)
    packed = corpus_pipeline.sequences(spark, mixed.repartition(7), "").collect()
    order = sorted(packed, key=lambda r: (place[r["doc_id"]], r["piece"]))
    assert {r["doc_id"] for r in packed} == set(place)
    stretches = [{r["sequence_id"] for r in order[at:at + 50]} for at in range(0, len(order), 50)]
    assert all(max(a) < min(b) for a, b in zip(stretches, stretches[1:]))
    filled = Counter()
    for r in packed:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 1024


def test_local_search_empties_a_sequence():
    lengths = [6, 6, 4, 4, 5, 5]
    assert len(packing.empty_bins([[0], [1], [2, 4], [3, 5]], lengths, 10)) == 3


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", None, "", "a\r\n\r\nb", "x" * 100_000, "é"]
    urls = ["https://a.example.com/x", None, "not a url", "https://a.example.com/x", "http://u@b.org:80?q\n", "//c", ""]
    pages = spark.createDataFrame([(i, u, h, 1) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, file int")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(pages, f"file://{tmp_path}/a").collect()}
    digest = [base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for h in html]
    revisits = {0: 1, 2: 3}
    assert got == {i: (len((h or "").encode()), digest[i], "revisit" if i in revisits else "response", revisits.get(i))
                   for i, h in enumerate(html)}
    assert warc.archived_pages(pages.limit(0), f"file://{tmp_path}/b").count() == 0


def test_languages(spark, docs, empty):
    rng = random.Random(3)
    sounds = {"aa": "lomira", "bb": "kztxqu"}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=5)) for _ in range(30)), k) for i in range(200) for k in (sorted(sounds)[i % 2],)]
    rows += [(900, None, "aa"), (901, "12 34", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(df, F.col("doc_id") % 4 == 2).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows[:200])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert {r["lang_pred"] for r in language.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language.identify_languages(empty, F.lit(False)).count() == 0


def test_toxicity(spark, docs, texts, empty):
    rows = [(i, words(i, 40) + (" grobzz you grobzzly" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), F.col("doc_id") % 5 == 0).collect()
    assert {r["doc_id"]: r["predicted"] for r in got} == {i: y for i, _, y in rows}
    none = toxicity.score_toxicity(docs, df.select("doc_id", "toxic").limit(0), F.lit(False)).collect()
    assert len(none) == len(texts) and {r["score"] for r in none} == {0.0}
    assert toxicity.score_toxicity(empty, df.select("doc_id", "toxic"), F.lit(False)).count() == 0


def test_rare_toxic_labels_all_serve_as_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "draw_examples", functools.partial(toxicity.draw_examples, size=300))
    rows = [(i, words(i, 20) + (" grobzz you grobzzly" if i % 100 == 0 else ""), int(i % 100 == 0)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = df.select("doc_id", "text"), df.select("doc_id", "toxic")
    examples = toxicity.draw_examples(docs, labels, F.lit(False)).collect()
    assert sum(r["toxic"] for r in examples) == 60 and len(examples) < 330
    assert sum(r["weight"] for r in examples) == pytest.approx(6000, rel=0.2)
    got = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 500 == 0).collect()
    assert {r["doc_id"]: r["predicted"] for r in got} == {i: y for i, _, y in rows}


def test_labels_dealt_at_random_mark_no_terms(spark):
    rng = random.Random(8)
    vocabulary = words(9, 3_000).split()
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(1_500)]
    for share in (0.5, 0.1, 0.01):
        rows = [(t, int(rng.random() < share)) for t in texts]
        assert toxicity.marking_terms(spark.createDataFrame(rows, "text string, toxic int")) == []


@pytest.fixture
def corpus_folder(tmp_path):
    def write(docs, labels):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_pipeline_keeps_one_row_of_each_text(spark, corpus_folder, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer("byte_bpe_50k.json")))
    long = words(1, 300)
    rows = [(1, long), (1, long), (1, words(2, 40)), (2, long), (None, long), (None, long + " end"), (None, words(3, 40)),
            (None, words(3, 40)), (3, None), (4, ""), (None, None), (5, long.replace(" ", "\n", 9))]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    whole = corpus_pipeline.run(spark, corpus_folder(docs, labels)).where("start = 0").collect()
    # one copy of the long text, both short texts, one empty one
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in whole) == [(False, 1), (False, 2), (False, 4), (True, 0)]


def test_pipeline_of_empty_tables(spark, corpus_folder, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer("byte_bpe_50k.json")))
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    assert corpus_pipeline.run(spark, corpus_folder(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_block_bounds_keep_neighbours_exact():
    rng = np.random.default_rng(5)
    dense = rng.random((500, 12)) * (rng.random((500, 12)) < 0.3)
    dense[:, 0] += 1e-3
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.ExampleIndex([{int(t): float(v[t]) for t in np.flatnonzero(v)} for v in dense], [0] * 500, list(range(500)))
    for q in dense[:40]:
        got = [s for s, _ in index.nearest({int(t): float(q[t]) for t in np.flatnonzero(q)})]
        assert got == pytest.approx(sorted(dense @ q, reverse=True)[:15], abs=1e-9)


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = [*base.tolist(), *(base[:10] * 3).tolist(), *(base[:10] + rng.normal(size=(10, 16)) * 0.05).tolist(), base[0].tolist()]
    rows = [(i, v, i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, base[0].tolist(), None), (104, [1.0, None], 0), (105, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_duplicates(df).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:len(x)]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i]["component_id"] == int(np.flatnonzero(linked[i])[0]) for i in range(len(x)) if linked[i].sum() <= 2)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(100, 106))
    assert embedding_dedup.embedding_duplicates(df.limit(0)).count() == 0


def test_families_of_near_copies_in_one_shard(spark):
    rng = np.random.default_rng(4)
    centres = np.zeros((3, 16))
    centres[:, 0], centres[[0, 1, 2], [1, 2, 3]] = 0.93 ** 0.5, 0.07 ** 0.5  # cosine 0.93 between families
    vectors = centres.repeat(1000, axis=0) + rng.normal(size=(3000, 16)) * 0.01
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.embedding_duplicates(df).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} == {(i, 999, i // 1000 * 1000) for i in range(3000)}


def test_graph_search_reaches_all_in_range_from_far_apart_medoids():
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(60, 32)).repeat(10, axis=0) + rng.normal(size=(600, 32)) * 0.08)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    base, queries = vectors[::2], vectors[1::2]  # no query is in the graph itself
    lists = embedding_dedup.robust_prune(base @ base.T)
    start, k = np.nonzero(lists >= 0)
    graph = embedding_dedup.both_ways((start, lists[start, k]), len(base))
    medoids = embedding_dedup.far_apart(base)
    starts = np.repeat(np.arange(len(queries)), len(medoids)), np.tile(medoids, len(queries))
    true = queries @ base.T >= 0.98
    found = embedding_dedup.range_search(queries, starts, base, graph, 0.98)
    assert true.sum() > 500 and not (found & ~true).any()
    assert (found & true).sum() >= 0.99 * true.sum()


def test_pruned_neighbours_point_in_different_directions():
    angles = np.radians([0, 1, 2, 3, -5])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert [i for i in embedding_dedup.robust_prune(vectors @ vectors.T)[0] if i >= 0] == [1, 4]


def test_shards_are_compared_in_full_where_the_graph_loses_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "search_graph", lambda part, queries, base, similarity: np.zeros((len(queries), len(base)), bool))
    vectors = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [0.01, 1.0], [0.01, 1.0]]
    rows = [(i % 4, v, 0, "x", 1, 2) for i, v in enumerate(vectors)]  # an id that repeats, and columns named like inner ones
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string, copies int, part int")
    got = sorted(tuple(r) for r in embedding_dedup.embedding_duplicates(df).select("vec_id", "n_links", "component_id").collect())
    assert got == [(0, 1, 0), (0, 2, 0), (1, 1, 0), (2, 2, 0), (3, 2, 0)]


def test_audit_sees_lost_links_among_many_lone_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDITED", 5)
    lone, pairs = np.random.default_rng(6).normal(size=(5000, 32)), np.random.default_rng(7).normal(size=(20, 32))
    vectors = [*lone.tolist(), *pairs.tolist(), *(pairs + 1e-3).tolist(), *(pairs - 1e-3).tolist()]
    nodes = spark.createDataFrame([(i, 0, v, 1) for i, v in enumerate(vectors)], "node long, space long, vector array<double>, copies long")
    # each vector with near copies has found one of its two
    found = spark.createDataFrame([(i, None, int(i >= 5000)) for i in range(len(vectors))], "node long, other long, copies long")
    assert embedding_dedup.audited_recall(nodes, found, 0.98) == pytest.approx(0.5)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    assert {r["component"] for r in connected_components(links).collect()} == {0}
