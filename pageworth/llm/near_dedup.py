"""Near-duplicate documents by chosen-path set similarity join.

A document is its set of word shingles.  Sets are branched by their minwise
shingles under independent hash functions: at a node each set goes to the
children named by a few of them, so similar sets meet in most of their children.
Small nodes are compared exhaustively, large ones are branched again.  Node
comparisons first use short sketches; what they find alike is decided on the full
sets.  Equal sets are joined beforehand and branched once.

Two sets of similarity 0.8 miss each other in all ``TREES`` children of the root
with a chance of 0.2 ** 8, less than 3 in a million; more similar ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import row_key, without_rows
from pageworth.llm.components import complete_groups, connected_components, kept_members
from pageworth.session import stored

#: Hash functions; each has a minwise shingle, and the low byte of each makes the sketch.
HASHES = 64
#: Children of a set at the root, each the start of an independent tree.
TREES = 8
#: Children of a set at every further node.
BRANCHES = 4
DEPTH = 6
#: Nodes up to this size are compared exhaustively.
NODE_SETS = 1000
#: Ids up to this number are broadcast (8 bytes each).
BROADCAST_IDS = 1_000_000

MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def alike_bytes(similarity: float) -> int:
    """Sketch bytes that two sets of this similarity share, but for a chance of about one in a million."""
    return int(HASHES * similarity - 5.5 * (HASHES * similarity * (1 - similarity)) ** 0.5)


def shingles(text: Column, words: int) -> Column:
    """Distinct hashed word shingles; fewer words than that make one shingle, no word makes none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - words),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))
        return (F.when(F.size(w) >= words, each).when(F.size(w) > 0, F.array(F.xxhash64(w)))
                .otherwise(F.array().cast("array<bigint>")))

    # the split words are bound once, not worked out again for each shingle
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(split), runs))))


def minwise(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minwise values (sets x HASHES) of the non-empty sets that begin at ``starts``."""
    found = np.empty((len(starts), HASHES), np.uint32)
    mixed = tokens.view(np.uint64) ^ (tokens.view(np.uint64) >> np.uint64(29))
    for h in range(HASHES):
        found[:, h] = np.minimum.reduceat((mixed * MULTIPLIERS[h]) >> np.uint64(32), starts)
    return found


def add_minwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, set_id, tokens) to (doc_id, set_id, n, minwise); an empty set has no minwise."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sizes = part.column(2).value_lengths().to_numpy()
            full = np.flatnonzero(sizes)
            values: list[bytes | None] = [None] * part.num_rows
            if len(full):
                found = minwise(part.column(2).flatten().to_numpy(), np.r_[0, np.cumsum(sizes[full])[:-1]])
                for i, row in zip(full, found):
                    values[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(values, pa.binary())], ["doc_id", "set_id", "n", "minwise"])


def branch(nodes: DataFrame, first: int, children: int) -> DataFrame:
    """(parent, node, set_id, sketch) for each set (node, set_id, minwise) and hash function in use."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parent, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, HASHES)
            sketch = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
            for h in range(first, first + children):
                node = (parent.view(np.uint64) * MIX + np.uint64(h + 1)) * MIX + values[:, h]
                node = (node ^ (node >> np.uint64(31))) * MIX
                yield pa.RecordBatch.from_arrays([pa.array(parent), pa.array(node.view(np.int64)), pa.array(sets), sketch],
                                                 ["parent", "node", "set_id", "sketch"])

    return nodes.select("node", "set_id", "minwise").mapInArrow(choose, "parent long, node long, set_id long, sketch binary")


def small_nodes(sets: DataFrame) -> DataFrame:
    """Branch all sets until each node is small enough to compare; returns (node, set_id, sketch).

    A node of which one child keeps more than half is a dense group of near
    copies that branching does not part.  It is cut into blocks, and every two
    blocks meet in a node.
    """
    leaves, first, children = [], 0, TREES
    open_nodes = sets.select(F.lit(0).cast("long").alias("node"), "set_id", "minwise")
    for depth in range(DEPTH):
        rows = stored(branch(open_nodes, first, children), "branches")
        sizes = stored(rows.groupBy("parent", "node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
        leaves.append(rows.join(sizes.where(F.col("n") <= NODE_SETS), ["parent", "node"]).select("node", "set_id", "sketch"))
        large = sizes.where(F.col("n") > NODE_SETS)
        if depth:
            kept = large.join(parents, "parent").where("2 * n > parent_n").select("parent").distinct()
            dense = stored(kept.join(parents, "parent"), "dense-nodes")
            leaves.append(block_pairs(before.join(dense, before["node"] == dense["parent"]).select(
                "node", "set_id", "sketch", F.col("parent_n").alias("n"))))
            large = large.join(dense, "parent", "left_anti")
        large = stored(large, "large-nodes")
        if large.isEmpty():
            return union(leaves)
        before = rows.join(large.select("parent", "node"), ["parent", "node"])
        parents = large.select(F.col("node").alias("parent"), F.col("n").alias("parent_n"))
        first, children = first + children, BRANCHES
        open_nodes = before.select("node", "set_id").join(sets.select("set_id", "minwise"), "set_id")
    leaves.append(block_pairs(before.join(parents, before["node"] == parents["parent"]).select(
        "node", "set_id", "sketch", F.col("parent_n").alias("n"))))
    return union(leaves)


def union(parts: list[DataFrame]) -> DataFrame:
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def block_pairs(rows: DataFrame) -> DataFrame:
    """Cut nodes of ``n`` sets into blocks of half a node's size; every two blocks make a node."""
    blocks = F.ceil(F.col("n") * 2 / NODE_SETS)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (rows.select("node", "set_id", "sketch", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "set_id", "sketch"))


def alike_groups(nodes: DataFrame, shared: int) -> DataFrame:
    """(group_id, set_id): the sets of a node that sketches tie together, each group once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in complete_groups(batches):
            node, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, HASHES)
            ends = np.searchsorted(node, node, side="right")
            at, label, links = np.arange(len(node)), np.arange(len(node)), []
            for step in range(1, len(node)):
                at = at[at + step < ends[at]]
                if not len(at):
                    break
                alike = at[(sketches[at] == sketches[at + step]).sum(axis=1) >= shared]
                links.append(np.stack([alike, alike + step]))
            a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), int)
            while len(a) and (label[a] != label[b]).any():
                least = np.minimum(label[a], label[b])
                np.minimum.at(label, a, least)
                np.minimum.at(label, b, least)
            used = np.unique(np.r_[a, b])
            if len(used):
                # equal groups of several nodes get the same id: the sum of their hashed members
                sums = np.zeros(len(node), np.uint64)
                np.add.at(sums, label[used], (sets[used].view(np.uint64) ^ np.uint64(0x5555)) * MIX)
                yield pa.RecordBatch.from_arrays([pa.array(sums[label[used]].view(np.int64)), pa.array(sets[used])],
                                                 ["group_id", "set_id"])

    return (nodes.select("node", "set_id", "sketch").repartition("node").sortWithinPartitions("node")
            .mapInArrow(compare, "group_id long, set_id long").distinct())


def exact_links(tokens: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of at least ``percent`` similarity that leave no two linked parts apart."""
    sizes = np.array([len(t) for t in tokens])
    if len(tokens) == 2:
        common = len(np.intersect1d(*tokens, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    _, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    starts, label, links = np.r_[0, np.cumsum(sizes)[:-1]], np.arange(len(tokens)), []
    held = np.zeros(codes.max() + 1, np.int64)
    for i in range(len(tokens)):
        if (label == label[i]).all():
            break
        own = codes[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[codes], starts)
        held[own] = 0
        linked = (100 * common >= percent * (sizes + sizes[i] - common)) & (label != label[i])
        for part in np.unique(label[linked]):
            links.append((i, int(np.flatnonzero(linked & (label == part))[0])))
        label[np.isin(label, label[linked])] = label[i]
    return links


def confirmed_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the set ids of each group, decided on the full sets (set_id, tokens)."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in complete_groups(batches):
            group, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = batch.column(2).value_lengths().to_numpy()
            tokens = np.split(batch.column(2).flatten().to_numpy(), np.cumsum(sizes)[:-1])
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            links = [(ids[s + a], ids[s + b]) for s, e in zip(starts, np.r_[starts[1:], len(group)]) if e - s > 1
                     for a, b in exact_links(tokens[s:e], percent)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (groups.join(sets, "set_id").select("group_id", "set_id", "tokens")
            .repartition("group_id").sortWithinPartitions("group_id").mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Link documents whose shingle sets have at least ``similarity`` (Jaccard).

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    without white space, lower-cased in A to Z.  Null and empty texts and texts
    without words have an empty set and link with nothing.  Returns one row for
    each row: doc_id, n_shingles, component_id (the smallest id reachable by
    links), kept (whether that is the document itself).  Rows without an id are
    kept and have no component.
    """
    tokens = shingles(F.col("text"), words)
    hashed = docs.select("doc_id", F.struct(tokens.alias("tokens")).alias("s"))
    known = stored(hashed.select("doc_id", F.xxhash64("s.tokens").alias("set_id"), "s.tokens")
                   .mapInArrow(add_minwise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, set_id long, "
                                            "n long, minwise binary"), "shingle-sets")
    full = known.where("n > 0")
    sets = stored(full.dropDuplicates(["set_id"]).select("set_id", "minwise"), "distinct-sets")
    groups = stored(alike_groups(small_nodes(sets), alike_bytes(similarity)), "alike-groups")
    wanted = stored(full.join(groups.select("set_id").distinct(), "set_id").groupBy("set_id")
                    .agg(F.min("doc_id").alias("doc_id")), "alike-documents")
    carriers = wanted.select("doc_id")
    if wanted.count() <= BROADCAST_IDS:
        carriers = F.broadcast(carriers)
    texts = docs.select("doc_id", "text").join(carriers, "doc_id", "left_semi")
    alike = texts.select(tokens.alias("tokens")).select(F.xxhash64("tokens").alias("set_id"), "tokens")
    links = confirmed_links(groups, stored(alike, "alike-sets").dropDuplicates(["set_id"]), round(100 * similarity))
    linked = connected_components(links).select(F.col("node").alias("set_id"), "component")
    parts = stored(known.join(linked, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("part")),
        "parts")
    return kept_members(parts, "doc_id")


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each linked group, all columns kept: the one of the smallest id, null last."""
    key = row_key(F.col("doc_id").isNull())
    found = near_duplicates(docs.withColumn("doc_id", key), words, similarity)
    return without_rows(docs, found.where(~F.col("kept")), key=key)
