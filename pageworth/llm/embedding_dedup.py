"""Near-duplicate embeddings by range search on a robust-pruned flat graph.

Vectors are spread over overlapping shards around centroids: each joins its best
centroid and all that are nearly as good.  Every shard builds a graph whose
neighbour lists are pruned so that they point in different directions; the lists
that a vector got in several shards are united.  Then each vector searches the
shard of its best centroid: greedily from far-apart medoids and from its own
neighbours, and on from every vector found within range.  Cosines are exact, so no
pair out of range is ever linked.

An audit compares a sample with brute force and widens the overlap where too few
links were found.  Where that does not help, shards are compared in full at the
widest overlap, which loses none.

Equal vectors are one node of the graph, with the number of its copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.components import complete_groups, connected_components, kept_members
from pageworth.session import stored

#: Vectors of a shard or, where a shard is larger, of each of its blocks.
SHARD_VECTORS = 1000
#: Centroids in all, sent to every task.
CENTROIDS = 20_000
#: Vectors audited of those with links found, and as many of those without.
AUDITED = 200
#: Least share of links that the audit must find before the graph's result is taken.
RECALL = 0.999
#: Longest list of neighbours that a shard gives a vector, and how much nearer a kept one must lead to drop another.
NEIGHBOURS = 24
PRUNE = 1.2
#: Nearest vectors from which a search goes on while it is out of range.
BEAM = 8
#: Starting points of the searches in a task.
MEDOIDS = 16


def usable(vector: Column) -> Column:
    """Whether the vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def pick_centroids(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Centroids for every space larger than a shard, drawn by hash, none close to another."""
    sizes = nodes.groupBy("space").agg(F.count("*").alias("n"))
    total = nodes.count()
    most = F.least(F.ceil(F.col("n") / SHARD_VECTORS), F.ceil(F.lit(CENTROIDS) * F.col("n") / max(1, total)))
    wanted = sizes.where(F.col("n") > SHARD_VECTORS).withColumn("k", most)
    drawn = (nodes.join(wanted, "space").where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 2_000_000 * F.col("k") / F.col("n"))
             .select("space", "vector", "k").orderBy("space", F.xxhash64("vector")).collect())  # about 2 * CENTROIDS at most
    found: dict[int, list[np.ndarray]] = {}
    for row in drawn:
        own = found.setdefault(row["space"], [])
        vector = np.array(row["vector"]) / np.linalg.norm(row["vector"])
        if len(own) < row["k"] and all(c @ vector < 0.9 for c in own):
            own.append(vector)
    return {space: np.array(c) for space, c in found.items()}


def spread(nodes: DataFrame, centroids: dict[int, np.ndarray], margin: float) -> DataFrame:
    """(shard, node, own): the shards of each node; ``own`` marks the one whose centroid is best."""
    sent = nodes.sparkSession.sparkContext.broadcast(centroids)  # CENTROIDS vectors at most

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch.column(0).to_numpy()
            for space in np.unique(spaces):
                at = np.flatnonzero(spaces == space)
                part = batch.take(pa.array(at))
                near = matrix(part.column(2)) @ sent.value[space].T if space in sent.value else np.ones((len(at), 1))
                rows, shards = np.nonzero(near >= near.max(axis=1, keepdims=True) - margin)
                keys = np.int64(space).view(np.uint64) + shards.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part.column(1).take(pa.array(rows)),
                     pa.array(near.argmax(axis=1)[rows] == shards)], ["shard", "node", "own"])

    return nodes.select("space", "node", "vector").mapInArrow(assign, "shard long, node long, own boolean")


def robust_prune(near: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, -1 where there are fewer, from the cosines of all pairs.

    Each vector keeps the nearest of the others, drops those that the kept one leads to, and so on.
    """
    rows = np.arange(len(near))
    away = 1 - near
    away[rows, rows] = np.inf
    left, lists = away.copy(), np.full((len(near), NEIGHBOURS), -1)
    for k in range(NEIGHBOURS):
        best = left.argmin(axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        lists[some, k] = best[some]
        left[rows, best] = np.inf
        left[PRUNE * away[best] <= away] = np.inf
    return lists


def far_apart(vectors: np.ndarray) -> np.ndarray:
    """Places of the medoid and of further vectors, each the farthest from those before it."""
    found = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    near = vectors @ vectors[found[0]]
    while len(found) < min(MEDOIDS, len(vectors)):
        found.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[found[-1]])
    return np.unique(found)


def both_ways(lists: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) in either direction as offsets into one array of targets."""
    start, end = lists
    edges = np.unique(np.concatenate([start * size + end, end * size + start]))
    return np.searchsorted(edges, np.arange(size + 1) * size), edges % size


def range_search(queries: np.ndarray, starts: tuple[np.ndarray, np.ndarray], vectors: np.ndarray,
                 graph: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Which vectors each query finds within range; all queries take their steps together.

    ``starts`` are pairs (query, vector).  A query goes on from each vector in range and
    from the ``BEAM`` nearest it has met, until it has been to all of these.
    """
    offsets, targets = graph
    size = len(vectors)
    near = np.full((len(queries), size), -np.inf)
    visited = np.zeros(near.shape, bool)
    pairs = np.unique(starts[0] * size + starts[1])
    while len(pairs):
        for part in np.array_split(pairs, len(pairs) // 100_000 + 1):
            q, v = np.divmod(part, size)
            near[q, v] = np.einsum("ij,ij->i", queries[q], vectors[v])
        active = np.unique(pairs // size)
        met = near[active]
        least = np.partition(met, -BEAM, axis=1)[:, -BEAM] if size > BEAM else np.full(len(active), -np.inf)
        rows, at = np.nonzero((met >= np.minimum(least, similarity)[:, None]) & (met > -np.inf) & ~visited[active])
        rows = active[rows]
        visited[rows, at] = True
        counts = offsets[at + 1] - offsets[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        pairs = np.repeat(rows, counts) * size + targets[np.repeat(offsets[at], counts) + within]
        pairs = np.unique(pairs[near.ravel()[pairs] == -np.inf])
    return near >= similarity


def build_graph(members: DataFrame) -> DataFrame:
    """node and neighbours, united over all shards, from rows (task, node, vector)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in complete_groups(batches):
            tasks, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start in np.unique(tasks, return_index=True)[1]:
                own = nodes[start:np.searchsorted(tasks, tasks[start], side="right")]
                vectors = matrix(batch.column(2).slice(start, len(own)))
                lists = [own[a[a >= 0]] for a in robust_prune(vectors @ vectors.T)]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(lists, pa.list_(pa.int64()))], ["node", "neighbours"])

    lists = (members.select("task", "node", "vector").repartition("task").sortWithinPartitions("task")
             .mapInArrow(build, "node long, neighbours array<long>"))
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def compare_all(part: pa.RecordBatch, queries: np.ndarray, base: np.ndarray, similarity: float) -> np.ndarray:
    """Which base vectors are in range of each query, by comparing all."""
    vectors = matrix(part.column("vector"))
    return vectors[queries] @ vectors[base].T >= similarity


def search_graph(part: pa.RecordBatch, queries: np.ndarray, base: np.ndarray, similarity: float) -> np.ndarray:
    """Which base vectors each query finds in the graph of the base vectors."""
    vectors, nodes, lists = matrix(part.column("vector")), part.column("node").to_numpy(), part.column("neighbours")
    start, end = np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    order = np.argsort(nodes[base])
    place = np.searchsorted(nodes[base], end, sorter=order).clip(max=len(base) - 1)
    known = nodes[base][order[place]] == end  # other neighbours belong to other shards
    start, end = start[known], order[place][known]
    to_base, to_query = np.full(len(nodes), -1), np.full(len(nodes), -1)
    to_base[base], to_query[queries] = np.arange(len(base)), np.arange(len(queries))
    inside, asks = to_base[start] >= 0, to_query[start] >= 0
    medoids = far_apart(vectors[base])
    starts = (np.concatenate([np.repeat(np.arange(len(queries)), len(medoids)), to_query[start[asks]]]),
              np.concatenate([np.tile(medoids, len(queries)), end[asks]]))
    graph = both_ways((to_base[start[inside]], end[inside]), len(base))
    return range_search(vectors[queries], starts, vectors[base], graph, similarity)


def link_shards(rows: DataFrame, similarity: float) -> DataFrame:
    """Find the base vectors in range of every query of a task.

    Rows are (task, node, vector, copies, base, query) and, for a search on the graph, neighbours;
    without these all are compared.

    Returns (node, other, copies): for every query a row with the copies of all
    nodes in range and no ``other``, and rows with an ``other`` that tie the
    linked nodes of the task together.
    """

    find = search_graph if "neighbours" in rows.columns else compare_all

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in complete_groups(batches):
            tasks = batch.column(0).to_numpy()
            for start in np.unique(tasks, return_index=True)[1]:
                part = batch.slice(start, np.searchsorted(tasks, tasks[start], side="right") - start)
                nodes, copies = part.column("node").to_numpy(), part.column("copies").to_numpy()
                base = np.flatnonzero(part.column("base").to_numpy(zero_copy_only=False))
                queries = np.flatnonzero(part.column("query").to_numpy(zero_copy_only=False))
                if not len(base) or not len(queries):
                    continue
                label = np.arange(len(nodes))
                out: list[tuple[int, int | None, int]] = []
                for q, near in zip(queries.tolist(), find(part, queries, base, similarity)):
                    found = base[near]
                    found = found[found != q]
                    out.append((int(nodes[q]), None, int(copies[found].sum())))
                    apart = found[label[found] != label[q]]
                    for i in apart[np.unique(label[apart], return_index=True)[1]].tolist():
                        label[label == label[i]] = label[q]
                        out.append((int(nodes[q]), int(nodes[i]), 0))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["node", "other", "copies"])

    own = [c for c in ("task", "node", "vector", "copies", "base", "query", "neighbours") if c in rows.columns]
    return (rows.select(*own).repartition("task").sortWithinPartitions("task")
            .mapInArrow(link, "node long, other long, copies long"))


def shard_links(nodes: DataFrame, centroids: dict[int, np.ndarray], margin: float, similarity: float,
                whole: bool = False) -> DataFrame:
    """What ``link_shards`` finds for all nodes with this overlap of the shards, by graph or by comparing ``whole`` shards."""
    members = stored(spread(nodes, centroids, margin), "shards")
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_VECTORS)).alias("blocks"))
    members = members.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # every block of a shard meets every block of queries; most shards are a single block
    meet = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    as_base = meet.select(F.xxhash64("shard", "block", "other").alias("task"), "node", F.lit(True).alias("base"), F.lit(False).alias("query"))
    as_query = meet.where("own").select(F.xxhash64("shard", "other", "block").alias("task"), "node", F.lit(False), F.lit(True))
    rows = as_base.union(as_query).groupBy("task", "node").agg(F.max("base").alias("base"), F.max("query").alias("query"))
    vectors = nodes.select("node", "vector", "copies")
    rows = rows.join(vectors, "node")
    if not whole:
        graph = build_graph(members.select(F.xxhash64("shard", "block").alias("task"), "node").join(vectors, "node"))
        rows = rows.join(stored(graph, "graph"), "node")
    return stored(link_shards(rows, similarity), "found-links")


def audited_recall(nodes: DataFrame, found: DataFrame, similarity: float) -> float:
    """Estimated share of the true links that were found, from samples that meet all nodes.

    Nodes with and without found links are sampled apart, so that links which few nodes have still count.
    """
    counts = found.where("other is null").groupBy("node").agg(F.sum("copies").alias("got"))
    counts = nodes.select("space", "node", "vector").join(counts, "node", "left").withColumn("got", F.coalesce("got", F.lit(0)))
    sizes = {r["linked"]: (r["n"], r["got"]) for r in counts.groupBy((F.col("got") > 0).alias("linked")).agg(
        F.count("*").alias("n"), F.sum("got").alias("got")).collect()}
    sample = [r for linked in sizes for r in counts.where((F.col("got") > 0) == F.lit(linked))
              .orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDITED).collect()]
    spaces: dict[int, list] = {}
    for row in sample:
        spaces.setdefault(row["space"], []).append(row)
    asked = {s: ([r["node"] for r in rows], np.array([np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in rows]))
             for s, rows in spaces.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(0).to_numpy()
            for space, (ids, vectors) in asked.items():
                at = np.flatnonzero(held == space)
                if len(at):
                    part = batch.take(pa.array(at))
                    other = part.column(1).to_numpy()[:, None] != np.array(ids)
                    near = (matrix(part.column(2)) @ vectors.T >= similarity) & other
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(part.column(3).to_numpy() @ near)], ["node", "n"])

    true = {r["node"]: r["n"] for r in nodes.select("space", "node", "vector", "copies").mapInArrow(compare, "node long, n long")
            .groupBy("node").agg(F.sum("n").alias("n")).collect()}  # one for each sampled node
    links, lost = sum(got for _, got in sizes.values()), 0.0
    for linked, (n, _) in sizes.items():
        missed = [true[r["node"]] - r["got"] for r in sample if (r["got"] > 0) == linked]
        lost += n * sum(missed) / len(missed)
    return links / (links + lost) if lost else 1.0


def embedding_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link embeddings of the same label whose cosine is at least ``similarity``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Rows with a null label or a vector that is null, empty, zero or not finite
    link with nothing, nor do vectors of different lengths.  Returns for each
    row vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable by links) and kept (whether that is its own).
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select("vec_id", "label", vector.alias("vector"))
    linkable = F.col("label").isNotNull() & usable(F.col("vector"))
    rows = rows.withColumn("node", F.when(linkable, F.xxhash64("label", "vector")))
    nodes = stored(rows.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("copies"))
                   .withColumn("space", F.xxhash64("label", F.size("vector"))).drop("label"), "vectors")
    centroids = pick_centroids(nodes)
    # vectors in range are at most sqrt(2 - 2 * similarity) apart, and so are their cosines with a centroid:
    # with twice that as margin no two of them can miss each other's shard
    widest = 2 * math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-9
    for margin in (widest / 4, widest / 2) if centroids else (widest,):
        found = shard_links(nodes, centroids, margin, similarity)
        if audited_recall(nodes, found, similarity) >= RECALL:
            break
    else:
        found = shard_links(nodes, centroids, widest, similarity, whole=True)
    parts = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("other is null").groupBy("node").agg(F.sum("copies").alias("linked"))
    result = stored(nodes.select("node", "copies").join(counts, "node", "left")
                    .join(parts, "node", "left")
                    .select("node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("part")), "linked-vectors")
    members = rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "part")
    return kept_members(stored(members, "linked-rows"), "vec_id")
