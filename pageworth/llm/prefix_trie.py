"""Prefix trie of conversations: which beginnings they share and what sharing them saves.

A node is a distinct sequence of first turns.  It is known by a digest chained
from its parent's digest and its last turn, so texts are read once and never
shuffled with the trie.  Nodes of a single conversation are plain chains.  The
shared ones are dealt by subtree into shards, each a table of flat arrays: a
minimal perfect hash gives every digest its slot, the digest kept there verifies
it, and sums climb through the array of parent slots from the deepest nodes up.
Nodes above all subtrees, those of very many conversations, form a last small
table of the same kind.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text
from pageworth.session import stored

#: Digest of the textless root.
ROOT = bytes(16)
#: A node of more conversations than this lies above the shards; large inputs use the square root of their turns.
SHARD_CONVERSATIONS = 20_000
#: Nodes in a shard, about.
SHARD_NODES = 50_000
#: Conversation ids joined to one text before they are hashed.
JOINED_IDS = 50_000
NODE = "node binary, conv_id long, depth long, parent_conv_id long, n_convs long"
SUMS = "n_children long, n_leaves long, saved_tokens long"


class PerfectHash:
    """Minimal perfect hash of distinct 16-byte digests, given as rows of two 64-bit numbers.

    Each level has twice as many cells as keys left; keys alone in their cell
    take the next free slots, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, placed = keys, 0
        while len(left):
            cells = self._cells(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append((alone, placed + np.cumsum(alone) - 1))
            placed += int(alone.sum())
            left = left[~alone[cells]]
        self.kept = np.zeros_like(keys)
        self.kept[self._slots(keys)] = keys

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # the upper half of the product depends on all bits of a key, so any two keys part at some level
        mixed = (keys[:, 0] + np.uint64(level) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            cells = self._cells(keys[left], level, len(alone))
            here = alone[cells]
            slots[left[here]] = rank[cells[here]]
            left = left[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that are not in the table."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = (self.kept[slots[known]] == keys[known]).all(axis=1)
        return np.where(known, slots, -1)


def digest_array(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up one table of nodes: children, leaves and saved tokens of each node's subtree.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what lies
    below the table's nodes outside of it.  ``top`` marks nodes whose parent is
    in another table.
    """
    keys = digest_array(nodes["node"])
    table = PerfectHash(keys)
    slots, above = table.slots(keys), table.slots(digest_array(nodes["parent"]))
    parents = np.full(len(keys), -1)
    parents[slots] = above

    def scattered(values: pd.Series) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        out[slots] = values.to_numpy(np.int64)
        return out

    children = scattered(nodes["n_children"]) + np.bincount(parents[parents >= 0], minlength=len(keys))
    leaves = scattered(nodes["n_leaves"]) + (children == 0)
    saved = scattered(nodes["saved_tokens"] + (nodes["n_convs"] - 1) * nodes["size"])
    depths = scattered(nodes["depth"])
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(saved, parents[level], saved[level])
    return nodes.assign(n_children=children[slots], n_leaves=leaves[slots], saved_tokens=saved[slots], top=above < 0)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: conv_id, depth, node, parent and size, the bytes of the last text.

    A conversation's turns pass through one task in order, as digests, and are never held together.
    """
    role, text = whole_text("role"), whole_text("text")
    turn = F.unhex(F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"), 256))
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), "turn", role.alias("role"), turn.alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node, depth = None, ROOT, 0
        for batch in batches:
            depths, nodes, parents = [], [], []
            for conversation, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conversation != current:
                    current, node, depth = conversation, ROOT, 0
                parents.append(node)
                node, depth = hashlib.sha256(node + digest).digest()[:16], depth + 1
                nodes.append(node)
                depths.append(depth)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 batch.column(2)], ["conv_id", "depth", "node", "parent", "size"])

    return rows.select("conv_id", "digest", "size").mapInArrow(
        chain, "conv_id long, depth long, node binary, parent binary, size long")


def member_digests(members: DataFrame) -> DataFrame:
    """node and ends_sha256: SHA-256 of its conv_ids (node, conv_id), ascending and joined by commas.

    Ids are sorted and joined in parallel, a node's stretches then hashed one
    after the other, so a node may have any number of members.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, JOINED_IDS):
                rows = batch.slice(start, JOINED_IDS).to_pandas()
                parts = rows.groupby("node", sort=False)["conv_id"].agg(["first", lambda ids: ",".join(map(str, ids))])
                yield pa.RecordBatch.from_arrays([pa.array(parts.index, pa.binary()), pa.array(parts.iloc[:, 0], pa.int64()),
                                                  pa.array(parts.iloc[:, 1], pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])],
                                             ["node", "ends_sha256"])

    joined = (members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .select("node", "conv_id").mapInArrow(join, "node binary, first long, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """All distinct beginnings of conversations with their members and the sums of their subtrees.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, null first, equal ones by role and
    text; repeated rows are turns of their own.  A null role or text is empty;
    rows without a ``conv_id`` are left out.  ``conversations`` may name all
    ``conv_id``s, also those without turns.  No conversation gives no node.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves, saved_tokens (UTF-8 bytes of texts that
    need not be repeated within the subtree) and ends_sha256 (of the members
    that end here).
    """
    paths = stored(conversation_paths(turns), "paths")
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ids.join(ends, "conv_id", "left").withColumn("node", F.coalesce("node", F.lit(ROOT)))
    ends = stored(ends, "last-nodes")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
                    F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size")))
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("size").alias("size")).unionByName(root), "nodes")

    # the root counts as shared even where it has one member, so that every chain hangs on a shared node
    is_shared = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    shared_parents = nodes.where(is_shared).select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    nodes = stored(nodes.join(shared_parents, "parent", "left").withColumn("is_shared", is_shared)
                   .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("_above", "conv_id"))), "nodes")
    chains, shared = nodes.where("not is_shared"), nodes.where("is_shared")

    def with_sums_below(upper: DataFrame, below: DataFrame) -> DataFrame:
        sums = below.groupBy("parent").agg(F.count("*").alias("_c"), F.sum("n_leaves").alias("_l"), F.sum("saved_tokens").alias("_s"))
        columns = [c for c in upper.columns if c not in ("n_children", "n_leaves", "saved_tokens")]
        before = {c: F.col(c) if c in upper.columns else F.lit(0) for c in ("n_children", "n_leaves", "saved_tokens")}
        return (upper.join(sums.withColumnRenamed("parent", "node"), "node", "left")
                .select(*columns, *[(before[c] + F.coalesce(s, F.lit(0))).cast("long").alias(c)
                                    for c, s in zip(before, ("_c", "_l", "_s"))]))

    hanging = chains.where("_above is not null").select("parent", F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("parent", F.lit(b"\xff" * 16)).alias("parent"), "size"]
    shared = stored(with_sums_below(shared.select(*columns), hanging), "shared-nodes")

    most = max(shard_conversations, math.isqrt(paths.count()))
    is_upper = (F.col("n_convs") > most) | (F.col("depth") == 0)
    upper = shared.where(is_upper)
    # at most turns / most nodes, so never more than the square root of a large input
    subtrees = (paths.join(F.broadcast(upper.select("node")), "node", "left_anti")
                .groupBy("conv_id").agg(F.min_by("node", "depth").alias("_subtree")))
    lower = shared.where(~is_upper)
    shards = max(1, math.ceil(lower.count() / SHARD_NODES))
    schema = f"{NODE}, parent binary, {SUMS}, top boolean"
    kept = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "parent", "n_children", "n_leaves", "saved_tokens", "top"]

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        return subtree_sums(rows)[kept]

    lower = stored(lower.join(subtrees, "conv_id").withColumn("_shard", F.pmod(F.xxhash64("_subtree"), F.lit(shards)))
                   .groupBy("_shard").applyInPandas(summed, schema), "subtree-sums")
    upper = with_sums_below(upper, lower.where("top")).withColumn("_shard", F.lit(0))
    upper = upper.groupBy("_shard").applyInPandas(summed, schema)

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    ended = member_digests(ends)
    sums = lower.unionByName(upper).drop("parent", "top").unionByName(
        chains.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.lit(None).cast("long").alias("n_children"),
                      F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")))
    # a chain goes on unless its conversation ends here
    goes_on = F.when(F.col("ends_sha256").isNull(), 1).otherwise(0).cast("long")
    return (sums.join(ended, "node", "left").withColumn("n_children", F.coalesce("n_children", goes_on))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))).select(*result))
