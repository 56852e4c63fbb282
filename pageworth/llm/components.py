"""Connected components of a table of links, and helpers for rows that come grouped by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.session import stored


def complete_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer column so that no group is cut; each holds at least one whole group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))  # where the last group, which may go on, begins
        if start or waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            head = batch.slice(0, start)
            if waiting and (not start or waiting[-1].column(key)[0].as_py() != keys[0]):
                yield pa.concat_batches(waiting)
                waiting = []
            if start:
                yield pa.concat_batches([*waiting, head])
                waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.concat_batches(waiting)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that can be reached, for every node of the links (a, b).

    Each round ties all neighbours of a node to their smallest, first the larger
    ones, then the smaller ones, until only stars are left.  A node's neighbours
    are never gathered; only their minimum is.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        upper = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        upper = stored(upper, "links")
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(upper.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            .where("a <> b").distinct(), "links")


def kept_members(members: DataFrame, key: str) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` of the row's ``part``, and ``kept``, whether that is the row's own.

    Rows without a part are components of their own; rows without a key have none and are kept.
    """
    least = members.where("part is not null").groupBy("part").agg(F.min(key).alias("_least"), F.count("*").alias("_rows"))
    shared = stored(least.where("_rows > 1").drop("_rows"), "shared-parts")
    component = F.when(F.col(key).isNotNull(), F.coalesce("_least", key))
    return (members.join(shared, "part", "left").withColumn("component_id", component)
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))).drop("part", "_least"))
