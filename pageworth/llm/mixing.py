"""Mix sources to target weights with a proportionally fair schedule.

Each source is cut into slots of half a block.  A binary tree joins the sources,
always the two lightest parts first, and each of its nodes deals its slots to its
two parts by their exact weights.  The i-th slot of a part with weight w is
released at i / w and due at (i + 1) / w.  Between two parts, taking the middle of
that window meets every deadline, at most half a slot away from the share; so
slots follow from their numbers, and no scheduler has to pick one after another.
These deviations shrink on the way down, because a part weighs less than the
whole: their sum stays below 1.7 slots for any number of sources.  So at any
point of the mixture each source is less than one block away from its share, as
long as no source has run out.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text, with_running_total

#: Weights are whole multiples of one part in so many.
UNITS = 1 << 60
STEPS = pa.list_(pa.struct([("own", pa.int64()), ("both", pa.int64()), ("first", pa.int32())]))
#: The slot of a source's ``_turn``-th half block: its place among the slots of each larger part in turn.
SLOT = """aggregate(_steps, _turn, (turn, step) ->
    (cast(2 * turn + 1 as decimal(19, 0)) * cast(step.both as decimal(19, 0)) - step.first)
    div (2 * cast(step.own as decimal(19, 0))))"""


def schedule_steps(weights: dict[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """For each lane its way up the tree: (own weight, weight of both parts, whether it is the first of them)."""
    total = sum(weights.values())
    parts = [(max(1, int(w / total * UNITS)) if total else 1, i) for i, w in enumerate(weights.values())]
    heapq.heapify(parts)
    above: dict[int, tuple[int, tuple[int, int, int]]] = {}
    node = len(parts)
    while len(parts) > 1:
        (a, first), (b, second) = heapq.heappop(parts), heapq.heappop(parts)
        above[first], above[second] = (node, (a, a + b, 1)), (node, (b, a + b, 0))
        heapq.heappush(parts, (a + b, node))
        node += 1
    steps = {}
    for at, lane in enumerate(weights):
        steps[lane] = []
        while at in above:
            at, step = above[at]
            steps[lane].append(step)
    return steps


def source_weights(rows: DataFrame, flatten: float = 0.5) -> dict[str, float]:
    """Weights by size, flattened by a power so that large sources leave room for small ones."""
    sizes = rows.groupBy("_lane").agg(F.sum("_size").alias("bytes")).orderBy("_lane")
    return {r["_lane"]: float(r["bytes"]) ** flatten for r in sizes.collect()}  # one row for each source


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                size: Column | None = None, block_size: int = 65_536, key: str = "doc_id") -> DataFrame:
    """Place every document in the mixture; none is dropped or repeated.

    ``weights`` maps sources to target weights (any positive numbers); sources
    that it leaves out share one lane as light as the lightest source.  By default
    every source has a weight of its own, its size to the power 0.5.
    Null is a source of its own.  ``size`` is what the weights measure, by
    default UTF-8 bytes plus one.  Within a source, documents follow each other by
    a hash of ``key``.  When a source has run out, the others go on
    in their proportions.  Returns the columns of ``docs`` as struct ``document``
    with ``source``, ``size``, ``slot`` (the half block's place in the mixture) and
    ``place`` (where the document starts in its source, which orders a slot).
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    size = F.octet_length(whole_text()) + 1 if size is None else size
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), name.alias("_lane"),
                       F.col(source).alias("source"), size.cast("long").alias("_size"),
                       F.xxhash64(key).alias("_order"))
    if weights is None:
        lanes = source_weights(rows)
    else:
        lanes = {"null" if k is None else f"={k}": w for k, w in weights.items()}
        if min(lanes.values(), default=1) <= 0:
            raise ValueError("weights must be positive")
        rows = rows.withColumn("_lane", F.when(F.col("_lane").isin(list(lanes)), F.col("_lane")).otherwise("rest"))
        if not rows.where("_lane = 'rest'").isEmpty():
            lanes["rest"] = min(lanes.values(), default=1.0)
    steps = schedule_steps(lanes)
    tree = docs.sparkSession.createDataFrame(pa.table({
        "_lane": pa.array(list(steps), pa.string()),
        "_steps": pa.array([[dict(zip(("own", "both", "first"), s)) for s in way] for way in steps.values()], STEPS)}))
    return (with_running_total(rows, "_lane", ["_order"], "_size", "place")
            .withColumn("_turn", F.expr(f"place div {max(1, block_size // 2)}"))
            .join(tree, "_lane")
            .select("document", "source", F.col("_size").alias("size"), F.expr(SLOT).alias("slot"), "place"))


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The documents in the order of the mixture, columns unchanged."""
    return (mix_sources(docs, **parameters).orderBy("slot", "place")
            .select(*[F.col("document")[c].alias(c) for c in docs.columns]))
