"""Exact duplicates: counting quotient filters find repeated fingerprints, full texts decide.

Every partition builds one filter of its texts' 64-bit fingerprints.  The upper
bits of a fingerprint (the quotient) name a block, the lower bits (the
remainder) are kept sorted in it with a counter each, so nothing of the
fingerprint is lost and the blocks of all partitions merge like sorted runs.
Only texts whose fingerprint is counted more than once are compared as texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import row_key, whole_text, without_rows
from pageworth.session import stored

#: Fingerprints in a merged block: 12 bytes each, so a block takes less than a megabyte.
BLOCK_FINGERPRINTS = 50_000
#: Larger groups of equal texts are cut into parts of about this many rows, each with a copy of the group's result.
PART_ROWS = 500


def filter_blocks(fingerprints: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The filter of these fingerprints as (quotient, sorted remainders, counters) for each block in use."""
    values, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    if not len(values):
        return
    shift = np.uint64(64 - quotient_bits)
    quotients = values >> shift if quotient_bits else np.zeros(len(values), np.uint64)
    remainders = values & ((np.uint64(1) << shift) - np.uint64(1)) if quotient_bits else values
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], len(values)]):
        yield int(quotients[start]), remainders[start:end], counts[start:end].astype(np.uint32)


def merge_block(remainders: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One block out of the blocks that several filters hold for the same quotient; counters add up."""
    every, counted = np.concatenate(remainders), np.concatenate(counts).astype(np.uint64)
    order = np.argsort(every, kind="stable")
    every, counted = every[order], counted[order]
    starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    return every[starts], np.add.reduceat(counted, starts)


def repeated_fingerprints(rows: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
    """The fingerprints that occur on more than one row, with the number of these rows."""
    bits = max(0, math.ceil(math.log2(max(1, rows.count() / BLOCK_FINGERPRINTS))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        blocks = list(filter_blocks(np.concatenate(seen), bits)) if seen else []
        yield pa.RecordBatch.from_arrays(
            [pa.array([b[0] for b in blocks], pa.int64()), pa.array([b[1].tobytes() for b in blocks], pa.binary()),
             pa.array([b[2].tobytes() for b in blocks], pa.binary())], ["quotient", "remainders", "counts"])

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge_block([np.frombuffer(b, np.uint64) for b in blocks["remainders"]],
                                         [np.frombuffer(b, np.uint32) for b in blocks["counts"]])
        quotient = np.uint64(blocks["quotient"].iloc[0]) << np.uint64(64 - bits) if bits else np.uint64(0)
        more = counts > 1
        return pd.DataFrame({fingerprint: (remainders[more] | quotient).view(np.int64), "rows": counts[more].astype(np.int64)})

    filters = rows.select(fingerprint).mapInArrow(build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInPandas(merge, f"{fingerprint} long, rows long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text is an
    empty text.  Of equal texts the row with the largest ``doc_id`` stays; a
    null id never wins against another.  Rows that repeat an id are returned as
    often as they occur, with the same result.  Returns doc_id, keep_id,
    group_size, kept, text_sha256.
    """
    rows = docs.select("doc_id", whole_text().alias("_text"), F.xxhash64(whole_text()).alias("fingerprint"))
    repeated = stored(repeated_fingerprints(rows), "fingerprints")
    single = (rows.join(repeated, "fingerprint", "left_anti")
              .select("doc_id", "_text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    parts = F.ceil(F.col("rows") / PART_ROWS)
    candidates = (rows.join(repeated, "fingerprint")
                  .select("doc_id", "_text", parts.alias("_parts"), F.pmod(F.xxhash64("doc_id"), parts).alias("_part")))
    groups = (candidates.groupBy("_text", "_parts").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))))
    return (single.unionByName(candidates.join(groups, ["_text", "_part"]).select(*single.columns))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.sha2(F.encode("_text", "UTF-8"), 256).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    The row with the largest ``doc_id`` stays; where all ids are null, or rows repeat as a whole, any one of them does.
    """
    found = stored(exact_duplicates(docs.withColumn("doc_id", row_key())).where("group_size > 1").select("doc_id", "kept"),
                   "equal-texts")
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1")
    return without_rows(docs, found.where("not kept"), repeated)
