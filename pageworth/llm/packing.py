"""Pack documents into training sequences of a fixed length, by best fit and local search.

Documents are encoded, closed with an end token and, where longer than a
sequence, cut.  Pieces are dealt into groups that are packed independently, at
random or, where the documents have an order to keep, by consecutive stretches of
it.  A group is packed by best fit in order of falling length, then a local
search between the sequences that are not full.  It moves a piece, exchanges one
for one or two for one, always making the fuller sequence fuller, until the
emptier one is empty or nothing fits.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text
from pageworth.llm.tokens import byte_level_encoder, kept_in_worker, read_tokenizer, text_ids, tokenizer_version
from pageworth.session import stored

#: Pieces packed together; a group wastes about one sequence.
GROUP_PIECES = 20_000
#: The local search ends after this many sequences in a row that it could not empty.
PATIENCE = 100
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, the first takes what is left over."""
    first = tokens % capacity
    return [first] * (first > 0) + [capacity] * (tokens // capacity)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest pieces first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        by_room[room - lengths[i]].append(at)
        rooms |= 1 << (room - lengths[i])
    return bins


def best_exchange(giver: list[int], taker: list[int], lengths: list[int],
                  room: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The exchange that fills ``taker`` most: (gain, pieces it gets, pieces it returns); gain 0 for none."""
    best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())
    given = sorted({lengths[i]: i for i in giver}.items())
    sizes = [s for s, _ in given]
    for back, returned in [(0, ()), *((size, (i,)) for size, i in {lengths[i]: i for i in taker}.items())]:
        most = room + back
        at = bisect_right(sizes, most) - 1
        if at >= 0 and sizes[at] - back > best[0]:
            best = (sizes[at] - back, (given[at][1],), returned)
        if not returned:
            continue
        for k, (size, i) in enumerate(given):  # two for one
            j = bisect_right(sizes, most - size, 0, k) - 1
            if j >= 0 and size + sizes[j] - back > best[0]:
                best = (size + sizes[j] - back, (i, given[j][1]), returned)
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search among bins that are not full; squared fill grows with each exchange.

    It tries to empty the emptiest bins first.  It ends when no packing could
    have fewer bins, or when PATIENCE of them in a row stay.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    partly = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=fill.__getitem__)
    failed, surplus = 0, len(bins) + -sum(lengths) // capacity  # bins above the fewest that could hold everything
    for at, emptiest in enumerate(partly):
        if failed == PATIENCE or not surplus:
            break
        tried: set[tuple[int, ...]] = set()  # bins with the same lengths offer the same exchanges
        for other in reversed(partly[at + 1:]):
            while bins[emptiest] and fill[other] < capacity:
                kind = tuple(sorted(lengths[i] for i in bins[other]))
                if kind in tried:
                    break
                gain, given, returned = best_exchange(bins[emptiest], bins[other], lengths, capacity - fill[other])
                if fill[other] + gain <= fill[emptiest] or not gain:
                    tried.add(kind)
                    break
                tried.clear()
                bins[emptiest] = [i for i in bins[emptiest] if i not in given] + list(returned)
                bins[other] = [i for i in bins[other] if i not in returned] + list(given)
                fill[emptiest] -= gain
                fill[other] += gain
            if not bins[emptiest]:
                break
        surplus -= not bins[emptiest]
        failed = failed + 1 if bins[emptiest] else 0
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, order: str | None = None) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32, and the document's place in ``order``."""
    definition = read_tokenizer(tokenizer)
    version = tokenizer_version(definition)
    sent = docs.sparkSession.sparkContext.broadcast(definition)  # a tokenizer file, a few megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = kept_in_worker(f"ids_{version}", lambda: byte_level_encoder(sent.value))
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.append(text_ids(encoding, text.as_py()), end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:start + length].tobytes()), place))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 4))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "_place"])

    place = F.lit(None) if order is None else F.col(order)
    return (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), place.cast("long").alias("_place"))
            .mapInArrow(encode, f"{PIECES}, _place long"))


def consecutive_groups(pieces: DataFrame) -> DataFrame:
    """Add ``_group`` and ``_row``: stretches of GROUP_PIECES pieces in the order of ``_place``, and the row in all of them."""
    # the id of a sorted row is its partition, shifted by 33 bits, and its number there
    rows = stored(pieces.orderBy("_place", "doc_id", "piece").withColumn("_row", F.monotonically_increasing_id()), "ordered-pieces")
    part = F.shiftright("_row", 33)
    starts, total = [], 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each partition
        starts.append((r["part"], total))
        total += r["count"]
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("_row", F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1))
            .withColumn("_group", F.expr(f"_row div {GROUP_PIECES}")).drop("_part", "_start"))


def pack_group(rows: pd.DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each piece's sequence within the group, and its offset there."""
    lengths = rows["length"].tolist()
    sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for number, members in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for i in members:
            sequence[i], offset[i] = number, at
            at += lengths[i]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   order: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is
    the path of a byte-level BPE tokenizer file.  A null text is empty and takes
    one token, the end token.  Only documents longer than a sequence are cut.
    Repeated rows are packed as often as they occur.  ``order`` names a column of
    whole numbers that the sequences follow: documents far apart in it never share
    a sequence, and sequence ids rise with it.  Returns doc_id, piece,
    start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity, end_id, order), "pieces")
    if order is not None:
        most = GROUP_PIECES

        def pack_stretch(rows: pd.DataFrame) -> pd.DataFrame:
            sequence, offset = pack_group(rows, capacity)
            middle = rows["_row"].groupby(sequence).mean()  # sequences follow each other by the middle of their pieces
            rank = middle.rank(method="first").astype("int64") - 1
            return rows.drop(columns=["_place", "_row", "_group"]).assign(
                sequence_id=rows["_group"] * most + rank.loc[sequence].to_numpy(), offset=offset)

        return consecutive_groups(pieces).groupBy("_group").applyInPandas(pack_stretch, f"{PIECES}, {PLACES}")
    pieces = pieces.drop("_place")
    partial = pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(partial.count() / GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_group(rows, capacity)
        return rows.drop(columns="_group").assign(sequence_id=sequence * groups + rows["_group"], offset=offset)

    packed = (partial.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
              .groupBy("_group").applyInPandas(pack, f"{PIECES}, {PLACES}"))
    # full pieces are sequences of their own, numbered below zero
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
    return packed.unionByName(full)
