"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side.
The borders between shards are searched by exact histograms: each pass sums the
bytes of all documents in a few thousand key ranges around the borders, and only
the range that holds a border is divided further, until the border is close
enough to its target.  Then the rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.common import whole_text, with_running_total
from pageworth.session import stored

KEY_BITS = 63
#: Bits of the key that one pass resolves: at most 4,096 sums come back for each border.
PASS_BITS = 12
#: Equal texts are dealt to several shards only where their group is larger than this part of a shard.
WHOLE_GROUP = 0.05


@dataclass(frozen=True)
class Border:
    """The first (key, tie) of the next shard."""

    key: int
    tie: int = 0


def positive_hash(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 1)


def search_borders(rows: DataFrame, key: str, size: str, targets: dict[int, float],
                   tolerance: float) -> tuple[dict[int, int], dict[int, tuple[int, float, int]]]:
    """Keys with ``targets`` bytes below them.

    Returns the keys found and, for targets that fall inside a single key with
    more than ``tolerance`` bytes on either side, that key, the bytes that are
    still wanted of it and the bytes that it has.
    """
    found: dict[int, int] = {}
    open_at = {i: (0, target, 0) for i, target in targets.items()}
    done_bits = 0
    while open_at and done_bits < KEY_BITS:
        bits = min(KEY_BITS, done_bits + PASS_BITS)
        prefixes = sorted({prefix for prefix, _, _ in open_at.values()})
        cells = (rows.where(F.shiftright(key, KEY_BITS - done_bits).isin(prefixes)) if done_bits else rows)
        sums = (cells.groupBy(F.shiftright(key, KEY_BITS - bits).alias("cell")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
                .collect())
        by_prefix: dict[int, list[tuple[int, int, int]]] = {}
        for cell, held, count in sorted((r["cell"], r["bytes"], r["rows"]) for r in sums):
            by_prefix.setdefault(cell >> (bits - done_bits), []).append((cell, held, count))
        still_open = {}
        for i, (prefix, wanted, _) in open_at.items():
            for cell, held, count in by_prefix.get(prefix, []):
                if wanted <= held:
                    break
                wanted -= held
            else:
                found[i] = (prefix + 1) << (KEY_BITS - done_bits)
                continue
            if count == 1 or min(wanted, held - wanted) <= tolerance:
                found[i] = (cell + (wanted > held - wanted)) << (KEY_BITS - bits)
            else:
                still_open[i] = (cell, wanted, held)
        open_at, done_bits = still_open, bits
    return found, open_at


def shard_borders(rows: DataFrame, shards: int, tolerance: float) -> list[Border]:
    """Borders that leave each shard its share of the bytes, within ``tolerance`` of a share.

    A border cuts through equal texts only where their group exceeds WHOLE_GROUP of a share; smaller groups go to the nearer side.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    found, inside = search_borders(rows, "_key", "size", {i: share * i for i in range(1, shards)}, tolerance * share)
    borders = {i: Border(key) for i, key in found.items()}
    for i, (key, wanted, held) in list(inside.items()):
        if held <= WHOLE_GROUP * share:
            borders[i] = Border(key + (wanted > held - wanted))
            del inside[i]
    for key in {key for key, _, _ in inside.values()}:
        wanted = {i: bytes_ for i, (k, bytes_, _) in inside.items() if k == key}
        ties, stuck = search_borders(rows.where(F.col("_key") == key), "_tie", "size", wanted, tolerance * share)
        borders |= {i: Border(key, tie) for i, tie in ties.items()} | {i: Border(key, t) for i, (t, _, _) in stuck.items()}
    return [borders[i] for i in sorted(borders)]


def shard_number(borders: list[Border]) -> Column:
    """The shard of a row with ``_key`` and ``_tie``."""
    shard = F.lit(0)
    for b in borders:
        if b.key >> KEY_BITS:  # behind the last key: no row lies above
            continue
        above = F.col("_key") >= b.key
        if b.tie:
            tie = F.lit(False) if b.tie >> KEY_BITS else F.col("_tie") >= b.tie
            above = (F.col("_key") > b.key) | ((F.col("_key") == b.key) & tie)
        shard = shard + above.cast("int")
    return shard


def shard_keys() -> dict[str, Column]:
    """Columns that decide a document's place: its size, the hash of its text and, among equal texts, that of its id."""
    return {"size": (F.octet_length(whole_text()) + 1).cast("long"), "_key": positive_hash(whole_text()),
            "_tie": positive_hash(F.col("doc_id"))}


def assign_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document's size
    is its UTF-8 bytes plus one; a null text has none.  Equal texts stay in one
    shard unless their group is too large for that.  ``slot`` numbers the
    documents of a shard from 0 without gaps.  Rows that repeat an id each get a
    slot; an empty table gives an empty result.  Returns doc_id, size,
    text_crc32, law, shard, slot, grown_shard.
    """
    crc = F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32")
    rows = stored(docs.select("doc_id", crc, *[c.alias(n) for n, c in shard_keys().items()]), "shard-sizes")
    shard = shard_number(shard_borders(rows, shards, tolerance))
    placed = with_running_total(rows.withColumn("shard", shard).withColumn("_one", F.lit(1).cast("long")),
                                "shard", ["_key", "_tie"], "_one", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, tolerance: float = 0.001) -> None:
    """Write all rows and columns of the documents, with a folder ``shard=N`` for each shard."""
    keys = shard_keys()
    borders = shard_borders(stored(docs.select(*[c.alias(n) for n, c in keys.items()]), "shard-sizes"), shards, tolerance)
    placed = docs.withColumns({n: keys[n] for n in ("_key", "_tie")}).withColumn("shard", shard_number(borders))
    placed.drop("_key", "_tie").write.partitionBy("shard").parquet(path)
