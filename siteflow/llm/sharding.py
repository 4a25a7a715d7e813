"""Dealing documents into shards of near-equal bytes, with equal keys together.

A size-weighted sample of keys gives splitters at its quantiles; they cut the key order into ranges of
about equal bytes. The ranges are measured exactly, ranges too large for one shard (a key with very many
rows) are subdivided, and the ranges are dealt to the shards by size. Rows as large as a whole range, of which
there can only be as many as ranges, are dealt by themselves.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.running import hash_bin, running_total
from siteflow.sources.workspace import stage

#: Ranges for each shard, and sample points for each range: what the driver handles, at any input size.
RANGES_PER_SHARD = 32
POINTS_PER_RANGE = 16


def _splitters(rows: DataFrame, total: int, n_ranges: int) -> list[int]:
    """First keys of the ranges after the first one.

    A row is drawn as often as its size holds sampling steps, the rest of a step by chance (its hash). A
    key that fills half a range or more gets a range of its own.
    """
    step = total / (n_ranges * POINTS_PER_RANGE)
    chance = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 20)) / float(1 << 20)
    drawn = rows.select("key", F.floor(F.col("size") / step + chance).alias("n")).where("n > 0")
    points = drawn.groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").collect()
    cuts, filled = set(), 0
    for key, n in points:
        heavy = n >= POINTS_PER_RANGE / 2
        if heavy or filled >= POINTS_PER_RANGE:
            cuts.add(key)
            filled = 0
        filled += n
        if heavy:
            cuts.add(key + 1)
            filled = 0
    return sorted(c for c in cuts if c < 1 << 63)


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of the range that holds `key`, found by a binary search written as nested conditions."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < F.lit(splitters[middle]), _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1 :], first + middle + 1)
    )


def _deal(sizes: dict, n_shards: int, share: float) -> dict:
    """The shards of each range or row: one, or several for the pieces of a range larger than a shard's share.

    Ranges have numbers, and rows text keys, which are never cut.
    """
    pieces = []
    for number, size in sizes.items():
        parts = 1 if size <= share or isinstance(number, str) else round(size / share * RANGES_PER_SHARD)
        pieces += [(size / parts, number)] * parts
    loads = [(0.0, shard) for shard in range(n_shards)]
    dealt: dict = {number: [] for number in sizes}
    for size, number in sorted(pieces, key=lambda p: (-p[0], str(p[1]))):
        load, shard = heapq.heappop(loads)
        dealt[number].append(shard)
        heapq.heappush(loads, (load + size, shard))
    return dealt


def assign_shards(
    spark: SparkSession, docs: DataFrame, n_shards: int = 8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` (from 0) and `slot` (gapless from 0 in its shard) for each row.

    `size` is the text's UTF-8 bytes plus 1, so rows with null or empty texts have a place, too. Shards
    get near-equal sums of `size`, as far as single long texts allow. Rows with equal texts share a shard unless
    they exceed a shard's fair share; then they are spread. The same rows give the same shards in every run.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stage(
        spark,
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(whole) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(whole).alias("text_crc32"),
            F.xxhash64(whole).alias("key"),
        ),
        "shard-keys",
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = _splitters(rows, total, n_shards * RANGES_PER_SHARD) if total else []
    # A row of this size or more is dealt by itself; copies together, if one shard can take them all.
    large, share = total / (n_shards * RANGES_PER_SHARD), total / n_shards
    alone = F.concat_ws(":", "key", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    found = rows.where(F.col("size") > large).groupBy("key", alone.alias("alone")).agg(F.sum("size").alias("size")).collect()
    copies: dict[int, int] = {}
    for row in found:
        copies[row["key"]] = copies.get(row["key"], 0) + row["size"]
    groups = {row["alone"]: row["alone"] if copies[row["key"]] > share else str(row["key"]) for row in found}
    sizes: dict = {}
    for row in found:
        sizes[groups[row["alone"]]] = sizes.get(groups[row["alone"]], 0) + row["size"]

    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters)).withColumn("spread", F.xxhash64("doc_id"))
    small = ranged.where(F.col("size") <= large).groupBy("range").agg(F.sum("size").alias("size"))
    dealt = _deal(sizes | {r["range"]: r["size"] for r in small.collect()}, n_shards, share)
    shards = F.array(*[F.array(*[F.lit(s) for s in dealt.get(i, [0])]) for i in range(len(splitters) + 1)])
    piece = F.element_at(shards, F.col("range") + 1)
    by_range = F.element_at(piece, (F.pmod("spread", F.size(piece)) + 1).cast("int"))
    by_row = F.create_map(*[F.lit(v) for row, group in groups.items() for v in (row, dealt[group][0])])
    own = F.when(F.col("size") > large, F.try_element_at(by_row, alone)) if groups else F.lit(None)
    placed = ranged.withColumn("shard", F.coalesce(own.cast("int"), by_range))
    placed = placed.withColumn("bin", hash_bin(F.col("spread"), n_rows))
    numbered = running_total(placed, "shard", "bin", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
