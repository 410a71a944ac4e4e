"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so that equal texts lie together. A
sample in which a document's chance is proportional to its size gives splitters that
cut this order into many ranges of similar size; a range that turns out overfull, say
because one text fills it, is subdivided by document. Whole ranges then go to shards
by the bytes before them. Positions are counted per range and offset by the ranges
before, so no shard passes through one task.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per shard at least; sizes of shards then differ by about one range.
RANGES_PER_SHARD = 128
#: Rows of a range at most, but for the spread of the sample.
RANGE_ROWS = 100_000
SAMPLES_PER_RANGE = 32


def _unit(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(2**53))


def _range_of(position: Column, splitters: list[float]) -> Column:
    """How many splitters are at most ``position``, by binary search."""
    steps = [2**k for k in reversed(range(ceil(log2(len(splitters) + 1))))] if splitters else []
    if not steps:
        return F.lit(0)
    table = F.lit(splitters)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= position, at + step).otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    Size is the text's UTF-8 bytes plus 1, slot the gapless position in the shard.
    Null texts count as empty. Equal texts share a shard unless they fill a range.
    Repeated rows each get a slot; an empty table gives an empty result; other columns
    are ignored."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       _unit(F.xxhash64(text)).alias("position"), _unit(F.xxhash64(F.lit("part"), "doc_id")).alias("part_position")).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, ceil(count / RANGE_ROWS))

    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / max(total, 1))
    sample = rows.filter(_unit(F.xxhash64(F.lit("sample"), "doc_id")) < chance).agg(F.array_sort(F.collect_list("position")).alias("drawn"))
    stride = F.greatest(F.ceil(F.size("drawn") / ranges), F.lit(1))
    splitters = sample.select(F.array_distinct(F.filter("drawn", lambda _, i: i % stride == 0))).first()[0]

    ranged = rows.withColumn("range", _range_of(F.col("position"), splitters))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    overfull = F.greatest(F.col("bytes") * (ranges / max(total, 1)), F.col("rows") / RANGE_ROWS)
    parts = sizes.select("range", F.when(overfull > 2, F.ceil(overfull)).otherwise(1).alias("parts"))
    # Tables of ranges have a few rows per shard and per RANGE_ROWS documents.
    divided = ranged.join(F.broadcast(parts), "range").withColumn("part", F.floor(F.col("part_position") * F.col("parts")))

    cells = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    cells = cells.withColumn("shard", F.least(F.floor(middle * (shards / max(total, 1))), F.lit(shards - 1)).cast("int"))
    in_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("range", "part", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("first_slot"))

    order = Window.partitionBy("range", "part").orderBy("position", "text_crc32", "doc_id")
    placed = divided.join(F.broadcast(cells), ["range", "part"]).withColumn("slot", F.col("first_slot") + F.row_number().over(order) - 1)
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
