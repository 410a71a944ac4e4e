"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes of its
word shingles; documents whose fingerprints differ in few bits are near-duplicates.

Fingerprints at most three bits apart agree in at least five of their eight bytes, by
position. The inverted index therefore lists fingerprints by their bytes at given
positions. To keep lists short its terms are three bytes at once: of any five
positions, three lie in the same half, so eight terms (each half without one of its
bytes) meet every such pair. Within a list the shared positional bytes of each pair
are tallied, pairs with fewer than five are dropped, and the rest are verified bit by
bit.

Equal texts share a fingerprint and enter the index once. A list longer than a block
is dealt over pairs of blocks, so no task holds a whole list, and each block returns
one link per fingerprint rather than every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.texts import row_key, split_words, unused_name

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one index list that a task compares with one another.
BLOCK = 512
_CHUNK = 16384


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text; 0 without words. Texts with fewer
    words than a shingle have one, of all their words."""
    words = split_words(text and text.lower())
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, counts = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        shingles = zip(*(words[at + k : min(at + _CHUNK, n) + k] for k in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(compute, "bigint")(text.cast("binary"))


def near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one``, and then
    differ from it in at most ``max_bits`` bits."""
    differing = others ^ one
    tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    candidates = tally >= 8 - max_bits
    candidates[candidates] = np.bitwise_count(differing[candidates]) <= max_bits
    return candidates


def links_within(block: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every group of near fingerprints in ``block`` and nothing else."""
    links, left = [], block
    while len(left):
        root, reached, left = int(left[0].view(np.int64)), [left[0]], left[1:]
        while reached and len(left):
            found = near(reached.pop(), left, max_bits)
            if found.any():
                reached += list(left[found])
                links += [(root, int(x)) for x in left[found].view(np.int64)]
                left = left[~found]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) that
    connect all pairs at most ``max_bits`` apart, directly or over others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees shared terms up to three differing bits")

    def term(slot: int) -> Column:
        half = range(4 * (slot // 4), 4 * (slot // 4) + 4)
        mask = int(np.array(sum(0xFF << 8 * byte for byte in half if byte != slot), np.uint64).view(np.int64))
        return F.struct(F.lit(slot).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))

    index = prints.select("fingerprint", F.explode(F.array(*map(term, range(8)))).alias("term"))
    lengths = index.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: (other != own) | (blocks == 1))
    dealt = (index.join(lengths, "term").withColumn("other", F.explode(others))
             .groupBy("term", F.least(own, "other").alias("first"), F.greatest(own, "other").alias("second"))
             .agg(F.collect_list("fingerprint").alias("block")))

    def compare(column: pa.Array) -> pa.Array:
        found = [links_within(np.array(block.as_py(), np.int64).view(np.uint64), max_bits) for block in column]
        return pa.array([[{"a": a, "b": b} for a, b in links] for links in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    found = F.arrow_udf(compare, "array<struct<a:bigint,b:bigint>>")("block")
    return dealt.select(F.explode(found).alias("link")).select("link.*").distinct()


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, root`` for each fingerprint that is linked to another one."""
    components = connected_components(near_links(prints.select("fingerprint").distinct(), max_bits))
    return components.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def find_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    The component is the smallest doc_id reachable over near fingerprints, null if no
    document of it has an id. Null, empty and blank texts have fingerprint 0 and link
    like any other. Repeated rows each get a row; other columns are ignored."""
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    rooted = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id")).join(group_fingerprints(prints, max_bits), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    components = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, with its
    columns unchanged. Rows without id go only if their group has one with an id or
    another without; rows that repeat id and text count as one document."""
    prints = docs.select("doc_id", row_key().alias("key"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = prints.groupBy("fingerprint").agg(F.min(place).alias("place"))
    rooted = first.join(group_fingerprints(prints, max_bits), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    key = unused_name(docs, "row_key")
    stay = rooted.groupBy("root").agg(F.min("place").alias("place")).select(F.col("place.key").alias(key))
    return docs.withColumn(key, row_key()).join(stay, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
