"""Benchmark decontamination: which documents contain which test items.

An item counts as contained when a document holds at least a given share of its word
shingles, however long the document is and wherever they stand in it. Similarity of
whole texts can't show that, so the search is for containment: test items are
partitioned by size, and every item is represented by the smallest hashes (MinHash) of
its shingles, as many as its size class needs for a guarantee. An item with n shingles
can lack at most (1 - share) * n of them, so of one more than that many hashes a
containing document has at least one. Documents that hit an item's sketch are then
compared with it by its actual shingles.

Documents stay where they are: test items go to them, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.texts import row_key, unused_name, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Letters (in bytes) of the shortest item of fewer words than a shingle. A sentence in a script without spaces is
#: longer; a name or number would be found everywhere.
MIN_SHORT_BYTES = 16
#: Characters of item texts that are sent to the documents at once.
BLOCK_CHARS = 16 << 20
_FILTER_BITS = 20
#: Punctuation beyond ASCII that counts as white space.
_MARKS = [mark.encode() for mark in "\u00a0¡¿«»‐‑–—‘’“”„…、。"]
#: Maps ASCII characters other than letters and digits to spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The text's words in lower case, without punctuation."""
    if not text:
        return []
    plain = text.lower().encode()
    for mark in _MARKS:
        plain = plain.replace(mark, b" ")
    return plain.translate(_LETTERS).split()


def _shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[k:] for k in range(width))))


@dataclass
class ItemBlock:
    """Test items with an index from sketch hashes to items."""

    ids: list
    shingles: list[set[tuple[bytes, ...]]]
    members: dict[int, list[int]]
    filter: np.ndarray
    width: int
    share: float
    shorter: list[ItemBlock]

    @classmethod
    def build(cls, items: list[tuple[int | None, str | None]], width: int, share: float) -> ItemBlock:
        """Items with fewer words than ``width`` are one shingle each, in blocks of their own."""
        ids, shingles, members, short = [], [], defaultdict(list), defaultdict(list)
        for item_id, text in items:
            words = plain_words(text)
            if len(words) < width and sum(map(len, words)) >= MIN_SHORT_BYTES:
                short[len(words)].append((item_id, text))
            own = _shingles(words, width)
            if not own:
                continue
            largest = 2 ** (len(own).bit_length()) - 1  # of the item's size class
            sketch = np.unique(window_hashes(word_hashes(words), width))[: math.floor((1 - share) * largest + 1e-9) + 1]
            for value in sketch.tolist():
                members[value].append(len(ids))
            ids.append(item_id)
            shingles.append(own)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[np.array(list(members), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(ids, shingles, dict(members), seen, width, share, [cls.build(own, n, share) for n, own in short.items()])

    def contained_in(self, text: str | None) -> list[dict]:
        words = plain_words(text)
        return [found for block in (self, *self.shorter) for found in block._found_among(words)]

    def _found_among(self, words: list[bytes]) -> list[dict]:
        if len(words) < self.width or not self.ids:
            return []
        hashes = window_hashes(word_hashes(words), self.width)
        hashes = hashes[self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]]
        candidates = {item for value in hashes.tolist() for item in self.members.get(value, ())}
        if not candidates:
            return []
        own = _shingles(words, self.width)
        shares = {item: len(self.shingles[item] & own) / len(self.shingles[item]) for item in sorted(candidates)}
        return [{"item_id": self.ids[item], "containment": share} for item, share in shares.items() if share >= self.share]


def _blocks(items: DataFrame, width: int, share: float) -> Iterator[ItemBlock]:
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield ItemBlock.build(block, width, share)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield ItemBlock.build(block, width, share)


def _found_in(text: Column, block: ItemBlock) -> Column:
    """Array of the block's items that a text contains."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([block.contained_in(text.as_py()) for text in texts], kind)

    return F.arrow_udf(search, "array<struct<item_id:bigint,containment:double>>")(text)


def find_contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT,
                         key: Column | None = None) -> DataFrame:
    """``doc_id, item_id, containment`` for each test item found in a document, with
    ``key`` as a first column if given.

    Case and punctuation don't count. Null and empty texts contain nothing, and items
    with fewer words than a shingle must occur word for word; those under ``MIN_SHORT_BYTES``
    are contained in nothing. Repeated documents and
    repeated items each give their rows. Other columns of either table are ignored.
    ``item_id`` must be an integer column."""
    columns = ["doc_id"] if key is None else [key.alias("key"), "doc_id"]
    results = [docs.select(*columns, F.explode(_found_in(F.col("text"), block)).alias("found")).select("*", "found.*").drop("found").checkpoint()
               for block in _blocks(items, shingle_words, min_containment)]
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that contain no test item, with their columns unchanged."""
    key = unused_name(docs, "row_key")
    found = find_contained_items(docs, items, shingle_words, min_containment, row_key()).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(found, key, "left_anti").select(*docs.columns)
