"""Helpers shared by the text operators: words, hashed word windows and row keys."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers of the window hash, one per word position.
_MULTIPLIERS = np.random.default_rng(20240607).integers(0, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def split_words(text: bytes | None) -> list[bytes]:
    """Words are runs of bytes other than space and the controls 09 to 0D (in
    UTF-8 these bytes never occur inside another character)."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, starts: np.ndarray | None = None, stream: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each start (by default every
    start that leaves a whole window). Streams are independent hashes."""
    if starts is None:
        starts = np.arange(max(0, len(hashes) - width + 1))
    out = np.zeros(len(starts), np.uint64)
    for k in range(width):
        out += hashes[starts + k] * _MULTIPLIERS[(k + 97 * stream) % len(_MULTIPLIERS)]
    out ^= out >> np.uint64(32)
    return out


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it
    (column names are compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_grouped(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows.join(groups, keys)``, where ``groups`` comes from a grouping by ``keys`` and
    one key may have very many ``rows``.

    Spark would join right on the grouping's shuffle, which keeps all rows of a key in one
    task. A further join key makes it shuffle both sides for the join, and there adaptive
    execution splits a task that is much larger than the others."""
    part = unused_name(rows, "part")
    of_key = F.pmod(F.xxhash64(*keys), F.lit(2))
    return rows.withColumn(part, of_key).join(groups.withColumn(part, of_key), [*keys, part]).drop(part)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """128 bits that identify a document by id and text. Never null, so a join
    on it also keeps rows without id; rows that repeat both share one key."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(F.lit(1), text, doc_id).alias("b"))
