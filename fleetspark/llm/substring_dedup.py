"""Removal of word sequences that occur more than once in a corpus.

A window of 35 words that also starts anywhere else is removed wherever it stands.
Hashing every window of every text would be too much, so texts are first searched at
anchors: 15-word windows that start at positions in a difference cover modulo 21.
However two equal 35-word passages are aligned, some offset up to 20 puts both on
cover positions, so they share an anchor. Only around anchors that occur again is the
match extended to whole windows, and these are counted.

Equal texts are searched once: all their windows repeat anyway. Hashes are counted
with partial sums before the shuffle, so a passage that many documents share does not
pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.texts import join_grouped, split_words, window_hashes, word_hashes

WINDOW_WORDS = 35
#: Every difference modulo the period is one between two members of the cover.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
#: Anchors only tell where to look, so 48 bits of their hashes do, and take less room in a shuffle.
_ANCHOR_BITS = np.uint64(2**48 - 1)
#: Texts are told apart by 80 bits, which travel with every hash: among ten billion texts, the
#: chance that any two share them is 1 in 24,000.
KEY_BYTES = 10


def _anchor_starts(n_words: int) -> np.ndarray:
    starts = (np.arange(0, n_words, PERIOD)[:, None] + np.array(COVER)).ravel()
    return starts[starts <= n_words - ANCHOR_WORDS]


def _anchor_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, ANCHOR_WORDS, starts) & _ANCHOR_BITS


def anchors(text: bytes | None) -> np.ndarray:
    """Hashes at the cover positions of a text that has a whole window."""
    words = split_words(text)
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64)
    return _anchor_hashes(word_hashes(words), _anchor_starts(len(words)))


def extended_windows(text: bytes, repeated: np.ndarray) -> np.ndarray:
    """Hashes of the windows around a text's repeated anchors."""
    hashes = word_hashes(split_words(text))
    starts = _anchor_starts(len(hashes))
    hits = starts[np.isin(_anchor_hashes(hashes, starts), repeated)]
    near = np.zeros(len(hashes) - WINDOW_WORDS + 1, bool)
    for back in range(PERIOD):
        at = hits - back
        near[at[(at >= 0) & (at < len(near))]] = True
    return window_hashes(hashes, WINDOW_WORDS, np.flatnonzero(near), stream=1)


def kept_words(text: bytes | None, repeated: np.ndarray | None, copied: bool) -> tuple[int, list[bytes]]:
    """The number of words, and those outside repeated windows."""
    words = split_words(text)
    if len(words) < WINDOW_WORDS or (repeated is None and not copied):
        return len(words), words
    if copied:
        return len(words), []
    starts = np.flatnonzero(np.isin(window_hashes(word_hashes(words), WINDOW_WORDS, stream=1), repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _hashes(values: pa.Scalar) -> np.ndarray | None:
    return None if values.as_py() is None else np.array(values.as_py(), np.int64).view(np.uint64)


def _compressed(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=6)
    return pa.array([compressor.compress(text.as_py()) for text in texts], pa.binary())


def _texts(compressed: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, (text.as_py() for text in compressed))


def _anchors_of(texts: pa.Array) -> pa.Array:
    return pa.array([anchors(text).view(np.int64) for text in _texts(texts)], pa.list_(pa.int64()))


def _windows_of(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([extended_windows(text, _hashes(found)).view(np.int64) for text, found in zip(_texts(texts), repeated)], pa.list_(pa.int64()))


def _repeated(hashes: DataFrame) -> DataFrame:
    """Per text, its hashes that occur more than once anywhere. ``hashes`` has columns
    key, hash."""
    often = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    return join_grouped(hashes, often, ["hash"]).groupBy("key").agg(F.collect_set("hash").alias("repeated"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``, where
    ``kept_text`` joins the remaining words by single spaces.

    Null, empty and short texts have no window and lose nothing. Rows that repeat id
    and text are copies of one another and lose every window, like any equal texts. An
    empty table gives an empty result; other columns are ignored."""
    return _search(docs, lambda words: b" ".join(words).decode(), "kept_text")


def remove_repeats_digest(docs: DataFrame) -> DataFrame:
    """Like :func:`remove_repeats`, with the kept text's SHA-256 in its place."""
    return _search(docs, lambda words: sha256(b" ".join(words)).hexdigest(), "kept_sha256")


def _search(docs: DataFrame, output, name: str) -> DataFrame:
    # Texts are dealt, compressed, by this one column, so that all steps below share one shuffle
    # of them. It must not be nullable: joins would filter it, and their texts be shuffled apart.
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.substring(F.unhex(F.md5(text)), 1, KEY_BYTES), F.lit(b""))
    copies = docs.select("doc_id", key.alias("key"), F.arrow_udf(_compressed, "binary")(text.cast("binary")).alias("text"))
    texts = copies.groupBy("key").agg(F.first("text").alias("text"))
    counts = copies.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("copied"))

    hashes = lambda function, *columns: F.explode(F.arrow_udf(function, "array<bigint>")(*columns)).alias("hash")
    at_anchors = _repeated(texts.select("key", hashes(_anchors_of, "text")))
    windows = texts.join(at_anchors, "key").select("key", hashes(_windows_of, "text", "repeated"))
    found = texts.join(counts, "key").join(_repeated(windows), "key", "left")

    def finish(texts: pa.Array, repeated: pa.Array, copied: pa.Array) -> pa.Array:
        rows = [kept_words(text, _hashes(found), copy.as_py()) for text, found, copy in zip(_texts(texts), repeated, copied)]
        columns = [pa.array([n for n, _ in rows], pa.int64()), pa.array([n - len(kept) for n, kept in rows], pa.int64()),
                   pa.array([output(kept) for _, kept in rows], pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_removed", name])

    kept = found.select("key", F.arrow_udf(finish, f"struct<n_words:bigint,n_removed:bigint,{name}:string>")("text", "repeated", "copied").alias("kept"))
    return copies.select("doc_id", "key").join(kept, "key").select("doc_id", "kept.*")
