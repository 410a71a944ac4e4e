"""Phrase mining: neighbouring words that occur together more often than apart.

Counting phrases is a sort of suffixes: of all places where a phrase can begin, those with
equal first words, second words and so on are brought together, and how many there are is
the phrase's count. A multikey three-way quicksort does this on pointers to the places. It
splits every partition by one word into smaller, equal and larger ones, and moves on to
the next word only within equal ones, down to the longest phrase wanted.

A task sorts its own words and passes on each phrase with its count, so that a phrase
found everywhere is one entry per task. Entries are routed by their leading words, all of
them, to buckets of bounded size. There the same sort merges them and gives up partitions
that are too infrequent, with everything longer that begins with them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_WORDS = 3
MIN_COUNT = 10
#: Words that a task sorts at once.
WORDS_AT_ONCE = 2_000_000
#: Bytes of text for each bucket of phrases.
BUCKET_BYTES = 4 << 20
_END = b"\n"
_CHARACTERS = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def split_pieces(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with ``_END`` between pieces and empty words between spaces."""
    return (text.translate(_CHARACTERS).replace(_END, b" \n ") + b" \n").split(b" ")


def three_way_partition(keys: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Splits groups of pointers by their keys: numbers from 0, equal where group and key are
    equal. All partitions take their next step at once."""
    result, found = np.empty(len(keys), np.int32), 0
    active = np.random.default_rng(0).permutation(len(keys)).astype(np.int32)
    keys, groups = keys[active], groups[active]
    while len(active):
        pivots = np.empty(groups.max() + 1, keys.dtype)
        pivots[groups] = keys  # that of the last member, which is a random one
        pivot = pivots[groups]
        equal = keys == pivot
        result[active[equal]] = found + groups[equal]
        found += len(pivots)
        other = ~equal
        groups = 2 * groups[other] + (keys[other] > pivot[other])
        active, keys = active[other], keys[other]
        if len(groups):
            used = np.zeros(groups.max() + 1, bool)
            used[groups] = True
            groups = (np.cumsum(used, dtype=np.int32) - 1)[groups]
    return result


def count_phrases(words: np.ndarray, weights: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two words and so on: a row of ``words`` that begins with each,
    and the sum of the weights of all such rows. ``words`` has a column for every word
    and 0 after a row's last. Partitions below ``min_count`` are given up."""
    rows, groups = np.arange(len(words), dtype=np.int32), np.zeros(len(words), np.int32)
    for column in words.T:
        alive = column[rows] > 0
        rows, groups = rows[alive], groups[alive]
        if not len(rows):
            return
        groups = three_way_partition(column[rows], groups)
        counts = np.bincount(groups, weights[rows]).astype(np.int64)
        member = np.empty(len(counts), np.int32)
        member[groups] = rows
        yield member[counts >= min_count], counts[counts >= min_count]
        frequent = counts[groups] >= min_count
        rows, groups = rows[frequent], groups[frequent]


def _entries(tokens: np.ndarray, vocabulary: list[bytes], hashes: np.ndarray, max_words: int, buckets: int) -> Iterator[tuple]:
    """(bucket, vocabulary, words, counts) of the phrases among ``tokens``, where 0 ends a piece."""
    padded = np.concatenate([tokens, np.zeros(max_words - 1, np.int32)])
    starts = np.lib.stride_tricks.sliding_window_view(padded, max_words)
    words = np.where(np.minimum.accumulate(starts, axis=1) > 0, starts, 0)
    phrases, totals = [], []
    for length, (rows, counts) in enumerate(count_phrases(words, np.ones(len(words)), 1), 1):
        phrases.append(np.where(np.arange(max_words) < length, words[rows], 0))
        totals.append(counts)
    if not phrases:
        return
    phrases, totals = np.concatenate(phrases), np.concatenate(totals)
    route = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        route = (route ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        route ^= route >> np.uint64(32)
    route = (route % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(route)
    edges = np.flatnonzero(np.diff(route[order], prepend=-1, append=buckets))
    for start, end in zip(edges[:-1], edges[1:]):
        own = order[start:end]
        used, local = np.unique(np.append(phrases[own].ravel(), 0), return_inverse=True)
        names = _END.join([vocabulary[i] for i in used[1:].tolist()])
        yield int(route[own[0]]), names, local[:-1].astype("<u2" if len(used) <= 2**16 else "<u4").tobytes(), totals[own].astype("<u4").tobytes()


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to ``max_words`` words with at least
    ``min_count`` occurrences in their language, and a row with a null phrase that has the
    number of all words."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size // BUCKET_BYTES) + 1

    def sort_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def entries() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                # Numbers words as they come: 0 ends a piece, 1 is the empty word.
                number = defaultdict(lambda: len(number), {_END: 0, b"": 1})
                tokens = np.concatenate([np.fromiter(map(number.__getitem__, split_pieces(part)), np.int32) for part in parts])
                vocabulary = list(number)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
                hashes[0] = 0
                rows = list(_entries(tokens[tokens != 1], vocabulary, hashes, max_words, buckets))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), *map(pa.array, zip(*rows))],
                                                     ["lang", "bucket", "vocabulary", "words", "counts"])

        for batch in batches:
            for lang, text in zip(*batch.columns):
                text = text.as_py()
                held[lang.as_py()].append(text)
                size += len(text)
                if size > 6 * WORDS_AT_ONCE:
                    yield from entries()
                    held, size = defaultdict(list), 0
        yield from entries()

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        number, words, counts = defaultdict(lambda: len(number), {_END: 0}), [], []
        for vocabulary, own, own_counts in zip(*(rows[name].to_pylist() for name in ("vocabulary", "words", "counts"))):
            names = np.array([0, *map(number.__getitem__, vocabulary.split(_END))], np.int32)
            words.append(names[np.frombuffer(own, "<u2" if len(names) <= 2**16 else "<u4")].reshape(-1, max_words))
            counts.append(np.frombuffer(own_counts, "<u4"))
        words, counts, vocabulary = np.concatenate(words), np.concatenate(counts).astype(np.int64), list(number)
        lengths = (words > 0).sum(axis=1)
        found = [(None, 0, int(counts[lengths == 1].sum()))]
        for length in range(1, max_words + 1):  # an entry counts for the phrase of its whole length
            own = words[lengths == length, :length]
            depths = list(count_phrases(own, counts[lengths == length], min_count))
            if len(depths) == length:
                found += [(b" ".join(vocabulary[w] for w in row).decode(), length, n) for row, n in zip(own[depths[-1][0]].tolist(), depths[-1][1].tolist())]
        phrase, length, n = zip(*found)
        lang = pa.array([key[0].as_py()] * len(found), pa.string())
        return pa.table({"lang": lang, "phrase": pa.array(phrase, pa.string()), "words": pa.array(length, pa.int32()), "n": pa.array(n, pa.int64())})

    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    entries = texts.mapInArrow(sort_words, "lang string, bucket bigint, vocabulary binary, words binary, counts binary")
    return entries.groupBy("lang", "bucket").applyInArrow(merge, "lang string, phrase string, words int, n bigint")


def _part(first: int | Column, length: Column) -> Column:
    """Words of a phrase, from the ``first`` on (counted from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def mine(docs: DataFrame, top: int = 2_000, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, max_share: int = 50) -> DataFrame:
    """The ``top`` phrases of two words and more in each language: lang, rank, phrase, a, l, r, n, score.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and ``r`` times, make
    it least remarkable; the score is a * a / (l * r) in millionths, rounded down. ``n`` is the
    number of all words. A phrase is dropped if a longer one has at least ``max_share``
    percent of its occurrences.

    Null languages count as ``und``. Null and empty texts have no words, repeated rows
    count each, an empty table gives an empty result and other columns are ignored."""
    counts = phrase_counts(docs, max_words, min_count).checkpoint()
    known, size = counts.filter("phrase is not null"), counts.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = known.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: _part(first, length))))
    longer = phrases.filter("words > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = phrases.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < max_share * F.col("a")))

    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), _part(1, k).alias("left"), _part(k + 1, F.col("words")).alias("right")))).alias("cut")
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cut = (whole.select("lang", "phrase", "a", cuts).select("lang", "phrase", "a", "cut.*")
           .join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]))
    # Whole numbers of up to 38 digits; the quotient is at most a million.
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cut = cut.withColumns({"squared": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "product": exact("l") * exact("r")})
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("squared div product").alias("score"), "k", "l", "r")).alias("lowest"))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(size), "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
