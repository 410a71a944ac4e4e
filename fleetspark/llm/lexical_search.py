"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents of similar length. Every document has a Bloom
signature of its terms, and a block stores the signatures sliced by bit: one bitmap over
its documents for each bit. The bitmaps of a term's bits, combined, mark all documents
that hold the term and a few that don't. A term also enters the signature once for every
frequency level it reaches, so the bitmaps tell about how often it occurs.

Summing the bitmaps of an item's terms by their weights gives every document an upper
bound of its score. The documents with the best bounds are scored exactly first. Their
scores set the mark, and all documents whose bound doesn't rule them out are then
scored exactly as well: the result equals a scan of every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.joins import fits_broadcast

#: Most documents, and about the most different terms of them all, that a task holds for its next blocks.
BLOCK_DOCUMENTS, BLOCK_TERMS = 2_048, 1_000_000
#: Signature bits per entry: this to twice as many, as widths are powers of two.
BITS_PER_ENTRY = 16
#: Occurrences in a document from which a term has one more entry.
LEVELS = np.array([*range(1, 9), *(2**k * step for k in range(1, 20) for step in (5, 6, 7, 8))])
#: Items, and terms of them all, that are searched for at once.
ITEMS_AT_ONCE, TERMS_AT_ONCE = 512, 8_192
#: Documents to score exactly (about 20 bytes each) that are sent to the texts; more are joined by a shuffle.
MAX_BROADCAST = 500_000
_NO_ID = 2**63 - 1
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_INDEX = {"width": pa.int32(), "doc_ids": pa.list_(pa.int64()), "n_terms": pa.list_(pa.int64()), "slices": pa.binary(),
          "terms": pa.list_(pa.int64()), "frequencies": pa.list_(pa.int64())}


def split_terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_TERMS).split() if text else []


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _bits(hashes: np.ndarray, levels: np.ndarray | int, width: int) -> Iterator[np.ndarray]:
    """The six signature bits of each term at a level."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(levels, np.uint64)
    for _ in range(2):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        yield from ((mixed >> np.uint64(21 * k)) & np.uint64(width - 1) for k in range(3))


def _blocks(docs: list[tuple]) -> Iterator[pa.RecordBatch]:
    """One block for each signature width among ``docs``: (id, terms, hashes, occurrences)."""
    reached = [np.searchsorted(LEVELS, doc[3], "right") for doc in docs]
    entries = np.array([r.sum() for r in reached])
    widths = np.array([min(2**21, BITS_PER_ENTRY << int(n - 1).bit_length()) for n in entries])
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        hashes, levels = np.concatenate([docs[i][2] for i in own]), np.concatenate([reached[i] for i in own])
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        column = np.repeat(np.arange(len(own)), entries[own])
        slices = np.zeros((width, len(own)), bool)
        for bit in _bits(np.repeat(hashes, levels), level, width):
            slices[bit, column] = True
        terms, frequencies = np.unique(hashes, return_counts=True)
        row = [width, [docs[i][0] for i in own], [docs[i][1] for i in own], np.packbits(slices, axis=1).tobytes(), terms.view(np.int64), frequencies]
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _INDEX.values())], list(_INDEX))


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text), which can be kept as a table and searched any
    number of times. A block has its documents' ids and numbers of terms, the bitmaps, and
    how many of the documents hold each term, which a 64-bit hash stands for. Documents
    without terms are left out."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                counts = Counter(split_terms(text.as_py()))
                if not counts:
                    continue
                occurrences = np.fromiter(counts.values(), np.int64, len(counts))
                held.append((doc_id.as_py(), int(occurrences.sum()), _hashes(counts), occurrences))
                size += len(counts)
                if size >= BLOCK_TERMS or len(held) == BLOCK_DOCUMENTS:
                    yield from _blocks(held)
                    held, size = [], 0
        if held:
            yield from _blocks(held)

    schema = "width int, doc_ids array<bigint>, n_terms array<bigint>, slices binary, terms array<bigint>, frequencies array<bigint>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(index, schema)


def _saturation(occurrences, length):
    """What a term's occurrences count in a document whose relative length is ``length``."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * length)


@dataclass
class Queries:
    """Items with their terms, weighted by rarity, and the size of the corpus."""

    item_ids: list
    terms: list[dict[bytes, int]]
    documents: int
    occurrences: int

    def __post_init__(self):
        self.vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for terms in self.terms for t in terms))}
        # Sums of weights are whole numbers that the type holds exactly.
        exact = np.float32 if max((sum(terms.values()) for terms in self.terms), default=0) < 2**24 else np.float64
        self.weights = np.zeros((len(self.terms), len(self.vocabulary)), exact)
        for item, terms in enumerate(self.terms):
            for term, weight in terms.items():
                self.weights[item, self.vocabulary[term]] = weight

    def length(self, n_terms):
        return 50 + 50 * n_terms * self.documents // self.occurrences

    def score(self, text: bytes | None, items: list[int]) -> list[dict]:
        counts = Counter(split_terms(text))
        length = self.length(counts.total())
        return [{"item": item, "item_id": self.item_ids[item],
                 "score": sum(weight * _saturation(counts[term], length) for term, weight in self.terms[item].items() if term in counts)} for item in items]

    def bounds(self, block: dict) -> np.ndarray:
        """Upper bounds of the scores, a row for each item and a column for each document."""
        hashes, length = _hashes(self.vocabulary), self.length(np.array(block["n_terms"]))
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        total = np.zeros((len(self.terms), len(length)), np.int64)
        held, below, used = np.uint8(255), 0, np.arange(len(hashes))
        for level in range(len(LEVELS)):
            for bit in _bits(hashes[used], level, block["width"]):
                held = slices[bit] & held
            some = held.any(axis=1)
            used, held = used[some], held[some]
            if not len(used):
                break
            most = _saturation(LEVELS[level + 1] - 1, length) if level + 1 < len(LEVELS) else 1_000_000
            present = np.unpackbits(held, axis=1, count=len(length)).astype(self.weights.dtype)
            total += (self.weights[:, used] @ present).astype(np.int64) * (most - below)
            below = most
        return total


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """Of ``rows`` (item, bound, doc_id) the ``k`` best of each item; of equal ones those with the smallest ids."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    return rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < k]


def _queries(items: DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Item ids and their different terms, in portions of bounded size."""
    ids, terms, size = [], [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        own = list(dict.fromkeys(split_terms(text)))
        if not own:
            continue
        if ids and (len(ids) == ITEMS_AT_ONCE or size + len(own) > TERMS_AT_ONCE):
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(item_id)
        terms.append(own)
        size += len(own)
    if ids:
        yield ids, terms


def _candidates(index: DataFrame, queries: Queries, marks: np.ndarray, k: int | None = None) -> DataFrame:
    """``item, bound, doc_id`` of the documents whose bound reaches the item's mark: (bound,
    doc_id) per item, where of equal bounds the smaller id is ahead. With ``k``, only
    the best ones that each task finds."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, found = marks.copy(), np.empty((3, 0), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                bounds, ids = queries.bounds(block), np.array([_NO_ID if i is None else i for i in block["doc_ids"]])
                least, last = marked[:, :1], marked[:, 1:]
                item, column = np.nonzero((bounds > least) | (bounds == least) & (ids <= last) & (bounds > 0))
                found = np.concatenate([found, [item, bounds[item, column], ids[column]]], axis=1)
                if k:
                    found = _best(found, k)
                    full = np.flatnonzero(np.bincount(found[0], minlength=len(marked)) == k)
                    marked[full] = found[1:, np.searchsorted(found[0], full, "right") - 1].T
                else:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["item", "bound", "doc_id"])
                    found = found[:, :0]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["item", "bound", "doc_id"])

    return index.select("width", "doc_ids", "n_terms", "slices").mapInArrow(search, "item bigint, bound bigint, doc_id bigint")


def _scored(docs: DataFrame, queries: Queries, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the candidates of each item, by their exact scores: item, item_id, doc_id, score, rank."""
    wanted = candidates.groupBy(F.col("doc_id").alias("wanted")).agg(F.collect_set("item").alias("items")).checkpoint()
    if fits_broadcast(wanted, MAX_BROADCAST):
        wanted = F.broadcast(wanted)
    kind = pa.list_(pa.struct([("item", pa.int64()), ("item_id", pa.int64()), ("score", pa.int64())]))

    def score(texts: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array([queries.score(text.as_py(), own.as_py()) for text, own in zip(texts, items)], kind)

    scores = F.arrow_udf(score, "array<struct<item:bigint,item_id:bigint,score:bigint>>")(F.col("text").cast("binary"), "items")
    rows = docs.select("doc_id", "text").join(wanted, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("wanted"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (rows.select("doc_id", F.explode(scores).alias("found")).select("found.*", "doc_id").filter("score > 0")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def search(docs: DataFrame, index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` documents with the highest scores above 0
    for each of ``items`` (item_id, text), equal scores by ascending doc_id (null last).

    ``index`` is that of ``docs``. A term's weight grows with its rarity, and what it adds to
    a score levels off with its occurrences, sooner in short documents. Null and empty texts
    match nothing; repeated documents and repeated items each give their rows; empty tables
    give an empty result; other columns are ignored. Ids must be integers."""
    size = index.select(F.size("doc_ids").alias("n"), F.aggregate("n_terms", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("l"))
    size = size.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
    counted = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).select(F.col("t.terms").alias("term"), "t.frequencies")
    results = [docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")]
    for ids, terms in _queries(items) if size[0] else ():
        # At most TERMS_AT_ONCE terms or those of one item.
        asked = list({term for own in terms for term in own})
        hashed = docs.sparkSession.createDataFrame([(t, h) for t, h in zip(asked, _hashes(asked).view(np.int64).tolist())], "name binary, term bigint")
        counts = counted.join(F.broadcast(hashed), "term").groupBy("name").agg(F.sum("frequencies").alias("n"))
        frequency = {bytes(r.name): r.n for r in counts.collect()}
        weigh = lambda term: math.floor(1000 * math.log((2 * size[0] + 2) / (2 * frequency[term] + 1)))
        queries = Queries(ids, [{t: weigh(t) for t in own if t in frequency} for own in terms], *size)
        if not frequency:
            continue
        marks = np.zeros((len(ids), 2), np.int64)
        by_bound = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
        first = _candidates(index, queries, marks, k).withColumn("place", F.row_number().over(by_bound)).filter(F.col("place") <= k)
        for mark in _scored(docs, queries, first, k).filter(F.col("rank") == k).collect():  # one row for each item
            marks[mark["item"]] = mark["score"], _NO_ID if mark["doc_id"] is None else mark["doc_id"]
        results.append(_scored(docs, queries, _candidates(index, queries, marks), k).select("item_id", "rank", "doc_id", "score").checkpoint())
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole
