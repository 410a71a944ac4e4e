"""Harmonic packing of tokenised documents into sequences of fixed capacity.

Lengths fall into reciprocal classes: a piece of class k is at most 1/k of a sequence
long, and k such pieces fill a sequence. Which sequence a piece goes to follows from
its position in its class alone, so classes, and parts of a class, are filled
independently on all workers.

Documents are cut so that little is padded. Whole sequences come off first. A rest
that would leave its share of a sequence partly empty gives up a piece of exactly the
next smaller share, and so on; as the remainder shrinks quadratically, two or three
cuts do. What is left over when the last sequence of each class isn't full is a number
of pieces bounded by the capacity; those are packed together, largest first.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetspark.llm.texts import unused_name
from fleetspark.operators.ranking import dense_step

CAPACITY = 2048
END_OF_TEXT = 1
#: Characters of the longest text that is encoded by ranks.
MAX_RANKED = 300_000
#: Share of its place in a sequence that a piece may leave empty without being cut.
SLACK = 1 / 64


def piece_lengths(length: int, capacity: int = CAPACITY) -> Iterator[int]:
    """Cuts a document of ``length`` tokens."""
    yield from [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        places = capacity // rest
        cut = rest if places * rest >= (1 - SLACK) * capacity or rest <= SLACK * capacity else capacity // (places + 1)
        yield cut
        rest -= cut


#: How the byte-level vocabularies split texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _tokenizer(ranks_path: str) -> tuple[Tokenizer, list[str]]:
    """The whole tokenizer, and its added tokens, which the ranks lack."""
    tokenizer = Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
    return tokenizer, [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def token_ids(text: str, ranks_path: str) -> list[int]:
    """The ids that the tokenizer gives. Ranks give the same ones several times as fast for
    texts without added tokens, such as a literal end-of-text mark, but fail where a very
    long text is nearly all white space."""
    tokenizer, added = _tokenizer(ranks_path)
    if len(text) > MAX_RANKED or any(token in text for token in added):
        return tokenizer.encode(text, add_special_tokens=False).ids
    return _encoding(ranks_path).encode_ordinary(text)


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start (the document's tokens before it), length,
    ids (binary, little-endian unsigned 32-bit), doc_tokens. Every document ends with
    the id ``END_OF_TEXT``, which is all that a null or empty text has.

    ``ranks_path`` is a byte-level vocabulary as ranks (a .tiktoken file) that every
    worker can read, with the tokenizer (a .json file of the same name) beside it."""

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = np.array([*token_ids(text.as_py() or "", ranks_path), END_OF_TEXT], "<u4").tobytes()
            pieces, start = [], 0
            for length in piece_lengths(len(ids) // 4, capacity):
                pieces.append({"start": start, "length": length, "ids": ids[4 * start : 4 * (start + length)]})
                start += length
            rows.append({"doc_tokens": start, "pieces": pieces})
        piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        return pa.array(rows, pa.struct([("doc_tokens", pa.int64()), ("pieces", pa.list_(piece))]))

    kind = "struct<doc_tokens:bigint,pieces:array<struct<start:bigint,length:bigint,ids:binary>>>"
    return (docs.select("doc_id", F.arrow_udf(cut, kind)("text").alias("cut"))
            .select("doc_id", "cut.doc_tokens", F.explode("cut.pieces").alias("piece"))
            .select("doc_id", "piece.*", "doc_tokens"))


def _pack_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First fit, largest first."""
    room, bins, offsets = [], [], []
    pieces = pieces.sort_values("length", ascending=False, kind="stable")
    for length in pieces["length"]:
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(capacity)
        bins.append(at)
        offsets.append(capacity - room[at])
        room[at] -= length
    return pieces.assign(bin=bins, offset=offsets)


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` (of the piece in its
    sequence) to ``pieces``, whose ``length`` is 1 to ``capacity``. Existing columns
    of these names are replaced, others carried along."""
    pieces = pieces.drop("sequence_id", "offset")
    places, step, bin_ = (unused_name(pieces, name) for name in ("places", "step", "bin"))
    ranked = dense_step(pieces.withColumn(places, F.floor(capacity / F.col("length"))), places,
                        [F.col(c) for c in ("doc_id", "start") if c in pieces.columns], step)
    # One row per class, of which there are fewer than the capacity.
    classes = ranked.groupBy(places).agg(F.floor(F.count(F.lit(1)) / F.col(places)).alias("full"))
    classes = classes.withColumn("base", F.coalesce(F.sum("full").over(Window.orderBy(places).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).checkpoint()
    full_sequences = classes.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0]
    placed = ranked.join(F.broadcast(classes), places).withColumn(bin_, F.floor((F.col(step) - 1) / F.col(places)))

    before = Window.partitionBy("sequence_id").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    full = (placed.filter(F.col(bin_) < F.col("full")).withColumn("sequence_id", (F.col("base") + F.col(bin_)).cast("bigint"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint")))
    # Fewer than k pieces for each class k: a table bounded by the capacity.
    rest = placed.filter(F.col(bin_) >= F.col("full")).select(*pieces.columns)
    schema = rest.withColumns({"bin": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    rest = rest.groupBy(F.lit("rest")).applyInPandas(lambda rows: _pack_rest(rows, capacity), schema)
    rest = rest.withColumn("sequence_id", F.col("bin") + full_sequences)
    columns = [*pieces.columns, "sequence_id", "offset"]
    return full.select(*columns).union(rest.select(*columns))


def pack(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: doc_id, start, length, ids_crc32 (of
    the piece's ids, to check what is later read), doc_tokens, sequence_id, offset.

    Repeated rows are packed once each; an empty table gives none; other columns are
    ignored. Only these few numbers are sorted. ``with_ids`` then joins the ids themselves
    to them: a last column ``ids`` (binary, little-endian unsigned 32-bit), which in order
    of ``offset`` are the sequence."""
    pieces = cut_documents(docs, ranks_path, capacity).withColumn("ids_crc32", F.crc32("ids"))
    numbers = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    if not with_ids:
        return assign_sequences(pieces.select(*numbers).checkpoint(), capacity)
    # Stored with the piece, as a document's id may be null or repeat.
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    packed = assign_sequences(pieces.select(*numbers, "piece"), capacity)
    return packed.join(pieces.select("piece", "ids"), "piece").drop("piece")
