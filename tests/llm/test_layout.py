"""Sharding and packing, and the tokeniser's ids."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from fleetspark.llm import packing, sharding


def test_shards_are_even_and_slots_gapless(corpus, odd_docs):
    rows = sharding.shard_by_bytes(corpus).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in corpus.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots, sizes = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(map(len, texts.values()))
    assert sharding.shard_by_bytes(odd_docs).count() == 9 and sharding.shard_by_bytes(odd_docs.limit(0)).count() == 0


def test_a_text_that_fills_a_range_is_subdivided(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "copy " * 20).otherwise(F.repeat(F.col("id").cast("string"), 25)).alias("text"))
    sizes = [r.total for r in sharding.shard_by_bytes(docs).groupBy("shard").agg(F.sum("size").alias("total")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_pieces_rebuild_every_document(corpus, make_docs, ranks_path):
    from tokenizers import Tokenizer

    # Texts with a literal end-of-text mark, made up for the test.
    marked = make_docs((-1, "One text.<|endoftext|>Another  <|endoftext|> text."), (-2, "<|endoftext|>"), (-3, "<|endoftext| >"))
    corpus = corpus.select("doc_id", "text").union(marked.select("doc_id", "text"))

    other = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    ids = {i: b"" for i in texts}
    for piece in packing.cut_documents(corpus, ranks_path).orderBy("doc_id", "start").collect():
        assert piece.start == len(ids[piece.doc_id]) // 4 and piece.length == len(piece.ids) // 4
        ids[piece.doc_id] += piece.ids
    for doc_id, text in texts.items():
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == other.encode(text, add_special_tokens=False).ids + [1]


def test_sequences_are_gapless_and_nearly_full(corpus, odd_docs, ranks_path):
    sequences = {}
    for r in packing.pack(corpus, ranks_path).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    used = sum(length for pieces in sequences.values() for _, length in pieces)
    assert sorted(sequences) == list(range(len(sequences))) and used > 0.98 * packing.CAPACITY * len(sequences)
    odd = packing.pack(odd_docs, ranks_path)
    assert odd.filter("doc_tokens = 1").count() == 3 and odd.filter("start = 0").count() == 9
    assert packing.pack(odd_docs.limit(0), ranks_path).count() == 0


def test_ids_join_their_pieces_and_are_not_sorted(odd_docs, ranks_path, monkeypatch):
    assign, sorted_columns = packing.assign_sequences, []
    monkeypatch.setattr(packing, "assign_sequences", lambda pieces, capacity: sorted_columns.extend(pieces.columns) or assign(pieces, capacity))
    numbers, with_ids = packing.pack(odd_docs, ranks_path), packing.pack(odd_docs, ranks_path, with_ids=True)
    assert sorted_columns and "ids" not in sorted_columns and with_ids.columns == [*numbers.columns, "ids"]
    rows = with_ids.collect()
    assert len(rows) == numbers.count() and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_cuts_waste_little():
    for length in range(1, 5000, 7):
        pieces = list(packing.piece_lengths(length))
        assert sum(pieces) == length and len(pieces) <= length // packing.CAPACITY + 4


def test_a_very_long_run_of_spaces_is_packed(make_docs, ranks_path):
    packed = packing.pack(make_docs("a" + " " * 1_000_000 + "b"), ranks_path).collect()
    assert sum(r.length for r in packed) == packed[0].doc_tokens > 3
