"""All corpus stages over a small folder of made-up documents."""

import random

import numpy as np

import corpus_pipeline
from fleetspark.llm import packing
from fleetspark.llm.jobs import default_ranks


def test_stages_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n))
    item, passage = " ".join(rng.choices(vocabulary, k=25)), prose(6)
    texts = {i: prose(10) for i in range(240)}
    texts |= {300: texts[0] + "x", 301: prose(5) + f"\n{item}\n" + prose(5), 302: "too short", 303: None, 304: " ".join(w + "###" for w in prose(10).split())}
    texts |= {310: prose(8) + "\n" + passage, 311: passage + "\n" + prose(8)}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = {r.doc_id: r for r in kept.collect()}, stage(spark, kept, str(tmp_path)).checkpoint()
        after = {r.doc_id: r for r in kept.collect()}
        assert kept.columns == docs.columns and len(after) <= len(before)
        if name == "quality_rules":
            assert set(before) - set(after) == {302, 303, 304}
        if name == "line_dedup":
            assert after[310].text == texts[310] and after[311].n_chars == len(after[311].text) < len(texts[311]) - 200
            assert all(after[i].text == texts[i] for i in range(240))
        if name == "decontamination":
            assert set(before) - set(after) == {301}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    sequences, documents = {}, {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + r.ids
        assert len(sequences[r.sequence_id]) == 4 * (r.offset + r.length) <= 4 * packing.CAPACITY
        documents.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
    for r in kept.collect():
        ids = np.frombuffer(b"".join(part for _, part in sorted(documents[r.doc_id].items())), "<u4")
        assert ids.tolist() == [*packing.token_ids(r.text, default_ranks()), packing.END_OF_TEXT]
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
