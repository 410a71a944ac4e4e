"""Lexical search, compared with scoring every text."""

import math
import random
import re
from collections import Counter

from fleetspark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def scan(docs, items, k):
    """Scores every document for every item, in plain Python."""
    lower = lambda text: "".join(c.lower() if c <= "z" else c for c in text or "")
    counts = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def table(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")


def ranked(docs, items, k):
    index = lexical_search.build_index(docs).checkpoint()
    return [tuple(r) for r in lexical_search.search(docs, index, items, k).collect()]


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_equals_scoring_every_text(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé0", k=rng.randint(1, 4))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n)).capitalize() + ".\n"
    docs = [(i, text(rng.choice([3, 30, 300]))) for i in range(500)]
    docs += [(i, docs[7][1]) for i in range(500, 700)]  # copies tie
    docs += [(None, docs[3][1]), (700, None), (701, ""), (702, "?! "), (3, docs[3][1]), (703, text(30_000))]
    items = [(1, text(20)), (2, docs[7][1]), (3, None), (4, "never-seen-term zzzzzzz"), (None, text(3)), (1, text(5)), (5, "e")]
    want = order(scan(docs, items[:5] + items[6:], 10))
    frames = table(spark, docs, items[:5] + items[6:])
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 60)
    assert order(ranked(*frames, 10)) == want
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 10)
    assert order(ranked(*frames, 10)) == want


def test_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "same TEXT"), (2, None)], "item_id bigint, text string")
    found = ranked(odd_docs, items, 50)
    assert [(r[0], r[2]) for r in found] == [(1, 5), (1, 5), (1, None), (1, 5)]
    assert ranked(odd_docs.limit(0), items, 50) == ranked(odd_docs, items.limit(0), 50) == []
