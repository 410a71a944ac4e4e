"""Phrase mining, compared with counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetspark.llm import phrases


def scan(rows, top, min_count):
    """Counts and scores all phrases in plain Python."""
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c <= "z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(zip(*(words[i:] for i in range(k))))
    result = []
    for lang, f in found.items():
        phrases_ = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in phrases_.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in phrases_.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_partition_brings_equal_keys_together():
    rng = np.random.default_rng(2)
    keys, groups = rng.integers(0, 50, 3000).astype(np.int32), rng.integers(0, 7, 3000).astype(np.int32)
    result = phrases.three_way_partition(keys, np.unique(groups, return_inverse=True)[1])
    pairs = {}
    assert all(pairs.setdefault(r, (k, g)) == (k, g) for r, k, g in zip(result.tolist(), keys.tolist(), groups.tolist()))
    assert len(pairs) == len(set(zip(keys.tolist(), groups.tolist()))) == result.max() + 1


def test_equals_counting_every_phrase(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdéZ-'", k=rng.randint(1, 3))) for _ in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    text = lambda n: "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for w in rng.choices(vocabulary, weights, k=n))
    rows = [(rng.choice(["en", "en", "fr", None]), text(rng.randint(0, 200))) for _ in range(300)]
    rows += [("en", "New York City hall")] * 40 + [("en", None), (None, ""), ("de", " .. \t"), ("de", "once only"), ("und", "New York" * 5), ("l\n x", "a b " * 20)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = scan(rows, 50, 10)
    assert {r[0] for r in want} == {"en", "fr", "und", "l\n x"}
    ranked = lambda: sorted(tuple(r) for r in phrases.mine(docs, top=50).collect())
    assert ranked() == want
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 2_000)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 20_000)
    assert ranked() == want


def test_odd_rows_and_empty_tables(spark, odd_docs):
    assert phrases.mine(odd_docs, min_count=3).select("phrase", "a").collect() == [("same text here", 3)]
    assert phrases.mine(odd_docs.limit(0)).count() == 0
