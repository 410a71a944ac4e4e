"""Line chunks, SimHash groups, repeated word sequences and components against brute force."""

import random
from collections import Counter
from itertools import combinations

import xxhash

from fleetspark.llm import line_dedup, simhash, substring_dedup
from fleetspark.llm.components import connected_components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(300, 300)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == roots({n for link in links for n in link if n != 300}, links[:] and [l for l in links if l != (300, 300)])


def simple_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(corpus):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    prints = {i: simple_fingerprint(t) for i, t in texts.items()}
    expected = roots(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3])
    rows = simhash.find_groups(corpus).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}


def test_long_index_lists_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(2)
    prints = {rng.getrandbits(20) << 30 for _ in range(300)} | {1 << b for b in range(40)}
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    found = simhash.group_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    assert {r.fingerprint: r.root for r in found} == {n: r for n, r in roots(prints, links).items() if any(n in link for link in links)}


def test_one_document_per_group_stays(make_docs, odd_docs):
    docs = make_docs((3, "one two three four"), (2, "ONE two three four"), (9, "something else entirely"), (9, "something else entirely"))
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [2, 9]
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 5]
    assert simhash.find_groups(odd_docs).count() == 9 and simhash.find_groups(odd_docs.limit(0)).count() == 0


def test_repeated_words_equal_brute_force(corpus):
    texts = {r.doc_id: (r.text or "").encode().split() for r in corpus.collect()}
    width = substring_dedup.WINDOW_WORDS
    counts = Counter(tuple(w[i : i + width]) for w in texts.values() for i in range(len(w) - width + 1))
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(corpus).collect()}
    for doc_id, words in texts.items():
        covered = {k for i in range(len(words) - width + 1) if counts[tuple(words[i : i + width])] > 1 for k in range(i, i + width)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_text) == (len(words), len(covered), kept)


def test_shortest_passage_at_every_alignment(make_docs):
    passage = [f"p{i}" for i in range(35)]
    docs = make_docs(*(" ".join([f"d{k}w{i}" for i in range(k)] + passage + [f"e{k}"]) for k in range(0, 42, 5)), " ".join(passage[:34]))
    assert [r.n_removed for r in substring_dedup.remove_repeats(docs).orderBy("doc_id").collect()] == [35] * 9 + [0]


def test_repeats_on_odd_rows(odd_docs):
    rows = substring_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == 9 and all(r.n_removed == 0 for r in rows)
    assert substring_dedup.remove_repeats(odd_docs.limit(0)).count() == 0


def test_shared_passage_of_lines_stays_once(make_docs, odd_docs):
    shared = [f"shared line {i}" for i in range(30)]
    texts = ["\n".join([f"own {d} {i}" for i in range(d + 1)] + shared + [f"end {d}"]) for d in range(4)]
    rows = line_dedup.remove_repeated_chunks(make_docs(*texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[0].n_removed_lines == 0
    for d, row in enumerate(rows[1:], 1):
        left = row.text.split("\n")
        assert row.n_removed_lines >= 20 and len(left) + row.n_removed_lines == len(texts[d].split("\n"))
        assert left[: d + 1] == [f"own {d} {i}" for i in range(d + 1)] and left[-1] == f"end {d}"
    cut = line_dedup.remove_repeated_chunks(odd_docs)
    assert cut.drop("n_removed_lines").exceptAll(odd_docs).count() == 0 and cut.count() == 9
    assert line_dedup.remove_repeated_chunks(odd_docs.limit(0)).count() == 0


def test_a_chunk_repeated_in_one_document_is_cut_there(make_docs):
    block = "\n".join(f"line {i}" for i in range(40))
    row = line_dedup.remove_repeated_chunks(make_docs(block + "\nbetween\n" + block)).first()
    assert row.text.startswith(block + "\nbetween") and row.n_removed_lines >= 30


def test_short_passages_are_found_whole(spark, make_docs):
    passages = {(n, k): [f"passage {n} {k} line {i}" for i in range(n)] for n in range(4, 13) for k in range(12)}
    own = lambda d, i: [f"own line {j} of {d} {i}" for j in range(5)]
    docs = make_docs(*((1000 * d + i, "\n".join([*own(d, i), *lines, *own(-d, i)])) for d in (1, 2) for i, lines in enumerate(passages.values())))
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    found = 0
    for i, lines in enumerate(passages.values()):
        assert rows[1000 + i].n_removed_lines == 0
        left = rows[2000 + i].text.split("\n")
        assert [line for line in left if line.startswith("own")] == own(2, i) + own(-2, i)
        found += len(lines) - (len(left) - 10)
    assert found > 0.95 * sum(map(len, passages.values()))


def test_functions_that_share_brackets_stay_whole(make_docs):
    # Made-up functions that differ in every statement.
    texts = [f"def f{i}() {{\n  if (a{i}) {{\n    b{i}();\n  }}\n}}\n\n  }}\n}}\n);\n}}\nreturn\nend" for i in range(6)]
    assert [r.text for r in line_dedup.remove_repeated_chunks(make_docs(*texts)).orderBy("doc_id").collect()] == texts


def test_equal_lines_and_long_paragraphs(make_docs):
    long = "a long paragraph " * 12
    rows = line_dedup.remove_repeated_chunks(make_docs("\n".join(["yes"] * 40 + ["no"]), f"{long}\n\n{long}x", "a\nb\nc", f"own\n{long}\n \n{long}x\nown", "own\na\nb\nc")).orderBy("doc_id").collect()
    assert [r.n_removed_lines for r in rows[1:]] == [0, 0, 2, 0] and rows[3].text == "own\n \nown"
    assert rows[0].text.startswith("yes\n") and rows[0].text.endswith("\nno")


def test_a_very_long_copied_text(spark, make_docs):
    text = "\n".join(f"line {i}" for i in range(200_000))
    first, second = line_dedup.remove_repeated_chunks(make_docs(text, text + "\nend")).orderBy("doc_id").collect()
    assert first.n_removed_lines == 0 and second.n_removed_lines > 199_000 and second.text.endswith("end")
