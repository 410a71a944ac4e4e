"""Quality rules, classifier, decontamination, licence and secret scans."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, licence_scan, quality_classifier, quality_rules, secret_scan


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


def test_measure_counts_by_hand():
    text = "a b c\nx\na b c\n\nü# d"
    assert quality_rules.measure(text.encode()) == (9, 10, 1, 1, 6, 4)
    assert quality_rules.measure(None) == quality_rules.measure(b" \n") == (0,) * 6


def test_mcd_ignores_a_quarter_of_junk():
    rng = np.random.default_rng(1)
    cells = np.concatenate([rng.normal(5, 1, (300, 4)), rng.normal(30, 1, (60, 4))])
    centre, precision = quality_rules.mcd(cells, np.ones(len(cells), int))
    assert np.abs(centre - 5).max() < 0.5
    off = np.full(4, 30) - centre
    assert off @ precision @ off > quality_rules.MAX_DISTANCE


def test_junk_is_rejected_and_clean_text_kept(spark, make_docs):
    clean = [" ".join(words(120, i)) for i in range(240)]
    junk = [" ".join(w + "###" for w in words(120, 1000 + i)) for i in range(20)]  # made-up junk
    docs = make_docs(*clean, *junk, " ".join(words(49, 7)))
    result = {r.doc_id: r for r in quality_rules.assess(docs).collect()}
    assert all(result[i].kept for i in range(240))
    assert not any(result[i].kept for i in range(240, 261)) and result[260].base_failed
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == list(range(240))


def test_small_sources_are_judged_by_their_language_or_the_corpus(spark):
    # All texts are made up for the test.
    rows = [(i, " ".join(words(120, i)), "en", "web") for i in range(240)] + [(240 + i, " ".join(words(120, 240 + i)), "fr", "web") for i in range(5)]
    junk = lambda i: " ".join(w + "###" for w in words(120, i))
    rows += [(1000 + i, junk(i), "en", "spam") for i in range(60)] + [(2000, junk(2000), "fr", "spam"), (2001, junk(2001), None, None)]
    result = quality_rules.assess(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {r.doc_id for r in result if r.kept} == set(range(245))


def test_each_statistic_rejects_alone(spark, make_docs):
    # All texts are made up for the test.
    lines = lambda w: "\n".join(" ".join(w[i : i + 2]) for i in range(0, len(w), 2))
    clean = [lines(words(120, i)) for i in range(240)]
    base = words(120, 500)
    phrase = base[:3]
    long_words = lines([w * 3 for w in base])
    symbols = lines([w + "#" for w in base])
    repeated_lines = lines(base[:60]) + "".join(f"\nyes\n{w}" for w in base[60:90])
    repeated_words = lines(base[:66] + [w for i in range(18) for w in phrase])
    odd = [long_words, symbols, repeated_lines, repeated_words]
    result = {r.doc_id: r for r in quality_rules.assess(make_docs(*clean, *odd)).collect()}
    assert all(result[i].kept for i in range(240))
    assert [(result[i].base_failed, result[i].kept) for i in range(240, 244)] == [(False, False)] * 4


def test_quality_rules_on_odd_rows(odd_docs):
    rows = quality_rules.assess(odd_docs).collect()
    assert len(rows) == 9 and sum(r.kept for r in rows) == 1
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.assess(odd_docs.limit(0)).count() == quality_rules.keep_good(odd_docs.limit(0)).count() == 0


def test_containment_in_long_documents(spark, make_docs, odd_docs):
    item = words(30, 1)
    changed = item[:15] + ["other"] + item[16:]  # loses 5 of 26 shingles
    broken = [w if i % 6 else "other" for i, w in enumerate(item)]
    long = words(20_000, 2)
    docs = make_docs(" ".join(long + item + long), " ".join(w.upper() + "," for w in long[:50] + changed), " ".join(long + broken), " ".join(item[:20]))
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, " ".join(long[5:40]))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_contained_items(docs, items).collect()}
    assert found == {(0, 7): 1.0, (1, 7): pytest.approx(21 / 26), (0, None): 1.0, (1, None): 1.0, (2, None): 1.0}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [3]
    assert decontamination.drop_contaminated(odd_docs, items).count() == 9
    assert decontamination.find_contained_items(docs, items.limit(0)).count() == 0


def test_item_blocks_give_the_same_result(spark, make_docs, monkeypatch):
    texts = [" ".join(words(30, i)) for i in range(5)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contained_items(make_docs(*texts), items).collect()} == {(i, i) for i in range(5)}


def test_items_of_few_words_are_searched_exactly(spark, make_docs):
    items = spark.createDataFrame([(1, "吾輩は猫である名前はまだ無い。"), (2, "Seventeen marvellous elephants"), (3, "yes")], "item_id bigint, text string")
    docs = make_docs("序。吾輩は猫である名前はまだ無い。終", "yes, seventeen marvellous ELEPHANTS!", "seventeen elephants, yes", "marvellous")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contained_items(docs, items).collect()} == {(0, 1), (1, 2)}


def test_classifier_on_held_out_ratings(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    graded = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality_classifier.train(docs, graded.filter(~held_out))
    assert np.all(np.diff(model.thresholds) >= 0)
    rows = quality_classifier.score(docs, model).join(graded.filter(held_out), "doc_id").groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.grade: r.kept for r in rows}
    assert kept[2] > 0.95 and kept[0] < 0.3 and kept[1] < 0.4
    odd = quality_classifier.score(odd_docs, model).collect()
    assert len(odd) == 9 and not any(r.kept for r in odd if r.doc_id in (1, 2, 3))
    assert quality_classifier.score(odd_docs.limit(0), model).count() == 0


def test_licences_in_any_spelling(spark, make_docs, odd_docs):
    known = licence_scan.known_licences(spark)
    mit = next(r.text for r in known.collect() if r.licence == "MIT" and len(r.text) > 500)
    variant = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Someone").replace('"', "'").replace("LICENSE", "Licence")
    docs = make_docs(variant, mit.replace("free of charge", "for a fee"), "Some words.\n* Released under the MIT licence *\nMore.", "released under the MIT License or not")
    found = {(r.doc_id, r.licence, r.is_whole_document) for r in licence_scan.find_licences(docs, known).collect()}
    assert found == {(0, "MIT", True), (2, "MIT", False)}
    assert licence_scan.find_licences(odd_docs, known).count() == licence_scan.find_licences(docs.limit(0), known).count() == 0


def test_common_licences_are_known(spark, make_docs):
    known = licence_scan.known_licences(spark)
    full = {r.licence: r.text for r in known.collect() if len(r.text) > 1000}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0"]
    docs = make_docs(*(full[name].upper() for name in names), "int a;\n// SPDX-License-Identifier: GPL-2.0-only\nint b;")
    found = {(r.doc_id, r.licence, r.is_whole_document) for r in licence_scan.find_licences(docs, known).collect()}
    assert found == {(i, name, True) for i, name in enumerate(names)} | {(len(names), "GPL-2.0-only", False)}


def wrap_anew(text, width):
    return "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in re.split(r"\n\s*\n", text))


def test_licences_match_however_they_are_wrapped(spark, make_docs):
    known = licence_scan.known_licences(spark)
    full = [(r.licence, r.text) for r in known.collect() if len(r.text) > 500]
    widths = [*range(60, 101), 10**6]
    docs = make_docs(*((i * 1000 + w % 999, wrap_anew(text, w)) for i, (_, text) in enumerate(full) for w in widths))
    found = {(r.doc_id, r.licence) for r in licence_scan.find_licences(docs, known).filter("is_whole_document").collect()}
    assert {(i * 1000 + w % 999, licence) for i, (licence, _) in enumerate(full) for w in widths} <= found


def test_licence_without_a_clause_or_blank_lines(spark, make_docs):
    known = licence_scan.known_licences(spark)
    full = {r.licence: r.text for r in known.collect() if len(r.text) > 500}
    apache, mit = full["Apache-2.0"], full["MIT"].replace("<year> <copyright holders>", "2001, 2004 Some One\nCopyright 2009 Another")
    start, end = apache.index("(c) You must retain"), apache.index("(d) If the Work")
    header = "// Copyright (c) 2020 Some One\n// A module.\n// SPDX-License-Identifier: MIT\nint a;"
    docs = make_docs(apache, apache[:start] + apache[end:], re.sub(r"\n+", "\n", mit), header)
    found = {(r.doc_id, r.licence, r.is_whole_document) for r in licence_scan.find_licences(docs, known).collect()}
    assert found == {(0, "Apache-2.0", True), (2, "MIT", True), (3, "MIT", False)}


def test_short_credentials_are_candidates(make_docs):
    # All credentials here are made up for the test.
    docs = make_docs('set password = "Tr0ub4dor&3" now', "my pwd:x9!k,", "see postgres://user:s3cret@host/db for it", "my token='abcdefghij-klmnopqrst.1'", "a time: noon, a = b")
    found = {(r.doc_id, r.found, r.before) for r in secret_scan.candidates(docs).collect()}
    assert found == {(0, "Tr0ub4dor&3", 'password = "'), (1, "x9!k", "my pwd:"), (2, "s3cret", "see postgres://user:"), (3, "abcdefghij-klmnopqrst.1", "my token='")}


def test_forest_tells_secrets_from_harmless_strings(spark, make_docs, odd_docs):
    # All strings here are made up for the test.
    rng = random.Random(3)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [("web", lead, code(), "", lead == 'token = "') for lead in ('token = "', "commit ", "sha1: ") for _ in range(60)]
    rows += [("web", "of", "".join(words(4, i)), "", False) for i in range(60)]
    model = secret_scan.train(spark.createDataFrame(rows, "path string, before string, found string, after string, is_secret boolean"), trees=10)
    secret = code()
    docs = make_docs(f'so the token = "{secret}" is', f"see commit {code()} for", "averyveryverylongword of letters")
    assert [(r.doc_id, r.found) for r in secret_scan.scan(docs, model).collect()] == [(0, secret)]
    assert secret_scan.scan(odd_docs, model).count() == secret_scan.scan(docs.limit(0), model).count() == 0
