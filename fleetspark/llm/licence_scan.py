"""Licence scan by canonical digests.

Two copies of a licence differ in case, punctuation, spelling variants, line breaks and
the copyright notice. Texts are brought into a canonical form without these, and the digest
of a whole text is looked up among the digests of known licences with a hash join: no
pattern matching, and a near miss is no match.

A whole text is a document, or one line of it, since licence statements in running
text stand on lines of their own.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.joins import fits_broadcast

#: Variant and canonical spelling, after lower-casing.
SPELLINGS = {"licenc": "licens", "merchantib": "merchantab", "&": "and"}
#: Words that the text after a copyright notice begins with, if no blank line ends the notice.
OPENINGS = ("permission", "redistribution", "everyone", "this", "licensed", "released", "distributed", r"use\s+of", "spdx")
#: "Copyright" with a mark, a year or a placeholder for one, or a mark with a year, up to the end of
#: its paragraph or an opening word: the same words however the lines are wrapped.
NOTICE = (r"(?s)(?:copyright\s*(?:\(c\)|©|[<\[{]?(?:\d{4}|yyyy|year))|(?:\(c\)|©)\s*\d{4})"
          r".*?(?=\n[^\p{L}\p{N}\n]*\n|\b(?:" + "|".join(OPENINGS) + r")\b|\z)")
#: Characters that don't count, white space within lines included.
IGNORED = " \t\r\f\v\u00a0.,;:!?\"'`()[]{}<>*#/\\|_=-–—‘’“”"

#: Ends the terms of some licences; instructions for use follow.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Known digests (about 60 bytes each) that are sent to the documents; more are joined by a shuffle.
MAX_BROADCAST = 100_000


def canonical(text: Column) -> Column:
    """A lower-cased text in canonical form; line breaks stay."""
    for variant, spelling in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return F.translate(text, IGNORED, "")


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without blank ones."""
    return F.filter(F.split(canonical(F.lower(text)), "\n"), lambda line: line != "")


def canonical_whole(text: Column, lines: Column) -> Column:
    """A whole text in canonical form, without line breaks, copyright notices and reserved rights."""
    plain = F.lower(text)
    noted = plain.contains("copyright") | plain.contains("(c)") | plain.contains("©") | plain.contains("reserved")
    bare = F.regexp_replace(F.regexp_replace(plain, NOTICE, " "), r"all\s+rights\s+reserved", " ")
    return F.when(noted, F.replace(canonical(bare), F.lit("\n"), F.lit(""))).otherwise(F.array_join(lines, ""))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licence texts and notices that come with the library,
    and of the SPDX line of every identifier. Texts with instructions after their terms
    are listed without these too. A file name is the licence, and after a space its variant."""
    folder = files("fleetspark.llm") / "licences"
    texts = [(f.name.removesuffix(".txt").split(" ")[0], f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    terms = [(licence, text[: text.index(END_OF_TERMS)] + END_OF_TERMS) for licence, text in texts if END_OF_TERMS in text]
    notices = [tuple(line.split("\t")) for line in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in (folder / "spdx_identifiers.list").read_text("utf-8").split()]
    return spark.createDataFrame(sorted(texts + terms + notices + tags), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licence, is_whole_document, matches`` for each known licence that a
    document is, or has on its lines.

    Null and blank texts match nothing, nor do known texts that are blank in canonical
    form. Repeated rows each count towards the matches of their id. An empty table
    gives an empty result; other columns are ignored."""
    whole = canonical_whole(F.col("text"), canonical_lines(F.col("text")))
    digests = known.select("licence", whole.alias("whole")).filter("whole != ''").select("licence", F.md5("whole").alias("digest")).distinct()
    digests = digests.checkpoint()
    if fits_broadcast(digests, MAX_BROADCAST):
        digests = F.broadcast(digests)
    lines = docs.select("doc_id", "text", canonical_lines(F.col("text")).alias("lines"))
    units = F.concat(F.array(F.struct(F.md5(canonical_whole(F.col("text"), F.col("lines"))).alias("digest"), F.lit(True).alias("is_whole_document"))),
                     F.when(F.size("lines") > 1, F.transform("lines", lambda line: F.struct(F.md5(line).alias("digest"), F.lit(False).alias("is_whole_document"))))
                     .otherwise(F.array()))
    found = lines.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*").join(digests, "digest")
    return found.groupBy("doc_id", "licence", "is_whole_document").agg(F.count(F.lit(1)).alias("matches"))
