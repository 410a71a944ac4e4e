"""Line deduplication by content-defined chunks of lines.

A passage copied into another text has other lines around it there, so where a chunk begins
and ends must follow from the lines within it. Rolling hashes over the hashes of
neighbouring lines decide this: a chunk begins with a pair of lines whose hash has one
mark, and ends with the next pair that has another. Several independent sets of marks are
used side by side, so that a passage of a few lines too holds chunks that cover it.

Chunks that a digest finds in an earlier document as well are lined up with it. Where two
documents share enough, the lines are compared byte by byte with those of the earlier one
and removed if equal. Lines without a letter or digit, such as closing brackets, don't
count, and short passages stay: programs share those without being copies.

Everything is DataFrame expressions. Chunk digests are counted with partial sums, so
a passage that a third of all documents share is one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.texts import join_grouped, row_key, unused_name
from fleetspark.operators.joins import fits_broadcast

#: A shared passage counts from this many lines, or from so many characters in one chunk.
MIN_LINES, MIN_CHARACTERS = 4, 300
#: Independent sets of marks. Each marks half of all pairs as beginnings and half as ends.
STREAMS = 6
#: Pairs of lines within which a chunk must end.
MAX_PAIRS = 8
#: Documents that others repeat (about 100 bytes each) that are sent to the texts; more are joined by a shuffle.
MAX_BROADCAST = 200_000
_FACTOR = 1_000_000_007
_SYMBOLS = " \t\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _given(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, not again for every element of a lambda in it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _chunks(text: Column) -> Column:
    """Array of (digest, first, lines, characters): the number of the first line among those
    that count, the numbers of all its lines in the text, and its length."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("hash"), F.length(line).alias("size"),
                                                                        (F.translate(line, _SYMBOLS, "") != "").alias("counts")))
    counted = F.filter(numbered, lambda line: line["counts"])
    # Each line with those after it. Cutting them out of a long text one by one would copy the text every time.
    near = lambda lines: F.transform(F.arrays_zip(*(F.slice(lines, k + 1, F.size(lines)).alias(f"line{k}") for k in range(MAX_PAIRS + 1))),
                                     lambda row: F.array_compact(F.array(*(row[f"line{k}"] for k in range(MAX_PAIRS + 1)))))
    pairs = lambda lines: F.zip_with(F.slice(lines, 1, F.size(lines) - 1), F.slice(lines, 2, F.size(lines)), lambda a, b: F.xxhash64(a["hash"], b["hash"]))

    def from_line(lines: Column, ahead: Column, i: Column) -> Column:
        """The chunks that begin with the first of ``lines``, whose pairs have the hashes ``ahead``."""
        def chunk(stream: int) -> Column:
            begins = F.shiftright(F.get(ahead, F.lit(0)), 2 * stream).bitwiseAND(1) == 0
            end = F.array_position(F.transform(ahead, lambda pair: F.shiftright(pair, 2 * stream + 1).bitwiseAND(1)), F.lit(0).cast("bigint"))
            return F.when(begins & (end > 0), end.cast("int"))
        ends = F.array_distinct(F.array_compact(F.array(*map(chunk, range(STREAMS)))))
        return F.transform(ends, lambda end: _given(F.slice(lines, 1, end + 1), lambda part: F.struct(
            F.xxhash64(F.transform(part, lambda line: line["hash"])).alias("digest"), i.alias("first"), F.transform(part, lambda line: line["at"]).alias("lines"),
            F.aggregate(part, F.lit(0), lambda total, line: total + line["size"]).alias("characters"))))

    return F.flatten(F.transform(_given(counted, near), lambda lines, i: _given(pairs(lines), lambda ahead: from_line(lines, ahead, i))))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``key, line, source, source_line``: lines that an earlier document, or an earlier place, has too."""
    found = (docs.filter("text is not null").select(row_key().alias("key"), "doc_id", _chunks(F.col("text")).alias("chunks"))
             .select("key", "doc_id", F.explode("chunks").alias("chunk")).select("key", "doc_id", "chunk.*").checkpoint())
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "first", "lines")
    earliest = found.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("source")).filter("n > 1").drop("n")
    # In a run of equal lines a chunk overlaps its own copy, which then stays too.
    is_other = (F.col("key") != F.col("source.key")) | (F.col("first") >= F.col("source.first") + F.size("lines"))
    # Both line numbers in one, as Spark compares plain values much faster than structs. The factor is
    # no power of two: equal numbers would then all have one hash.
    pairs = F.transform(F.arrays_zip("lines", F.col("source.lines").alias("of")), lambda pair: pair["lines"].cast("bigint") * _FACTOR + pair["of"])
    shared = (join_grouped(found.drop("doc_id"), earliest, ["digest"]).filter(is_other)
              .groupBy("key", F.col("source.key").alias("source"), (F.col("first") - F.col("source.first")).alias("shift"))
              .agg(F.array_distinct(F.flatten(F.collect_list(pairs))).alias("pairs"), F.max("characters").alias("characters")))
    copies = shared.filter((F.size("pairs") >= MIN_LINES) | (F.col("characters") >= MIN_CHARACTERS)).select("key", "source", F.explode("pairs").alias("pair"))
    copies = copies.select("key", "source", F.expr(f"pair div {_FACTOR}").cast("int").alias("line"), (F.col("pair") % _FACTOR).cast("int").alias("source_line"))
    return copies.groupBy("key", "line").agg(F.min(F.struct("source", "source_line")).alias("of")).select("key", "line", "of.*").checkpoint()


def remove_repeated_chunks(docs: DataFrame, removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of lines cut.

    The first copy stays: the one in the document with the smallest doc_id (null ids
    last), and there the earliest. Texts without repeated passages, null and empty
    texts come back unchanged with 0. Rows that repeat id
    and text lose the same lines. Other columns are carried along; an existing column
    ``removed`` is replaced."""
    docs = docs.drop(removed)
    key, equals = unused_name(docs, "row_key"), unused_name(docs, "equal_lines")
    copies = _repeated_lines(docs)

    sources = copies.groupBy("source").agg(F.collect_set("source_line").alias("wanted")).checkpoint()
    if fits_broadcast(sources, MAX_BROADCAST):
        sources = F.broadcast(sources)
    texts = docs.select(row_key().alias("source"), "text").join(sources, "source")
    picked = _given(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda i: F.struct(i.alias("source_line"), F.get(lines, i).alias("source_text"))))
    # Rows that repeat id and text have the same lines: one of them will do.
    originals = texts.select("source", F.explode(picked).alias("own")).select("source", "own.*").groupBy("source", "source_line").agg(F.min("source_text").alias("source_text"))
    compared = (join_grouped(copies, originals, ["source", "source_line"]).groupBy(F.col("key").alias(key))
                .agg(F.collect_list(F.struct("line", "source_text")).alias(equals)))

    cuts = lambda lines: F.transform(F.filter(equals, lambda other: F.get(lines, other["line"]) == other["source_text"]), lambda other: other["line"])
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cuts(lines)), lambda i: F.get(lines, i))
    cut = F.when(F.col(equals).isNotNull(), _given(F.split("text", "\n"), lambda lines: _given(kept(lines), lambda left: F.struct(
        F.array_join(left, "\n").alias("text"), (F.size(lines) - F.size(left)).cast("bigint").alias("n")))))
    return (docs.withColumn(key, row_key()).join(compared, key, "left").withColumn(equals, cut)
            .withColumns({"text": F.coalesce(F.col(equals)["text"], "text"), removed: F.coalesce(F.col(equals)["n"], F.lit(0).cast("bigint"))})
            .select(*docs.columns, removed))
