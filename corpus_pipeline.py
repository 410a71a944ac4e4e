"""From raw documents to packed training sequences.

Each stage takes what the previous one kept, as ``(spark, docs, data_dir)``, and
returns a DataFrame; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, line_dedup, packing, quality_rules, simhash
from fleetspark.llm.jobs import default_ranks
from fleetspark.llm.texts import unused_name
from fleetspark.sources.storage import ensure_checkpoint_dir, write_table


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ensure_checkpoint_dir(spark)
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    ensure_checkpoint_dir(spark)
    removed = unused_name(docs, "n_removed_lines")
    cut = line_dedup.remove_repeated_chunks(docs, removed)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    ensure_checkpoint_dir(spark)
    return simhash.keep_one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    ensure_checkpoint_dir(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: each piece of every document with its token ids and its place."""
    ensure_checkpoint_dir(spark)
    return packing.pack(docs, default_ranks(), with_ids=True)


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written as Parquet to
    the output folder and read back by the next."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: write_table(stage[1](spark, docs, sf_dir), spark, "corpus", stage[0]), STAGES, documents)
