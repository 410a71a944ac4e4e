"""Jobs over the text tables ``documents``, ``benchmark`` and ``labels`` of a folder:
each applies one operator of this subpackage to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, lexical_search, licence_scan, line_dedup, packing, phrases, quality_classifier, quality_rules, sharding, simhash, substring_dedup, warc
from fleetspark.sources.storage import ensure_checkpoint_dir, new_run_id, output_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and position of every document, in eight shards of nearly equal bytes.
    ``grown_shard`` is for laws by which more shards leave rows in place; here null."""
    shards = sharding.shard_by_bytes(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, by a model of the rated ones: toxic texts are
    grade 0, other poor ones 1, good ones 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    docs = _table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, _table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")))
    return quality_classifier.score(docs, model)


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents are or state."""
    return licence_scan.find_licences(_table(spark, data_dir, "documents"), licence_scan.known_licences(spark))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once word sequences found elsewhere are removed."""
    return substring_dedup.remove_repeats_digest(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its near-duplicate group."""
    return simhash.find_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"), default_ranks())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.assess(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of whole lines that an earlier one has."""
    docs = line_dedup.remove_repeated_chunks(_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_removed_lines")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by the rarity of shared terms."""
    docs = _table(spark, data_dir, "documents")
    return lexical_search.search(docs, lexical_search.build_index(docs).checkpoint(), _table(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most remarkable phrases of each language."""
    return phrases.mine(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the pages to WARC archives and lists the records that are read back."""
    pages = _table(spark, data_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages, output_path(spark, "archives", new_run_id())))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
