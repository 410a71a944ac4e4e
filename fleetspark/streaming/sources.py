"""Streaming reads of catalog tables and where streams keep their state."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fleetspark.sources.catalog import table_path
from fleetspark.sources.storage import ensure_checkpoint_dir, is_file, output_path


def stream_table(spark: SparkSession, data_dir: str, key: str, files_per_batch: int = 1_000) -> DataFrame:
    """The table ``<data_dir>/<key>.parquet`` as a file stream. The path is a
    one-file glob, so a folder of many part files streams the same way."""
    path = table_path(data_dir, key)
    schema = spark.read.parquet(path).schema
    pattern = path[:-1] + "[" + path[-1] + "]" if is_file(spark, path) else path
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def stream_location(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a stream over one input folder;
    rerunning over the same input resumes from the checkpoint."""
    ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return output_path(spark, "streams", name, tag, "data"), output_path(spark, "streams", name, tag, "checkpoint")
