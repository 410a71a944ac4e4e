"""Where jobs write their tables, and how.

Outputs go under one root folder that the cluster shares: the session setting
``fleetspark.output.dir`` if set, else a ``fleetspark`` folder inside the
folder named by ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.

Tables are versioned: each write goes to a new ``run=<id>`` folder under the
table's folder and readers take the latest committed run. A rerun therefore
never deletes or overwrites earlier output, a failed write leaves the last
good version readable, and an upsert reads one version while writing the next.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "fleetspark.output.dir"
RUN_PREFIX = "run="


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_SETTING} or spark.checkpoint.dir to a folder the cluster shares"
        )
    if checkpoint.rstrip("/").split("/")[-1].count("-") == 4:
        # getCheckpointDir() adds a per-application folder; keep outputs stable across runs.
        checkpoint = checkpoint.rstrip("/").rsplit("/", 1)[0]
    return os.path.join(checkpoint, "fleetspark")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def new_run_id() -> str:
    """Sortable and unique: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, *parts: str) -> str | None:
    """Path of the newest committed run of a table, or None."""
    fs, hpath, jvm = _fs(spark, output_path(spark, *parts))
    if not fs.exists(hpath):
        return None
    runs = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath)
         if st.isDirectory() and st.getPath().getName().startswith(RUN_PREFIX)
         and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))),
        reverse=True)
    return os.path.join(output_path(spark, *parts), runs[0]) if runs else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path (local or on a cluster file system) is a single file."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def output_exists(spark: SparkSession, *parts: str) -> bool:
    return latest_version(spark, *parts) is not None


def write_table(df: DataFrame, spark: SparkSession, *parts: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a new Parquet version of the table and return that
    version read back, which also cuts the lineage of what follows."""
    path = output_path(spark, *parts, RUN_PREFIX + new_run_id())
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_output(spark: SparkSession, *parts: str) -> DataFrame:
    path = latest_version(spark, *parts)
    if path is None:
        raise FileNotFoundError(output_path(spark, *parts))
    return spark.read.parquet(path)


def upsert_table(df: DataFrame, spark: SparkSession, key: str, *parts: str) -> DataFrame:
    """New version = rows of the latest version whose ``key`` is not in
    ``df``, plus ``df``: a rerun replaces, never duplicates, a key's row."""
    if output_exists(spark, *parts):
        current = read_output(spark, *parts)
        kept = current.join(df.select(key), on=key, how="left_anti")
        df = kept.unionByName(df, allowMissingColumns=True)
    return write_table(df, spark, *parts)


def files_id(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """Names the present files under ``paths``, and the settings they are used with:
    another id follows when a file is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file")))
    total = files.agg(F.count(F.lit(1)).alias("n"), F.sum("file").alias("sum")).first()
    return hashlib.sha256(f"{total['n']} {total['sum']} {settings}".encode()).hexdigest()[:16]


def resumable_run(spark: SparkSession, *parts: str) -> tuple[str, ...]:
    """Where a long job keeps its finished steps: the folder of the newest run under
    ``parts`` if that run was stopped, else one for a new run. A run ends with
    :func:`finish_run`."""
    fs, hpath, _ = _fs(spark, output_path(spark, *parts))
    runs = sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []
    if runs and not output_exists(spark, *parts, runs[-1], "finished"):
        return (*parts, runs[-1])
    return (*parts, new_run_id())


def finish_run(spark: SparkSession, run: tuple[str, ...]) -> None:
    write_table(spark.range(1), spark, *run, "finished")


def append_path(spark: SparkSession, *parts: str) -> str:
    """Folder of an append-only table (runs, health log): rows are only added."""
    return output_path(spark, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Jobs checkpoint into ``spark.checkpoint.dir``. When the session has
    none: a local session gets a fresh scratch folder (there is only one
    machine); a cluster session is an error, since a machine-local folder
    would not be shared by the executors."""
    sc = spark.sparkContext
    if spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-checkpoints-"))
