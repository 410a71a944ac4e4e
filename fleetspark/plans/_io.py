"""Reading inputs for the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators.cleaning import RECIPES, clean_materialized
from fleetspark.sources.catalog import load_dataset
from fleetspark.sources.storage import ensure_checkpoint_dir

log = logging.getLogger("fleetspark.jobs")


def raw(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return load_dataset(spark, data_dir, key)


def cleaned(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """The table after its cleaning recipe, checkpointed to the shared
    checkpoint folder: later whole-table statistics then scan the cleaned
    rows instead of re-running deduplication and the cleaning statistics."""
    with clean_materialized(raw(spark, data_dir, key), RECIPES[key]) as out:
        return out.checkpoint(eager=True)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from several driver threads so that
    small per-table jobs share the cluster instead of queueing one after the
    other. ``tasks`` maps a key to a no-argument callable; returns the
    results by key (an exception is returned in place of its result)."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        out = {}
        for k, fut in futures.items():
            try:
                out[k] = fut.result()
            except Exception as exc:  # reported by the caller per key
                out[k] = exc
    return out


def materialized_union(frames: dict) -> DataFrame:
    """Compute the small per-table results concurrently, checkpoint each to
    the shared checkpoint folder, and return their union."""
    from functools import reduce

    done = run_concurrently({k: (lambda f=f: f.checkpoint(eager=True)) for k, f in frames.items()})
    for k, v in done.items():
        if isinstance(v, Exception):
            raise v
    return reduce(DataFrame.unionByName, [done[k] for k in frames])
