"""Exact global ranking without funnelling rows into one task.

``row_number`` over an unpartitioned window, or over a window partitioned by
a hot key, puts those rows in a single task. Here the rows are range-sorted
across all partitions instead; the rank of a row is the number of rows in
earlier partitions plus its position in its own partition. The per-partition
counts are one small aggregate (one row per partition). The sorted rows are
checkpointed so that the counts and the ranks see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based position of each row in ``order`` (ties broken by the
    sort's placement; give a total order for a repeatable rank)."""
    sorted_rows = (df.orderBy(*order)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.select(
        "__pid", "__first",
        (F.sum("__n").over(_partition_order()) - F.col("__n")).alias("__offset"))
    # One row per partition of the sort: bounded by the partition count.
    ranked = sorted_rows.join(F.broadcast(offsets), "__pid")
    return ranked.withColumn(name, F.col("__offset") + F.col("__mid") - F.col("__first")).drop(
        "__pid", "__mid", "__first", "__offset")


def _partition_order():
    from pyspark.sql import Window

    # Runs over the per-partition count table (one row per partition).
    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def dense_step(df: DataFrame, group: str, order: list[Column], name: str = "step") -> DataFrame:
    """1-based position of each row within its group, in ``order``. A group
    larger than a partition is spread over several sorted partitions, so no
    group has to fit in one task."""
    ranked = global_rank(df, [F.col(group).asc_nulls_last(), *order], "__g")
    firsts = ranked.groupBy(group).agg(F.min("__g").alias("__first_g"))
    return ranked.join(firsts, group).withColumn(name, (F.col("__g") - F.col("__first_g") + 1).cast("bigint")).drop(
        "__g", "__first_g")
