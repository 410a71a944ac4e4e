"""Whole-table statistics, fitted once and applied as scalar subqueries.

Statistics are separated into *fit* (a one-row DataFrame) and *apply* (a
projection that reads that row as a scalar subquery). A scalar subquery is
computed once per query and inlined as a constant, so applying statistics
needs neither a join nor a cross product, and the fitted row can also be
collected (it is one row) and baked into a model stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sources.storage import ensure_checkpoint_dir

EXACT = "exact"
APPROX = "approx"
DISTRIBUTED = "distributed"
APPROX_ACCURACY = 10_000
# Session setting that picks between the two exact methods.
METHOD_SETTING = "fleetspark.quantiles"


def _quantile_expr(col: Column, probs: list[float], method: str) -> Column:
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if method == EXACT:
        # Linear interpolation between closest ranks, as NumPy and pandas do.
        return F.percentile(col, arr)
    if method == APPROX:
        return F.percentile_approx(col, arr, APPROX_ACCURACY).cast("array<double>")
    raise ValueError(f"unknown quantile method {method!r}")


def resolve_method(df: DataFrame, method: str | None = None) -> str:
    """An explicit method, else the session's ``fleetspark.quantiles`` setting, else
    ``exact`` in a local session and ``distributed`` on a cluster. The setting only
    chooses between these two, which give the same values; approximation has to be
    asked for by argument."""
    if method:
        return method
    local = df.sparkSession.sparkContext.master.startswith("local")
    chosen = df.sparkSession.conf.get(METHOD_SETTING, EXACT if local else DISTRIBUTED)
    if chosen not in (EXACT, DISTRIBUTED):
        raise ValueError(f"{METHOD_SETTING} must be {EXACT!r} or {DISTRIBUTED!r}, not {chosen!r}")
    return chosen


def quantiles(df: DataFrame, columns, probs, method: str | None = None) -> DataFrame:
    """One row; column ``c`` holds the array of quantiles ``probs`` of the
    non-null values of ``c`` (null when it has none), interpolated linearly
    between closest ranks.

    * ``exact``: Spark's ``percentile``, one aggregate for all columns. Its
      final buffer holds every distinct value of a column in one task's memory.
    * ``distributed``: the same values without that buffer (see
      ``distributed_quantiles``), for columns with very many distinct values.
    * ``approx``: ``percentile_approx`` with rank error 1/10,000.
    """
    method = resolve_method(df, method)
    columns, probs = list(columns), [float(p) for p in probs]
    if method == DISTRIBUTED:
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("cid"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)
        ])).alias("cell")).select("cell.*")
        found = distributed_quantiles(cells, "cid", "x", probs)
        return found.agg(*[F.max(F.when(F.col("cid") == i, F.col("quantiles"))).alias(c) for i, c in enumerate(columns)])
    return df.agg(*[
        _quantile_expr(nan_free(F.col(c).cast("double")), probs, method).alias(c) for c in columns
    ])


def grouped_quantiles(df: DataFrame, group: str, value: str, probs, method: str | None = None) -> DataFrame:
    """Like ``quantiles`` for one column in each of a few groups: rows of ``group`` and
    ``quantiles``. Groups without any value have no row or a null array."""
    method = resolve_method(df, method)
    probs = [float(p) for p in probs]
    if method == DISTRIBUTED:
        return distributed_quantiles(df, group, value, probs)
    return df.groupBy(group).agg(_quantile_expr(nan_free(F.col(value)), probs, method).alias("quantiles"))


def distributed_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles of a few groups, of which no task holds one whole.

    Equal values are counted before they are shuffled, and the counts are dealt over all
    partitions by ranges of values. Sums per partition tell which of them hold the ranks
    around p (n - 1); only those are ranked value by value. Interpolation is that of
    ``percentile``: (hi - pos) x_lo + (pos - lo) x_hi."""
    ensure_checkpoint_dir(df.sparkSession)
    # Kept, because a second computation could draw other range boundaries.
    counted = (df.select(F.col(group).alias("g"), nan_free(F.col(value)).alias("x")).where("x IS NOT NULL")
               .groupBy("g", "x").agg(F.count(F.lit(1)).alias("w"))
               .repartitionByRange("g", "x").withColumn("part", F.spark_partition_id()).checkpoint())

    # One row per group and partition.
    parts = counted.groupBy("g", "part").agg(F.sum("w").alias("n"))
    in_order = Window.partitionBy("g").orderBy("part")
    parts = parts.select("g", "part", "n", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    position = (F.col("total") - 1) * F.col("p")
    ranks = (parts.groupBy("g").agg(F.sum("n").alias("total"))
             .select("g", "total", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"))
             .select("g", "i", position.alias("pos"), F.explode(F.array(F.floor(position), F.ceil(position))).alias("rank")).distinct())
    wanted = (parts.join(ranks, "g").where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n")))
              .select("g", "part", "before", "i", "pos", "rank"))

    # Two rows at most for each group and probability, so these tables can be broadcast.
    ranged = counted.join(F.broadcast(wanted.select("g", "part", "before").distinct()), ["g", "part"])
    upto = F.col("before") + F.sum("w").over(Window.partitionBy("g", "part").orderBy("x"))
    ranged = ranged.select("g", "part", "x", upto.alias("upto"), (upto - F.col("w")).alias("start"))
    picked = (ranged.join(F.broadcast(wanted.drop("before")), ["g", "part"])
              .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("upto"))))
    low, high = F.min("x"), F.max("x")
    value_at = F.when(low == high, low).otherwise(
        (F.max("rank") - F.first("pos")) * low + (F.first("pos") - F.min("rank")) * high)
    return (picked.groupBy("g", "i").agg(value_at.alias("v"))
            .groupBy(F.col("g").alias(group)).agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("found"))
            .select(group, F.transform("found", lambda e: e["v"]).alias("quantiles")))


def nan_free(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def as_scalar(stats: DataFrame) -> Column:
    """The single row of ``stats`` as a struct-valued scalar subquery."""
    return stats.select(F.struct(*[F.col(c) for c in stats.columns]).alias("s")).scalar()


def extrema(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """One row with ``<name>_min`` and ``<name>_max`` for each expression."""
    aggs = []
    for name, e in exprs.items():
        aggs += [F.min(e).alias(f"{name}_min"), F.max(e).alias(f"{name}_max")]
    return df.agg(*aggs)


def collect_row(stats: DataFrame) -> dict:
    """Collect a one-row statistics frame to the driver (for model stages)."""
    row = stats.first()
    return row.asDict() if row is not None else {}
