"""The battery health log: entries scored from readings, and what it says about each battery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.numeric import round_half_even
from fleetspark.operators.scoring import score_battery
from fleetspark.plans._io import raw
from fleetspark.plans.scoring import accepted_readings
from fleetspark.sources.catalog import find_table
from fleetspark.sources.storage import append_path, files_id

ENTRY = ("reading_id", "battery_id", "cycle_number", "created_at", "predicted_soh", "predicted_rul_cycles", "health_zone")
ORDER = ("cycle_number", "created_at", "reading_id")


def log_readings(spark: SparkSession, data_dir: str) -> str:
    """Score all accepted readings of known batteries with the fallback formulas, append them
    to the health log of these files and return its path."""
    readings = accepted_readings(raw(spark, data_dir, "battery_readings")).where("battery_id is not null")
    readings = readings.withColumn("created_at", F.col("received_at"))
    path = append_path(spark, "reading_health_log", files_id(spark, [find_table(spark, data_dir, "battery_readings")[0]]))
    score_battery(readings, keep=("cycle_number", "created_at")).select(*ENTRY).write.mode("append").parquet(path)
    return path


def health_history(entries: DataFrame) -> DataFrame:
    """Each battery's latest entry, its change since the first, and how often its zone changed.

    Entries appended again count once. A battery's entries are compared in order of cycle,
    time and reading; they lie in as many sorted partitions as they fill. Each partition
    is reduced to its first and last entry and the changes between them, so that a long
    history is no task of its own."""
    place = F.struct(*ORDER)
    part = entries.select(*ENTRY).distinct().repartitionByRange("battery_id", *ORDER).withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("battery_id", "part").orderBy(*ORDER)
    changed = F.coalesce((~F.lag("health_zone").over(within).eqNullSafe(F.col("health_zone"))).cast("int"), F.lit(0))
    changed = F.when(F.row_number().over(within) == 1, 0).otherwise(changed)
    entry = F.struct(*ENTRY)
    parts = part.withColumn("changed", changed).groupBy("battery_id", "part").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("changed").alias("changes"), F.min_by(entry, place).alias("first"), F.max_by(entry, place).alias("last"))
    between = Window.partitionBy("battery_id").orderBy("part")
    before = F.lag("last").over(between)
    crossed = F.when(before.isNotNull() & ~before["health_zone"].eqNullSafe(F.col("first.health_zone")), 1).otherwise(0)
    whole = parts.withColumn("crossed", crossed).groupBy("battery_id").agg(
        F.sum("entries").alias("entries"), F.min_by("first", "part").alias("first"), F.max_by("last", "part").alias("last"),
        F.sum(F.col("changes") + F.col("crossed")).alias("zone_changes"))
    return whole.select(
        "battery_id", "entries", F.col("last.cycle_number").cast("bigint").alias("last_cycle"), F.col("last.predicted_soh").alias("last_soh"),
        F.col("last.predicted_rul_cycles").alias("last_rul_cycles"), F.col("last.health_zone").alias("last_zone"),
        round_half_even(F.col("last.predicted_soh") - F.col("first.predicted_soh"), 4).alias("soh_change"), "zone_changes")


def battery_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_history(spark.read.parquet(log_readings(spark, data_dir)))
