"""Streaming scoring, charging-access and session-feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.numeric import clip
from fleetspark.operators import geo as G
from fleetspark.operators import scoring as SC
from fleetspark.operators.cleaning import RECIPES, coerce_numeric, normalize_text, parse_timestamps
from fleetspark.operators.features import engineer_charging_sessions
from fleetspark.operators.requests import BATTERY_READING, apply_defaults, check_requests
from fleetspark.plans._io import raw
from fleetspark.sources.storage import append_path
from fleetspark.streaming.sources import stream_location, stream_table

SCORE_COLUMNS = ("reading_id", "battery_id", "predicted_soh", "predicted_rul_cycles", "health_zone", "model_used")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_battery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each arriving reading; rejected readings go to a quarantine
    table with their reasons, accepted ones are scored and appended to the
    battery health log. Both are file sinks with their own checkpoints, which
    commit each micro-batch exactly once: a restart neither loses nor repeats
    a reading, and nothing already written is deleted."""
    from fleetspark.plans.scoring import battery_models

    out, checkpoint = stream_location(spark, "battery_scores", data_dir)
    tag = out.rsplit("/", 2)[-2]
    log_path = append_path(spark, "battery_health_log", f"origin=stream-{tag}")
    soh, rul = battery_models(spark)
    checked = check_requests(stream_table(spark, data_dir, "battery_readings"), BATTERY_READING)
    rejected = checked.where(~F.col("accepted")).select(
        F.lit("battery_readings").alias("source"), F.col("reading_id").alias("record_id"), "reasons")
    accepted = apply_defaults(checked.where(F.col("accepted")).drop("accepted", "reasons"), BATTERY_READING)
    scored = SC.score_battery(accepted.withColumn("__cycle", F.col("cycle_number").cast("bigint")), soh, rul,
                              keep=("__cycle",))
    log_rows = scored.select(
        "battery_id", F.col("__cycle").alias("cycle_number"), "predicted_soh", "predicted_rul_cycles",
        "health_zone", "model_used", F.current_timestamp().alias("created_at"), "reading_id")
    queries = [
        rejected.writeStream.format("parquet").option("path", out.rsplit("/", 1)[0] + "/quarantine")
        .option("checkpointLocation", checkpoint + "-quarantine").trigger(availableNow=True).start(),
        log_rows.writeStream.format("parquet").option("path", log_path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(),
    ]
    for q in queries:
        _run(q)
    return spark.read.parquet(log_path).select(*SCORE_COLUMNS)


#: Remaining cycles below which a battery is due for inspection.
INSPECT_BELOW_RUL = 30


def raised_alerts(readings: DataFrame) -> DataFrame:
    """``battery_id, alert, reading_time, reading_id`` for each alert that a reading raises: its
    health zone unless healthy, and that an inspection is due."""
    accepted = apply_defaults(check_requests(readings, BATTERY_READING).where("accepted and battery_id is not null"), BATTERY_READING)
    scored = SC.score_battery(accepted, keep=("reading_time",))
    alerts = F.array_compact(F.array(F.when(F.col("health_zone") != "Healthy", F.col("health_zone")),
                                     F.when(F.col("predicted_rul_cycles") < INSPECT_BELOW_RUL, F.lit("Inspection Due"))))
    return scored.select("battery_id", F.explode(alerts).alias("alert"), "reading_time", "reading_id")


def alert_table(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as of now. The stream appends an alert again whenever a reading changes
    it; the row with the most readings is its present state."""
    newest = spark.read.parquet(path).groupBy("battery_id", "alert").agg(F.max_by(F.struct("first", "readings"), "readings").alias("now"))
    return newest.select("battery_id", "alert", F.col("now.first.reading_time").alias("first_reading_time"),
                         F.col("now.first.reading_id").alias("first_reading_id"), "now.readings")


def stream_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each battery first raised each alert, and how many readings did.

    The state is one small row for every battery and alert and is never dropped, so a
    reading counts however late it comes. A batch that is repeated after a restart
    appends the same rows again, which changes nothing."""
    out, checkpoint = stream_location(spark, "battery_alerts", data_dir)
    first = F.min(F.struct("reading_time", "reading_id")).alias("first")
    alerts = raised_alerts(stream_table(spark, data_dir, "battery_readings")).groupBy("battery_id", "alert").agg(first, F.count(F.lit(1)).alias("readings"))
    _run(alerts.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.write.mode("append").parquet(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return alert_table(spark, out)


PROXIMITY_COLUMNS = ("Route_ID", "Vehicle_ID", "Start_Location", "Centroid_Lat", "Centroid_Lon", "CPI_Method",
                     "Nearest_Station_Distance_km", "Charging_Proximity_Index", "CPI_Coverage_Category")


def stream_route_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving routes against the station table, read once; the
    per-city nearest-station table is computed once and broadcast into the
    stream-static join. The file sink commits each batch exactly once."""
    out, checkpoint = stream_location(spark, "route_proximity", data_dir)
    routes = stream_table(spark, data_dir, "fleet_routes")
    scored = G.charging_proximity(routes, raw(spark, data_dir, "charging_stations")).select(*PROXIMITY_COLUMNS)
    query = (scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(out)


SESSION_COLUMNS = ("User_ID", "Charging_Station_ID", "Session_Start_Time", "Session_End_Time", "Charger_Type",
                   "User_Type", "Energy_Consumed_kWh", "Charging_Cost_USD", "SOC_Start_Pct", "SOC_End_Pct",
                   "Session_Duration_Computed_hrs", "Charging_Efficiency_Computed_Pct", "Fast_Charging_Flag",
                   "Cost_Per_kWh_Computed", "SOC_Delta_Computed")


def session_row_steps(df: DataFrame) -> DataFrame:
    """The row-wise part of session cleaning plus the session features:
    parse times, coerce numbers, clip SOC, title-case text, derive columns.
    Whole-table steps (deduplication, medians, outlier fences) are left out."""
    recipe = RECIPES["charging_sessions"]
    out = coerce_numeric(parse_timestamps(df, recipe.timestamps), recipe.numeric)
    out = out.withColumns({c: clip(F.col(c), lo, hi) for c, lo, hi in recipe.clip if c in out.columns})
    out = normalize_text(out, recipe.titles)
    return engineer_charging_sessions(out)


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = stream_location(spark, "session_features", data_dir)
    featured = session_row_steps(stream_table(spark, data_dir, "charging_sessions")).select(*SESSION_COLUMNS)
    query = (featured.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(out)
