"""Battery histories and alerts, compared with plain loops."""

import datetime as dt
import os
import random
from collections import defaultdict

from fleetspark.plans import health_log
from fleetspark.streaming import jobs as streams

ZONES = ("Healthy", "Attention Required", "Critical Failure Danger")


def test_history_equals_a_loop_for_one_long_and_many_short_ones(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    entries = [(i, 1 if i % 3 == 0 else rng.randint(2, 60), rng.randint(1, 50), start + dt.timedelta(hours=rng.randint(0, 40)),
                round(rng.random(), 4), rng.randint(0, 99), rng.choice(ZONES)) for i in range(900)]
    frame = spark.createDataFrame(entries, "reading_id long, battery_id long, cycle_number long, created_at timestamp_ntz, predicted_soh double, predicted_rul_cycles long, health_zone string")
    by_battery = defaultdict(list)
    for entry in sorted(entries, key=lambda e: (e[2], e[3], e[0])):
        by_battery[entry[1]].append(entry)
    want = {(b, len(own), own[-1][2], own[-1][4], own[-1][5], own[-1][6], round(own[-1][4] - own[0][4], 4) + 0.0,
             sum(x[6] != y[6] for x, y in zip(own, own[1:]))) for b, own in by_battery.items()}
    assert {tuple(r) for r in health_log.health_history(frame).collect()} == want
    assert {tuple(r) for r in health_log.health_history(frame.union(frame.limit(500))).collect()} == want
    assert health_log.health_history(frame.limit(0)).count() == 0


def test_appending_again_changes_nothing(spark, sf_small):
    first = health_log.battery_health_history(spark, sf_small).collect()
    assert first and sorted(first) == sorted(health_log.battery_health_history(spark, sf_small).collect())


def test_alerts_do_not_depend_on_how_readings_arrive(spark, sf_small, tmp_path, monkeypatch):
    readings = spark.read.parquet(os.path.join(sf_small, "battery_readings.parquet"))
    rows = defaultdict(list)
    for r in streams.raised_alerts(readings).collect():
        rows[r.battery_id, r.alert].append((r.reading_time, r.reading_id))
    want = {(*key, *min(own), len(own)) for key, own in rows.items()}
    assert {alert for _, alert in rows} == {*ZONES[1:], "Inspection Due"}
    one_by_one = streams.stream_table
    monkeypatch.setattr(streams, "stream_table", lambda spark, data_dir, key: one_by_one(spark, data_dir, key, 1))
    folder = str(tmp_path / "battery_readings.parquet")
    for part in readings.orderBy("voltage_v").randomSplit([1.0, 2.0], 3):  # the second part comes after a restart
        part.repartition(3).write.mode("append").parquet(folder)
        found = {tuple(r) for r in streams.stream_battery_alerts(spark, str(tmp_path)).collect()}
    assert found == want
    assert {tuple(r) for r in streams.stream_battery_alerts(spark, str(tmp_path)).collect()} == want
