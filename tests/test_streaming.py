"""Streams equal the batch computation, and a restart adds nothing twice."""

import os
import shutil

from fleetspark.streaming import jobs as SJ
from fleetspark.plans import charging


def copy_tables(src_dir, dst_dir, keys):
    os.makedirs(dst_dir, exist_ok=True)
    for k in keys:
        shutil.copy(os.path.join(src_dir, f"{k}.parquet"), os.path.join(dst_dir, f"{k}.parquet"))


def test_session_stream_equals_batch_and_restarts(spark, sf_small, tmp_path):
    data = str(tmp_path / "data")
    copy_tables(sf_small, data, ["charging_sessions"])
    first = SJ.stream_session_features(spark, data)
    batch = SJ.session_row_steps(spark.read.parquet(os.path.join(data, "charging_sessions.parquet"))).select(
        *SJ.SESSION_COLUMNS)
    assert sorted(map(str, first.collect())) == sorted(map(str, batch.collect()))
    again = SJ.stream_session_features(spark, data)  # restart: nothing new has arrived
    assert again.count() == first.count()


def test_route_stream_equals_batch(spark, sf_small, tmp_path):
    data = str(tmp_path / "data")
    copy_tables(sf_small, data, ["fleet_routes", "charging_stations"])
    streamed = SJ.stream_route_proximity(spark, data).select(*SJ.PROXIMITY_COLUMNS)
    batch = charging.scored_routes(spark, data).select(*SJ.PROXIMITY_COLUMNS)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
