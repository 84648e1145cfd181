"""Alerts follow captures in capture order, however they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.plans import jobs
from ledgerlint.streaming.metric_alerts import metric_alerts, run_capture_stream
from ledgerlint.sources.tables import read_table
from tests.helpers import canon_rows

START = dt.datetime(2024, 2, 1, 8)


def land(spark, folder, *captures):
    rows = [(i, START + dt.timedelta(hours=hour), "kpis", metric, value) for i, hour, metric, value in captures]
    spark.createDataFrame(rows, schemas.METRIC_HISTORY).coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def alerts(spark, folder):
    kept = run_capture_stream(spark, f"{folder}/landing", f"{folder}/kept", f"{folder}/progress", files_per_trigger=1)
    return {r.capture_id: (r.previous_value, r.value, r.change_percent) for r in metric_alerts(kept).collect()}


def test_late_captures_withdraw_and_raise_alerts(spark, scratch_dir):
    land(spark, scratch_dir, (1, 0, "sales", 100.0), (2, 48, "sales", 110.0), (3, 1, "rows", 0.0), (4, 2, "rows", 0.0), (5, 3, "rows", 7.0))
    first = {2: (100.0, 110.0, 10.0), 5: (0.0, 7.0, None)}
    assert alerts(spark, scratch_dir) == first
    assert alerts(spark, scratch_dir) == first  # nothing new has landed
    # A capture from between the two shows that sales rose in steps of under five percent; blank tiles do not count.
    land(spark, scratch_dir, (6, 30, "sales", 105.0), (7, 31, "sales", None), (8, 32, "sales", float("nan")), (9, 60, "sales", -110.0))
    assert alerts(spark, scratch_dir) == {5: first[5], 9: (110.0, -110.0, -200.0)}


def test_captures_of_one_time_follow_their_ids(spark, scratch_dir):
    land(spark, scratch_dir, (3, 0, "sales", 100.0), (1, 0, "sales", 100.0), (2, 0, "sales", 50.0), (4, 24, "sales", 104.0))
    assert alerts(spark, scratch_dir) == {2: (100.0, 50.0, -50.0), 3: (50.0, 100.0, 100.0)}


def test_parts_in_reverse_give_the_same_alerts(spark, sf001, scratch_dir):
    history = read_table(spark, sf001, "metric_history")
    for part in (2, 1, 0):
        history.where(F.col("capture_id") % 3 == part).write.mode("append").parquet(f"{scratch_dir}/landing")
        kept = run_capture_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/kept", f"{scratch_dir}/progress")
    found = canon_rows(metric_alerts(kept).collect())
    assert found and found == canon_rows(jobs.stream_metric_alerts(spark, sf001).collect())


def test_no_captures(spark, scratch_dir):
    spark.createDataFrame([], schemas.METRIC_HISTORY).write.parquet(f"{scratch_dir}/landing")
    assert alerts(spark, scratch_dir) == {}
