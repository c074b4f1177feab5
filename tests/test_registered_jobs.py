"""Results of jobs whose rows are left open, and independence of the session's time zone."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from learnlog.operators.ensemble import confidence_histogram
from learnlog.operators.ordered import epoch_seconds, lag_by_index
from learnlog.sources.sinks import read_run_predictions
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_seconds_do_not_depend_on_the_session_zone(spark):
    # The clocks of New York were put forward between these times.
    times = [datetime(2020, 3, 8, 1, 59, 50), datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 8, 3, 0), datetime(1969, 12, 31, 23, 59, 59)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").select(epoch_seconds("ts").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.s - rows[0].s for r in rows[:3]] == [0, 1810, 3610] and rows[3].s == -1


def test_a_run_without_predictions_keeps_its_bins(spark):
    preds = spark.createDataFrame([("a", 0, 1, 0.5), ("a", 0, 2, None), ("b", 0, 1, None)], "run string, fold int, user_id long, prediction double")
    got = {(r.run, r.bin): r["count"] for r in confidence_histogram(preds).collect()}
    assert len(got) == 20 and sum(got.values()) == got["a", "m4"] == 1


def test_far_lags_run_on_over_stretches(spark):
    rows = spark.range(60).select((F.col("id") % 2).alias("user"), (F.floor(F.col("id") / 2) + 1).alias("i"), F.col("id").alias("value"))
    got = lag_by_index(rows, ["user"], "i", "value", [3, 7], "back", rows=9).collect()
    assert len(got) == 60 and all(r.back3 == (r.value - 6 if r.i > 3 else None) and r.back7 == (r.value - 14 if r.i > 7 else None) for r in got)


def test_run_and_fold_come_from_the_path(spark, scratch):
    # Made-up prediction files.
    texts = {"output/cnn_2_07/cnn_2_07-output_11.csv": "id,prediction\n0,1e-3\n1,nan\n", "output/cnn_2_07/cnn_2_07-output.csv": "id,prediction\n0,0.5\n"}
    spark.createDataFrame(list(texts.items()), "path string, content string").write.partitionBy("path").text(f"{scratch}/files")
    assert sorted(tuple(r) for r in read_run_predictions(spark, f"{scratch}/files").collect()) == [("cnn_2_07", 11, 0, 0.001), ("cnn_2_07", 11, 1, None)]
