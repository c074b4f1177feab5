"""Housekeeping operators against plain Python on small made-up rows, and the CSV reader's row order."""

import os
from datetime import datetime

from pyspark.sql import functions as F
from learnlog.sources.tables import answer_log, read_interactions
from tests.conftest import data_root

SCHEMA = "row_id bigint, user_id bigint, answer int, x double"
# Rows made up for the test, with NULL, NaN and a target code.
ROWS = [(1, 1, 1, 0.5), (2, 1, None, None), (3, 2, 0, float("nan")), (4, 2, -1, 2.0), (5, 3, 1, None)]


def test_csv_export_keeps_file_order(spark, scratch):
    # A CSV export split over several files, built here from the Parquet log.
    log = answer_log(spark, os.path.join(data_root(), "sf0.001")).dropDuplicates(["row_id"]).orderBy("row_id")
    export = log.select(F.col("user_id").alias("userID"), F.col("item_id").alias("assessmentItemID"),
                        F.col("test_id").alias("testId"), F.col("answer").alias("answerCode"),
                        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("Timestamp"),
                        F.col("tag").alias("KnowledgeTag"))
    path = os.path.join(scratch, "csv")
    export.repartitionByRange(3, F.col("userID") * 0 + F.monotonically_increasing_id()).write.option("header", True).csv(path)
    back = read_interactions(spark, path, fmt="csv")
    assert back.count() == log.count()
    got = [(r["user_id"], r["item_id"], r["ts"]) for r in back.orderBy("row_id").collect()]
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    want = []
    for f in files:
        with open(os.path.join(path, f)) as fh:
            next(fh)
            for line in fh:
                u, i, _, _, t, _ = line.rstrip("\n").split(",")
                want.append((int(u), i, datetime.strptime(t, "%Y-%m-%d %H:%M:%S")))
    assert got == want


def test_csv_rows_are_numbered_where_they_are_read(spark, scratch):
    path = os.path.join(scratch, "csv")
    # Answers made up for the test.
    rows = spark.range(0, 9, 1, 3).selectExpr("id userID", "'x' assessmentItemID", "'t' testId", "1 answerCode", "'2020-01-01 00:00:00' Timestamp", "id KnowledgeTag")
    rows.write.option("header", True).csv(path)
    log = read_interactions(spark, path, fmt="csv")
    assert sorted((r.row_id, r.user_id) for r in log.collect()) == [(i, i) for i in range(9)]
    plan = log.select("*")._jdf.queryExecution().executedPlan().toString()
    # Only the small table of splits, which is broadcast, is shuffled.
    rows = plan[:plan.index("BroadcastExchange")]
    assert "FileScan csv [userID" in rows and "Exchange" not in rows
