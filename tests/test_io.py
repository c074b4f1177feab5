"""Round trips through storage: merges that can be repeated or resumed, streams
that restart from a checkpoint, quarantined rows, stored models and prediction files."""

import os

import pytest
from pyspark.sql import functions as F
from learnlog.sources import ingest, sinks
from learnlog.sources.tables import answer_log, read_table
from learnlog.streaming import progress
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _ids(df):
    return sorted(r[0] for r in df.select("row_id").collect())


def test_upsert_is_idempotent_and_resumable(spark, folder, scratch):
    log = answer_log(spark, folder)
    want = sorted(tuple(r) for r in log.distinct().collect())
    table = ingest.VersionedTable(spark, os.path.join(scratch, "t"))
    deliveries = ingest.answer_log_deliveries(spark, folder)
    assert table.merge(*reversed(deliveries[0]))
    # A merge that stopped after writing its data but before committing leaves a stray version.
    stray = os.path.join(scratch, "t", "versions", "unfinished")
    log.limit(5).write.parquet(stray)
    assert sorted(r[0] for r in table.current().select("row_id").distinct().collect()) == \
        sorted(r[0] for r in deliveries[0][1].select("row_id").distinct().collect())
    assert table.merge(*reversed(deliveries[1]))
    assert not table.merge(*reversed(deliveries[1]))
    assert not table.merge(*reversed(deliveries[0]))
    assert sorted(tuple(r) for r in table.current().collect()) == want


def test_upsert_replaces_known_rows(spark, scratch):
    schema = "row_id bigint, user_id bigint, item_id string, test_id string, answer int, ts timestamp_ntz, tag int"
    # Two deliveries made up for the test: the second changes row 1 and adds row 2.
    first = spark.createDataFrame([(1, 1, "A010001001", "A010000001", 0, None, 5)], schema)
    second = spark.createDataFrame([(1, 1, "A010001001", "A010000001", 1, None, 5),
                                    (2, 1, "A010001002", "A010000001", 1, None, 5)], schema)
    table = ingest.VersionedTable(spark, os.path.join(scratch, "t"))
    table.merge(first, "a")
    table.merge(second, "b")
    assert sorted((r["row_id"], r["answer"]) for r in table.current().collect()) == [(1, 1), (2, 1)]


def test_small_delivery_rewrites_only_its_buckets(spark, scratch):
    # Answers made up for the test, some without a row_id.
    def rows(ids, answer):
        return spark.createDataFrame([(i, 1, "A010001001", "A010000001", answer, None, 5) for i in ids], ingest.schemas.ANSWER_LOG)

    table = ingest.VersionedTable(spark, os.path.join(scratch, "t"), bucket_rows=100)
    assert table.current().isEmpty()
    assert table.merge(rows([*range(350), None, None], 0), "a")
    before = set(table.current().inputFiles())
    assert table.merge(rows([120, 120, 401, None], 1), "b")
    assert table.merge(rows([], 1), "nothing")
    assert not table.merge(rows([7], 1), "nothing")
    after = set(table.current().inputFiles())
    bucket = lambda files: {f.split("bucket=")[1].split("/")[0] for f in files}
    assert bucket(before & after) == {"2", "3"} and bucket(after - before) == {"0", "1", "4"}
    got = {r.row_id: r.answer for r in table.current().collect()}
    assert table.current().count() == len(got)
    assert got == dict.fromkeys(range(350), 0) | {120: 1, 401: 1, None: 1}


def test_stream_counts_copies_once_across_batches_and_restarts(spark, folder, scratch):
    src = os.path.join(scratch, "src")
    log = answer_log(spark, folder)
    # Three deliveries; the last repeats rows of the first, as a redelivery would.
    parts = log.randomSplit([0.5, 0.5], 1)
    parts[0].coalesce(1).write.parquet(os.path.join(src, "a"))
    out = os.path.join(scratch, "out")
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for name in ("a",):
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, name, f), os.path.join(flat, f"{name}-{f}"))
    progress.stream_user_progress(spark, flat, out, max_files=1)
    parts[1].coalesce(2).write.parquet(os.path.join(src, "b"))
    parts[0].limit(50).coalesce(1).write.parquet(os.path.join(src, "c"))
    for name in ("b", "c"):
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, name, f), os.path.join(flat, f"{name}-{f}"))
    got = progress.stream_user_progress(spark, flat, out, max_files=1)
    want = log.dropDuplicates(["row_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("answer") == 1).alias("right"),
        F.count_distinct("test_id").alias("tests"))
    g = {r["user_id"]: (r["rows"], r["right"], r["tests"]) for r in got.collect()}
    w = {r["user_id"]: (r["rows"], r["right"], r["tests"]) for r in want.collect()}
    assert g == w


def test_ingest_quarantines_bad_rows(spark, folder, scratch):
    clean = ingest.ingest_answer_logs(spark, folder, scratch)
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    raw = read_table(spark, folder, "answer_log").select("row_id").distinct().count() + \
        read_table(spark, folder, "scoring_log").select("row_id").distinct().count()
    assert clean.count() + quarantine.count() == raw
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_predictions_round_trip(spark, scratch):
    preds = spark.createDataFrame([(0, 0.25), (1, 0.5), (2, 1.0)], "id bigint, prediction double")
    path = sinks.write_predictions(preds, os.path.join(scratch, "p"))
    back = sinks.read_predictions(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [(0, 0.25), (1, 0.5), (2, 1.0)]
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,prediction"


def test_fold_prediction_files_and_metrics_round_trip(spark, scratch):
    # Per-fold submission files made up for the test.
    for fold in range(3):
        sinks.write_predictions(spark.createDataFrame([(0, 0.1 * fold), (1, 0.5)], "id bigint, prediction double"),
                                os.path.join(scratch, "preds", f"fold{fold}"))
    back = sinks.read_fold_predictions(spark, os.path.join(scratch, "preds", "fold*"))
    assert sorted((r["fold"], r["id"]) for r in back.collect()) == [(f, i) for f in range(3) for i in (0, 1)]
    scores = spark.createDataFrame([("a", 0, 0.7, 0.6), ("a", 1, 0.8, 0.65)], sinks.METRICS)
    path = sinks.write_metrics(scores, os.path.join(scratch, "metrics"))
    assert sorted(tuple(r) for r in sinks.read_metrics(spark, path).collect()) == \
        [("a", 0, 0.7, 0.6), ("a", 1, 0.8, 0.65)]
