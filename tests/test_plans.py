"""Physical plans: filters and columns reach the scan, and feature jobs stay in the JVM."""

import os

import pytest
from pyspark.sql import functions as F
from learnlog.operators import ordered as O
from learnlog.session import DEFAULT_CONF
from learnlog.sources.tables import answer_log
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    df = answer_log(spark, folder).where(F.col("user_id") == 3).select("row_id", "answer")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,3)]" in plan
    assert "ReadSchema: struct<row_id:bigint,user_id:bigint,answer:int>" in plan


@pytest.fixture
def no_broadcasts(spark):
    """Settings of a log whose per-learner tables are too large to broadcast."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
              "spark.sql.requireAllClusterKeysForCoPartition": DEFAULT_CONF["spark.sql.requireAllClusterKeysForCoPartition"]}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_copies_go_and_rows_that_differ_stay(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 5, "a"), (None, 5, None), (None, 5, None), (None, 5, "a"), (2, 4, "a")]
    log = spark.createDataFrame([(r, 1, t, x) for r, t, x in rows], "row_id long, user_id long, sec long, test_id string").withColumn("ts", F.timestamp_seconds("sec"))
    for most in (None, 1, 100):
        kept = O.blocked(log, rows_per_block=most).select("row_id", "sec", "test_id").collect()
        assert len(kept) == 5 and set(map(tuple, kept)) == set(rows)
