"""Boosted trees: number of rounds, features that are dropped, and statistics that know no held-out answer."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from learnlog.plans import pipelines as PL
from learnlog.sources.tables import answer_log
from tests.conftest import data_root

KINDS = "source string, row_id long, answer int, useful double, noise double"


def made_up_rows(spark, seed, n=1500):
    """``useful`` decides the answer most of the time. ``noise`` tells the answer in training rows and the opposite in others."""
    rng = np.random.default_rng(seed)
    useful, answer = rng.normal(size=n), np.zeros(n, int)
    answer = ((useful + rng.normal(size=n)) > 0).astype(int)
    train = np.arange(n) % 3 > 0
    noise = np.where(train, 1, -1) * (answer - 0.5) + rng.normal(size=n)
    return spark.createDataFrame([("train" if t else "valid", i, int(a), float(u), float(z)) for i, (t, a, u, z) in enumerate(zip(train, answer, useful, noise))], KINDS)


def test_selection_on_the_answer_log(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r.stage: r for r in PL.select_features_table(spark, folder, scratch).collect()}
    base = next(os.scandir(f"{scratch}/select_features")).path
    harmful = {r.feature for r in spark.read.schema("feature string").json(f"{base}/harmful").collect()}
    assert got["all"].features == sorted(PL.MODEL_COLUMNS) and set(got["selected"].features) == set(PL.MODEL_COLUMNS) - harmful
    learners = answer_log(spark, folder).select("user_id").distinct().count()
    assert got["all"].users == got["selected"].users == -(-3 * learners // 10)
    marked = spark.read.parquet(f"{base}/features").groupBy("source").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("rows")).toPandas()
    assert marked.set_index("source").loc["valid"].tolist() == [got["all"].users] * 2
