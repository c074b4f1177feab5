"""Hand-traced values on a twelve-row log: two learners, a retake, interleaved tests and an unfinished pass."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from learnlog.functions.scalars import cut, rate_bucket, time_bucket
from learnlog.operators import sequences as Q
from learnlog.operators import stats as S
from learnlog.operators import timing as T
from learnlog.operators.ensemble import CONFIDENCE_EDGES, CONFIDENCE_LABELS
from learnlog.sources.schemas import ANSWER_LOG

START = datetime(2020, 1, 1)
# Answer rows made up for the test.
ROWS = [
    (1, 1, "A010001001", "A010000001", 1, 0), (2, 1, "A010001002", "A010000001", 1, 20),
    (3, 1, "A010001003", "A010000001", 0, 51), (4, 1, "A010001001", "A010000001", 0, 1000),
    (5, 1, "A020002001", "A020000002", 1, 1010), (6, 1, "A010001002", "A010000001", 0, 1410),
    (7, 1, "A010001003", "A010000001", 1, 1440), (8, 1, "A020002003", "A020000002", 1, 1500),
    (9, 2, "A020002001", "A020000002", 0, 0), (10, 2, "A020002003", "A020000002", 1, 40),
    (11, 2, "A010001001", "A010000001", 1, 100), (12, 2, "A010001002", "A010000001", 0, 130),
]
# row_id: prior right, attempt, pos, open, sitting, sitting solve time, pass right, right run, wrong run, score
EXPECTED = {
    1: (None, 0, 0, 1, 1, 20, 0, 0, 0, 0.0), 2: (1, 0, 1, 1, 1, 31, 1, 1, 0, 0.083333),
    3: (2, 0, 2, 0, 1, 25, 2, 2, 0, 0.25), 4: (2, 1, 0, 1, 2, 10, 0, 0, 0, 0.1875),
    5: (2, 0, 0, 2, 2, 300, 0, 0, 0, 0.104167), 6: (3, 1, 1, 2, 2, 30, 0, 0, 1, 0.229167),
    7: (3, 1, 2, 1, 2, 60, 0, 0, 2, 0.1875), 8: (4, 0, 1, 0, 2, 125, 1, 1, 0, 0.3125),
    9: (None, 0, 0, 1, 1, 40, 0, 0, 0, 0.0), 10: (0, 0, 1, 0, 1, 40, 0, 0, 1, -0.0625),
    11: (1, 0, 0, 1, 2, 30, 0, 0, 0, -0.0625), 12: (2, 0, 1, 1, 2, 30, 1, 1, 0, 0.020833),
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [(r, u, i, t, a, START + timedelta(seconds=s), None) for r, u, i, t, a, s in ROWS]
    return spark.createDataFrame(rows, ANSWER_LOG)


def test_item_order_closes_gaps(spark):
    nums = [3, 1, 5, 6, 7, 8, 2]
    df = spark.createDataFrame([("A050000001", f"A050001{n:03d}") for n in nums], "test_id string, item_id string")
    order = {r["item_id"]: r["order"] for r in S.item_order(df).collect()}
    assert [order[f"A050001{n:03d}"] for n in nums] == [2, 0, 3, 4, 5, 6, 1]


def test_scalar_buckets(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.05, 0.15, 0.5, 0.95, 1.0, None]], "x double")
    assert [r[0] for r in df.select(rate_bucket("x")).collect()] == [1, 2, 3, 11, 19, 20, 20]
    df = spark.createDataFrame([(float(x),) for x in [0, 9, 10, 289, 290, 300]], "x double")
    assert [r[0] for r in df.select(time_bucket("x")).collect()] == [1, 1, 2, 29, 30, 30]
    df = spark.createDataFrame([(float(x),) for x in [0, 9, 10, 300]], "x double")
    edges = [10 * i for i in range(32)]
    assert [r[0] for r in df.select(cut("x", edges, right=False)).collect()] == [0, 0, 1, 30]


def test_confidence_bins(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.1, 0.5, 1.0]], "x double")
    got = [r[0] for r in df.select(cut("x", CONFIDENCE_EDGES, CONFIDENCE_LABELS)).collect()]
    assert got == ["l0", "l0", "m4", "h9"]


def test_padding_and_channel(spark):
    seqs = spark.createDataFrame([(1, 3, [1, 0, 1])], "user_id long, length int, answer array<int>")
    out = Q.pad_sequences(seqs, ["answer"], 5).withColumn("channel", Q.previous_answer_channel()).first()
    assert out["answer"] == [0, 0, 1, 0, 1]
    assert out["mask"] == [0, 0, 1, 1, 1]
    assert out["channel"] == [0, 0, 0, 2, 1]


def test_label_classes_sort_as_text(spark):
    from learnlog.operators import encode as E
    fit = spark.createDataFrame([(9,), (10,)], "tag int")
    vocab = E.fit_labels(fit, ["tag"])
    out = E.apply_labels(spark.createDataFrame([(9,), (10,), (11,)], "tag int"), vocab, ["tag"])
    assert {r["tag"]: r["tag_code"] for r in out.collect()} == {9: 1, 10: 0, 11: 2}
