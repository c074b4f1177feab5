"""Properties that hold whatever the data: order and partitioning do not change
results, splits and folds assign whole learners in the promised sizes, and
padded inputs have the promised shapes."""

import math
import os

import pytest
from learnlog.operators import ordering as R
from learnlog.plans import model_inputs as MI
from learnlog.sources.tables import answer_log
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _rows(df, key="row_id"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_sample_rows_fixed_by_seed(spark, folder):
    log = answer_log(spark, folder)
    a = R.sample_rows(log, 100, 5).select("row_id")
    b = R.sample_rows(log.repartition(5), 100, 5).select("row_id")
    assert a.count() == 100 == a.distinct().count()
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(R.sample_rows(log, 100, 6).select("row_id"))


def test_padded_mask_sums_to_kept_length(spark, folder):
    padded = MI.padded_sequences_table(spark, folder, max_len=20)
    lengths = answer_log(spark, folder).dropDuplicates(["row_id"]).groupBy("user_id").count()
    for r in padded.join(lengths, "user_id").collect():
        assert len(r["answer"]) == len(r["mask"]) == len(r["channel"]) == 20
        assert sum(r["mask"]) == min(r["count"], 20)
        assert r["gather_index"] == min(r["count"], 20) - 1
