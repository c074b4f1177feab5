"""Filled feature tables of both logs, against values counted from the logs."""

import os

import numpy as np
import pytest

from learnlog.plans import pipelines as PL
from learnlog.sources.tables import both_logs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, out = os.path.join(data_root(), "sf0.001"), str(tmp_path_factory.mktemp("filled"))
    got = PL.fill_mean_table(spark, folder, out).toPandas()
    base = next(os.scandir(os.path.join(out, "fill_mean"))).path
    raw = spark.read.parquet(f"{base}/features").toPandas()
    return got, raw, spark.read.parquet(f"{base}/means").toPandas().iloc[0], both_logs(spark, folder).dropDuplicates(["source", "row_id"]).toPandas()


def test_missing_values_take_the_stored_training_means(tables):
    got, raw, means, _ = tables
    assert list(got.columns) == ["source", "row_id", "user_id", "answer", *PL.MODEL_COLUMNS] and set(got.dtypes.iloc[4:]) == {np.dtype(float)}
    got, raw = (t.set_index(["source", "row_id"]).sort_index() for t in (got, raw))
    assert got.index.is_unique and got.index.equals(raw.index)
    for c in PL.MODEL_COLUMNS:
        assert means[c] == pytest.approx(raw.loc["train", c].mean(), rel=1e-9)
        assert np.array_equal(got[c], raw[c].fillna(means[c]))
    assert raw.isna().any().sum() > 5 and not got.drop(columns="answer").isna().any().any()


def test_history_counts_and_labels(tables):
    got, raw, _, logs = tables
    logs = logs.sort_values(["source", "user_id", "ts", "row_id"])
    groups = logs.assign(right=(logs["answer"] == 1).astype(float)).groupby(["source", "user_id", "test_id"])
    logs["count"] = groups.cumcount()
    logs["right"] = groups["right"].cumsum() - (logs["answer"] == 1)
    both = raw.merge(logs, on=["source", "row_id"], suffixes=("", "_log"))
    assert len(both) == len(logs) == len(got)
    assert (both["user_total_ans_cnt"] == both["count"]).all()
    some = both[both["count"] > 0]
    assert (some["user_total_correct_cnt"] == some["right"]).all() and np.allclose(some["user_total_acc"], some["right"] / some["count"])
    assert both.loc[both["count"] == 0, ["user_total_correct_cnt", "user_total_acc"]].isna().all().all()
    assert both["KnowledgeTag"].equals(both["tag"].astype(float)) and both["int_KnowledgeTag"].equals(both["KnowledgeTag"])
    assert both["answer"].equals(both["answer_log"]) and both.loc[both["source"] == "score", "answer"].isna().sum() == logs.loc[logs["source"] == "score", "user_id"].nunique()
