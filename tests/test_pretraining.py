"""Training windows over the content log, against windows cut from each learner's whole history."""

import os

import pytest

from learnlog.plans.pipelines import pretrain_samples
from learnlog.sources.tables import read_catalog, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return read_table(spark, folder, "content_log"), read_table(spark, folder, "questions")


def pad(values):
    values = [int(v) for v in values[-20:]]
    return [0] * (20 - len(values)) + values


@pytest.mark.parametrize("width", [6 * 3600 * 1000, 1])
def test_windows_run_on_over_blocks(spark, scratch, tables, width):
    log, questions = tables
    # A question that the catalog lacks has no tags.
    questions = questions.where("question_id % 50 <> 3")
    got = {r.row_id: r for r in pretrain_samples(log, questions, out_dir=scratch, width=width).collect()}
    vocab = next(os.scandir(os.path.join(scratch, "pretrain_vocab"))).path
    ids = {(r.column, r.value): r.id for r in spark.read.parquet(vocab).collect()}
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > 0
    tags = {r.question_id: r.tags for r in questions.collect()}
    events = log.where("content_type_id = 0").dropDuplicates(["row_id"]).toPandas().sort_values(["user_id", "timestamp", "row_id"])
    assert set(got) == set(events["row_id"])
    for _, own in events.groupby("user_id"):
        content = [ids["content_id", str(c)] for c in own["content_id"]]
        container = [ids["task_container_id", str(c)] for c in own["task_container_id"]]
        sets = [ids.get(("tags", tags.get(c)), 0) for c in own["content_id"]]
        assert len({got[i].split for i in own["row_id"]}) == 1
        for i, row_id in enumerate(own["row_id"].tolist(), 1):
            r = got[row_id]
            assert (r.content, r.container, r.tags) == (pad(content[:i]), pad(container[:i]), pad(sets[:i]))
            assert (r.answer, r.mask) == (pad(own["answered_correctly"].tolist()[:i]), pad([1] * min(i, 20)))
    learners = {r.user_id: r.split for r in got.values()}
    assert list(learners.values()).count("train") == 7 * len(learners) // 10


def test_catalog_from_csv_is_the_same(spark, scratch, tables):
    # Made-up tag texts with characters that CSV treats specially.
    odd = spark.createDataFrame([(-1, 0, 0, 1, ' 1 "2", 3 '), (-2, 0, 0, 1, None), (-3, None, 0, 1, "")], tables[1].schema)
    catalog = tables[1].union(odd)
    catalog.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/questions")
    read = read_catalog(spark, f"{scratch}/questions", "questions", "csv")
    assert read.dtypes == catalog.dtypes
    assert sorted(map(repr, read.collect())) == sorted(map(repr, catalog.collect()))
