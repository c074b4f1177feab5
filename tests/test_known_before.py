"""Statistics before each answer, effects of lectures and distances between logs, on rows made up here."""

from datetime import datetime, timedelta

import pytest

from learnlog.operators.content import lecture_effect
from learnlog.plans.summaries import log_shift_table
from learnlog.sources import schemas

START = datetime(2020, 1, 1)


def answers(spark, rows):
    """Rows of (row_id, user_id, item_id, answer, seconds, tag), all of one test."""
    return spark.createDataFrame([(r, u, i, "A010000001", a, START + timedelta(seconds=s), t) for r, u, i, a, s, t in rows], schemas.ANSWER_LOG)


@pytest.mark.parametrize("width", [1, 6 * 3600 * 1000])
def test_answers_before_and_after_a_lecture(spark, width):
    def event(row_id, user, time, content, kind, right):
        return row_id, time, user, content, kind, 0, 0, right, None, None

    log = [event(0, 1, 0, 10, 0, 0), event(1, 1, 5, 500, 1, -1), event(2, 1, 5, 10, 0, 1), event(3, 1, 9, 11, 0, 1),
           event(4, 1, 9, 500, 1, -1), event(5, 1, 10, 12, 0, 1), event(6, 1, 11, 501, 1, -1), event(7, 2, 3, 501, 1, -1), event(8, 3, 0, 10, 0, 1)]
    content = spark.createDataFrame([*log, log[2], log[1]], schemas.CONTENT_LOG)
    questions = spark.createDataFrame([(10, 0, 0, 1, "1 4"), (11, 0, 0, 1, "12 31"), (12, 0, 0, 1, None)], schemas.QUESTIONS)
    lectures = spark.createDataFrame([(500, 1, 1, "concept"), (501, 4, 1, "concept"), (502, 31, 1, "concept")], schemas.LECTURES)
    got = {r.lecture_id: tuple(r)[1:] for r in lecture_effect(content, questions, lectures, width).collect()}
    assert got == {500: (1, 1, 1, 0, 1, 1, 1.0), 501: (4, 2, 2, 1, 0, 0, None), 502: (31, 0, 0, 0, 0, 0, None)}


def test_distance_between_logs(spark, scratch):
    rows = [(0, 1, "x", 1, 0, None), (1, 1, "y", 0, 10, None), (2, 2, "x", 1, 0, None)]
    answers(spark, [*rows, rows[0]]).write.parquet(f"{scratch}/answer_log.parquet")
    answers(spark, rows).write.parquet(f"{scratch}/same/scoring_log.parquet")
    answers(spark, [(0, 1, "z", -1, 0, 3), (1, 1, "x", -1, 4, 3)]).write.parquet(f"{scratch}/other/scoring_log.parquet")
    answers(spark, []).write.parquet(f"{scratch}/none/scoring_log.parquet")
    got = {}
    for name in ("same", "other", "none"):
        spark.read.parquet(f"{scratch}/answer_log.parquet").write.parquet(f"{scratch}/{name}/answer_log.parquet")
        got[name] = {r.measure: tuple(r)[1:] for r in log_shift_table(spark, f"{scratch}/{name}").collect()}
    assert {m: r[2] for m, r in got["same"].items()} == {"rows": 0, "accuracy": 0, "elapsed": 0, "item": 0, "test": 0, "tag": None, "category": 0}
    assert got["other"]["rows"] == (2, 1, 0.5, None) and got["other"]["accuracy"] == (2, 0, None, None)
    # Gaps are 0, 10 and 0 seconds against 0 and 4.
    assert got["other"]["elapsed"] == (3, 2, pytest.approx(1 / 3), None)
    assert got["other"]["item"] == (3, 2, pytest.approx(0.5), 0.5) and got["other"]["tag"] == (0, 2, None, None)
    assert all(r[1:] == (0, None, None) for r in got["none"].values())
