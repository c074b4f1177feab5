"""Feature pipelines agree, column by column, with the single-feature jobs that the oracles check."""

import math
import os

import pytest
from pyspark.sql import functions as F

from learnlog.plans import answer_features as AF
from learnlog.plans import pipelines as PL
from learnlog.sources.tables import answer_log, scoring_log
from tests.conftest import data_root

# wide column -> (job, column of that job)
SAME = {
    "prior_count": (AF.user_history_table, "prior_count"), "prior_right": (AF.user_history_table, "prior_right"),
    "prior_acc": (AF.user_history_table, "prior_acc"), "k": (AF.user_test_history_table, "k"),
    "k_acc": (AF.user_test_history_table, "k_acc"), "attempt": (AF.attempts_table, "attempt"),
    "pos": (AF.attempts_table, "pos"), "attempt_right": (AF.attempt_history_table, "attempt_right"),
    "attempt_acc": (AF.attempt_history_table, "attempt_acc"), "right": (AF.attempt_tally_table, "right"),
    "wrong": (AF.attempt_tally_table, "wrong"), "rate": (AF.attempt_tally_table, "rate"),
    "right_run": (AF.streaks_table, "right_run"), "wrong_run": (AF.streaks_table, "wrong_run"),
    "clock": (AF.sitting_clock_table, "clock"), "clock_mean": (AF.sitting_clock_table, "clock_mean"),
    "time": (AF.solve_time_by_user_table, "time"),
}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def wide(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return {r["row_id"]: r for r in PL.wide_features_table(spark, folder).collect()}


@pytest.mark.parametrize("column", sorted(SAME))
def test_wide_column_matches_job(spark, wide, column):
    job, col = SAME[column]
    other = {r["row_id"]: r[col] for r in job(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert set(other) == set(wide)
    bad = [k for k in other if not _same(other[k], wide[k][column])]
    assert not bad, bad[:5]


def test_wide_has_one_row_per_row_id(wide):
    assert len(wide) == len(set(wide))
    assert len(PL.WIDE_COLUMNS) == 37


TIMING_SAME = {
    "since_start": (AF.time_since_attempt_start_table, "since_start"),
    "solve_time": (AF.solve_time_by_attempt_table, "time"),
    "attempt": (AF.attempts_table, "attempt"),
    "n": (AF.attempts_table, "n"),
}


@pytest.fixture(scope="module")
def timing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return {r["row_id"]: r for r in PL.timing_features_table(spark, folder).collect()}


@pytest.mark.parametrize("column", sorted(TIMING_SAME))
def test_timing_column_matches_job(spark, timing, column):
    job, col = TIMING_SAME[column]
    other = {r["row_id"]: r[col] for r in job(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert set(other) == set(timing)
    bad = [k for k in other if not _same(other[k], timing[k][column])]
    assert not bad, bad[:5]


def test_timing_pass_gap_matches_job(spark, timing):
    gaps = {(r["user_id"], r["test_id"], r["attempt"]): r["gap"]
            for r in AF.gap_between_attempts_table(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert all(gaps[(r["user_id"], r["test_id"], r["attempt"])] == r["pass_gap"] for r in timing.values())


def test_sequence_features_shapes(spark):
    seqs = PL.sequence_features_table(spark, os.path.join(data_root(), "sf0.001"), max_len=20).collect()
    assert seqs
    for r in seqs:
        real = sum(r["mask"])
        assert real == min(r["length"], 20) and len(r["mask"]) == 20
        for c in ("problem_onehot", "attempt_onehot", "time_onehot"):
            assert len(r[c]) == 20
            assert all(len(v) == len(seqs[0][c][0]) for v in r[c])
            # One class per real step, none on padding.
            assert [sum(v) for v in r[c]] == r["mask"]


def test_one_scoring_learner_is_read_like_all_of_them(spark):
    folder = os.path.join(data_root(), "sf0.001")
    train, score = answer_log(spark, folder), scoring_log(spark, folder)
    classes = PL.fit_step_classes(PL.sequence_steps(train, train, augment=False))
    # Made-up rows of a pass and a problem number that training never saw.
    learner = score.where("answer IS NOT NULL").agg(F.min("user_id")).first()[0]
    score = score.withColumn("item_id", F.when(F.col("row_id") % 7 == 0, F.concat(F.substring("item_id", 1, 7), F.lit("999"))).otherwise(F.col("item_id")))
    whole = PL.padded_steps(PL.sequence_steps(score, train, augment=False), classes, 30).where(F.col("user_id") == learner).first()
    alone = PL.padded_steps(PL.sequence_steps(score.where(F.col("user_id") == learner), train, augment=False), classes, 30).first()
    assert alone == whole
    assert any(v[-1] for v in whole["problem_onehot"]) and [sum(v) for v in whole["problem_onehot"]] == whole["mask"]


def test_wide_item_level_matches_job(spark, wide):
    levels = {r["item_id"]: r["level"] for r in AF.item_level_table(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert levels
    item_of = {r["row_id"]: r["item_id"] for r in answer_log(spark, os.path.join(data_root(), "sf0.001")).collect()}
    bad = [k for k, r in wide.items() if not _same(levels.get(item_of[k]), r["level"])]
    assert not bad, bad[:5]
