"""Per-answer feature tables over the training log, one job per feature family.

Each job reads ``answer_log``, keeps each ``row_id`` once, places rows by
learner and time block (see :mod:`learnlog.operators.ordered`) and returns
one row per ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.scalars import parse_ids, rate_bucket, time_bucket
from learnlog.operators import history as H
from learnlog.operators import ordered as O
from learnlog.operators import timing as T
from learnlog.sources.tables import answer_log


def _log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The log in order, with only ``columns`` beside row, learner and time."""
    return H.prepare(answer_log(spark, folder).select("row_id", "user_id", "ts", *columns))


def _passes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return H.attempts(_log(spark, folder, "test_id", *columns), H.test_sizes(answer_log(spark, folder)))


def user_history_table(spark: SparkSession, folder: str) -> DataFrame:
    d = H.user_history(_log(spark, folder, "answer"))
    return d.select("row_id", "user_id", "prior_count", "prior_right", "prior_acc")


def user_test_history_table(spark: SparkSession, folder: str) -> DataFrame:
    d = H.user_test_history(_log(spark, folder, "test_id", "answer"))
    return d.select("row_id", "k", "k_right", "k_acc")


def attempts_table(spark: SparkSession, folder: str) -> DataFrame:
    return _passes(spark, folder).select("row_id", "n", "attempt", "pos")


def attempt_history_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.attempt_history(_passes(spark, folder, "answer")).select("row_id", "attempt_right", "attempt_acc")


def attempt_tally_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.attempt_tally(_passes(spark, folder, "answer")).select("row_id", "right", "wrong", "rate")


def streaks_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.streaks(_passes(spark, folder, "answer")).select("row_id", "right_run", "wrong_run")


def run_accuracy_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_accuracy(_log(spark, folder, "test_id", "answer")).select("row_id", "run_acc")


def weighted_score_table(spark: SparkSession, folder: str) -> DataFrame:
    d = _log(spark, folder, "item_id", "answer")
    return H.weighted_score(d, H.item_means(d)).select("row_id", "score")


def learning_curve_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.learning_curve(_log(spark, folder, "answer")).select("row_id", "user_id", "rows_so_far", "acc_so_far")


def rolling_accuracy_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.rolling_accuracy(_log(spark, folder, "answer")).select("row_id", "acc_70", "acc_100", "acc_120")


def lag_features_table(spark: SparkSession, folder: str) -> DataFrame:
    d = H.lag_features(_log(spark, folder, "answer"))
    return d.select("row_id", *[f"answer_shift{k}" for k in (1, 2, 3, 4)])


def sittings_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.sittings(_passes(spark, folder)).select("row_id", "open", "sitting")


def solve_time_by_sitting_table(spark: SparkSession, folder: str) -> DataFrame:
    d = T.solve_time_by_sitting(H.sittings(_passes(spark, folder)))
    return d.select("row_id", "time")


def sitting_clock_table(spark: SparkSession, folder: str) -> DataFrame:
    d = T.sitting_clock(H.sittings(_passes(spark, folder)))
    return d.select("row_id", "t", "clock", "clock_mean", "sitting_total")


def solve_time_by_user_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.solve_time_by_user(_log(spark, folder)).select("row_id", "time")


def solve_time_by_test_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.solve_time_by_test(_log(spark, folder, "test_id")).select("row_id", "time")


def solve_time_by_attempt_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.solve_time_by_attempt(_passes(spark, folder)).select("row_id", "time")


def time_since_attempt_start_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.time_since_attempt_start(_passes(spark, folder)).select("row_id", "since_start")


def time_since_previous_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.time_since_previous(_log(spark, folder)).select("row_id", "elapsed")


def attempt_duration_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.pass_table(_passes(spark, folder)).select("user_id", "test_id", "attempt", "rows", "duration")


def mean_attempt_duration_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.mean_attempt_duration(T.pass_table(_passes(spark, folder)))


def mean_solve_time_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.mean_solve_time(T.solve_time_by_attempt(_passes(spark, folder, "item_id")))


def gap_between_attempts_table(spark: SparkSession, folder: str) -> DataFrame:
    g = T.gap_between_attempts(T.pass_table(_passes(spark, folder)))
    return g.select("user_id", "test_id", "attempt", "start_sec", "end_sec", "gap")


def item_level_table(spark: SparkSession, folder: str) -> DataFrame:
    return T.item_level(T.solve_time_by_user(_log(spark, folder, "item_id", "answer")))


def time_buckets_table(spark: SparkSession, folder: str) -> DataFrame:
    d = T.solve_time_by_user(_log(spark, folder))
    t = F.col("time")
    return d.select("row_id", time_bucket(t).alias("time_class"),
                    F.when((t >= 0) & (t < 310), F.floor(t / 10)).cast("int").alias("time_bin"))


def rate_buckets_table(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder, "item_id", "answer")
    d = H.user_history(log).join(F.broadcast(O.kept(H.item_means(log))), "item_id", "left")
    return d.select("row_id", rate_bucket("item_mean").alias("item_bucket"),
                    rate_bucket("prior_acc").alias("acc_bucket"))


def parse_ids_table(spark: SparkSession, folder: str) -> DataFrame:
    d = parse_ids(answer_log(spark, folder).select("row_id", "item_id", "test_id").distinct())
    return d.select("row_id", "problem_number", "test_pre", "test_post", "category", "test_total_id")


__all__ = [n for n in dir() if n.endswith("_table")]
