"""Ensembling jobs over the per-fold predictions and validation scores of model runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.operators import ensemble as N
from learnlog.session import run_dir
from learnlog.sources import sinks
from learnlog.sources.tables import read_table


def _preds(spark, folder):
    return read_table(spark, folder, "fold_predictions")


def _scores(spark, folder):
    return read_table(spark, folder, "run_scores")


def confidence_histogram_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.confidence_histogram(_preds(spark, folder))


def run_score_summary_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-fold scores and per-run means, also written as JSON lines, one folder per run."""
    summary = N.run_score_summary(_scores(spark, folder))
    path = run_dir(spark, "run_score_summary", out_dir)
    summary.write.mode("errorifexists").partitionBy("run").json(path)
    return summary


def ensemble_submission_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Soft vote per run; writes one ``id,prediction`` CSV per run and the learners with missing folds."""
    preds = _preds(spark, folder)
    out = N.submission_ids(N.run_means(preds)).select(
        "run", "id", "user_id", "prediction", F.col("n_folds").cast("long")).persist()
    base = run_dir(spark, "ensemble_submission", out_dir)
    N.incomplete_learners(preds).write.mode("errorifexists").parquet(os.path.join(base, "incomplete"))
    for (run,) in out.select("run").distinct().collect():
        sinks.write_predictions(out.where(F.col("run") == run), os.path.join(base, f"run={run}"))
    return out


def weighted_vote_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.weighted_vote(_preds(spark, folder), _scores(spark, folder))


def hard_vote_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.hard_vote(_preds(spark, folder))


def compare_predictions_table(spark: SparkSession, folder: str) -> DataFrame:
    return N.compare_predictions(_preds(spark, folder), _scores(spark, folder))


def pseudo_label_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                       confidence: float = 0.9) -> DataFrame:
    """Confidently labeled target rows, also appended to the training log as a new table."""
    targets = read_table(spark, folder, "scoring_log").where(F.col("answer") == -1).dropDuplicates(["row_id"])
    labeled = N.pseudo_label(targets, _preds(spark, folder), confidence)
    path = run_dir(spark, "pseudo_label", out_dir)
    read_table(spark, folder, "answer_log").unionByName(labeled).write.mode("errorifexists").parquet(path)
    return labeled
