"""Combining per-fold predictions of several model runs.

``preds`` tables have ``(run, fold, user_id, prediction)``; a NULL prediction
is a failed write and is skipped by every combination. ``scores`` tables
have ``(run, fold, auc, acc)``, the validation results of each run and fold.
All combinations are grouped aggregations; the only ordering (submission
ids) is a bucketed rank, so no step sorts a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.functions.scalars import cut
from learnlog.operators import ordered as O

# Right-closed confidence bins: edges and their labels (low, middle, high).
CONFIDENCE_EDGES = [-0.0001, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.001]
CONFIDENCE_LABELS = ["l0", "l1", "l2", "l3", "m4", "m5", "m6", "h7", "h8", "h9"]


def run_means(preds: DataFrame) -> DataFrame:
    """Soft vote per run: ``(run, user_id, prediction, n_folds)`` over non-NULL predictions."""
    return preds.groupBy("run", "user_id").agg(F.avg("prediction").alias("prediction"),
                                               F.count("prediction").alias("n_folds"))


def submission_ids(means: DataFrame) -> DataFrame:
    """Add ``id``: the 0-based position of ``user_id`` among the run's learners."""
    bucket = O.value_buckets(means, "user_id", n=64)
    return O.global_rank(means, ["user_id"], bucket, "id", partition=["run"])


def incomplete_learners(preds: DataFrame) -> DataFrame:
    """Learners whose rows in a run do not cover each of the run's folds exactly once."""
    folds = preds.groupBy("run").agg(F.count_distinct("fold").alias("folds"))
    per = preds.groupBy("run", "user_id").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("fold").alias("distinct_folds"))
    return (per.join(folds, "run")
               .where((F.col("rows") != F.col("folds")) | (F.col("distinct_folds") != F.col("folds")))
               .select("run", "user_id", "rows", "folds"))


def confidence_histogram(preds: DataFrame) -> DataFrame:
    """Learners per run in each confidence bin, empty bins included.

    One aggregation counts every bin per run; an unpivot turns the counts
    into rows, so empty bins need no grid of all runs and bins.
    """
    # A run whose predictions are all NULL keeps its ten bins, all empty.
    means = run_means(preds)
    binned = means.withColumn("_bin", cut("prediction", CONFIDENCE_EDGES, CONFIDENCE_LABELS, right=True))
    counts = binned.groupBy("run").agg(*[F.count_if(F.col("prediction").isNotNull() & (F.col("_bin") == b)).alias(b) for b in CONFIDENCE_LABELS])
    return (counts.unpivot("run", CONFIDENCE_LABELS, "bin", "count")
                  .select("run", "bin", F.col("count").cast("long")))


def run_score_summary(scores: DataFrame) -> DataFrame:
    """Each (run, fold) score and, per run, a row with fold NULL holding the unweighted means."""
    per_fold = scores.select("run", "fold", "auc", "acc")
    means = scores.groupBy("run").agg(F.avg("auc").alias("auc"), F.avg("acc").alias("acc")) \
                  .select("run", F.lit(None).cast("int").alias("fold"), "auc", "acc")
    return per_fold.unionByName(means)


def weighted_vote(preds: DataFrame, scores: DataFrame) -> DataFrame:
    """Per learner, predictions weighted by their (run, fold) validation AUC.

    The score table has one row per (run, fold), so the join does not grow
    the prediction rows.
    """
    w = scores.select("run", "fold", F.col("auc").alias("_w"))
    kept = preds.join(w, ["run", "fold"], "left").withColumn(
        "_keep", F.col("prediction").isNotNull() & F.col("_w").isNotNull())
    return preds.select("user_id").distinct().join(
        kept.groupBy("user_id").agg(
            F.sum(F.when(F.col("_keep"), F.col("_w") * F.col("prediction"))).alias("_num"),
            F.sum(F.when(F.col("_keep"), F.col("_w"))).alias("_den"),
            F.count_if(F.col("_keep")).alias("rows")), "user_id", "left"
    ).select("user_id", F.try_divide(F.col("_num"), F.col("_den")).alias("prediction"),
             F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def hard_vote(preds: DataFrame) -> DataFrame:
    """Majority of ``prediction >= 0.5`` per learner; the mean breaks ties."""
    g = preds.groupBy("user_id").agg(F.count_if(F.col("prediction") >= 0.5).alias("votes"),
                                     F.count("prediction").alias("n"), F.avg("prediction").alias("mean"))
    against = F.col("n") - F.col("votes")
    label = (F.when(F.col("n") == 0, F.lit(None))
              .when(F.col("votes") > against, 1).when(F.col("votes") < against, 0)
              .when(F.col("mean") >= 0.5, 1).otherwise(0))
    return g.select("user_id", F.col("votes").cast("long"), F.col("n").cast("long"), "mean",
                    label.cast("int").alias("label"))


def best_run(scores: DataFrame) -> DataFrame:
    """The run with the highest mean fold AUC (ties: smallest name), as a one-row table."""
    means = scores.groupBy("run").agg(F.avg("auc").alias("_mean_auc"))
    return means.agg(F.min_by("run", F.struct(F.negative("_mean_auc"), F.col("run"))).alias("best"))


def compare_predictions(preds: DataFrame, scores: DataFrame) -> DataFrame:
    """Agreement and mean absolute difference of each run's soft vote with the best run's."""
    best = best_run(scores).first()["best"]
    means = run_means(preds).where(F.col("prediction").isNotNull())
    ref = means.where(F.col("run") == F.lit(best)).select("user_id", F.col("prediction").alias("_ref"))
    paired = means.join(ref, "user_id")
    agree = ((F.col("prediction") >= 0.5) == (F.col("_ref") >= 0.5)).cast("double")
    stats = paired.groupBy("run").agg(F.count(F.lit(1)).alias("users"), F.avg(agree).alias("agreement"),
                                      F.avg(F.abs(F.col("prediction") - F.col("_ref"))).alias("mad"))
    runs = preds.select("run").distinct()
    return runs.join(stats, "run", "left").select(
        "run", (F.col("run") == F.lit(best)).alias("is_best"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "agreement", "mad")


def pseudo_label(targets: DataFrame, preds: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Label target rows whose learner's mean prediction is confident.

    1 when the score is at least ``confidence``, 0 when at most
    ``1 - confidence``; other rows are left out.
    """
    score = preds.groupBy("user_id").agg(F.avg("prediction").alias("_score"))
    label = (F.when(F.col("_score") >= confidence, 1)
              .when(F.col("_score") <= 1 - confidence, 0))
    out = targets.join(score, "user_id").withColumn("answer", label.cast("int"))
    return out.where(F.col("answer").isNotNull()).select(*targets.columns)
