"""Edge rows, top-k and seeded samples, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.operators import ordered as O


def last_rows(log: DataFrame, last: bool = True) -> DataFrame:
    """Each learner's last (or first) row in (ts, row_id) order, all columns kept.

    ``max_by`` combines map-side, so a heavy learner is reduced in many tasks.
    """
    return O.first_last(log, ["user_id"], last=last).select(*log.columns)


def per_user(log: DataFrame) -> DataFrame:
    """rows and accuracy (mean answer) per learner; ``log`` has each row once."""
    return log.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.avg("answer").alias("accuracy"))


def top_users(users: DataFrame, k: int = 9) -> DataFrame:
    """The ``k`` learners with the most rows (ties by user_id); a top-k limit."""
    w = Window.orderBy(F.desc("rows"), "user_id")
    # Spark plans orderBy + limit as a per-partition top-k followed by a merge of k rows.
    top = users.orderBy(F.desc("rows"), "user_id").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "rows")


def median_users(users: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """Learners at 0-based ranks N div 2 - k/2 .. N div 2 + k/2 - 1 by (metric, user_id)."""
    n = users.count()
    lo, hi = n // 2 - k // 2, n // 2 + (k - k // 2) - 1
    ranked = O.global_rank(users.where(F.col(metric).isNotNull()), [metric, "user_id"],
                           _metric_bucket(users, metric), "rank")
    return (ranked.where(F.col("rank").between(lo, hi))
                  .select(F.lit(metric).alias("metric"), "rank", "user_id", F.col(metric).cast("double").alias("value")))


def _metric_bucket(df: DataFrame, col: str):
    return O.value_buckets(df, col, n=64)


def sample_rows(log: DataFrame, n: int = 1000, seed: int = 1997) -> DataFrame:
    """``n`` distinct rows chosen uniformly without replacement, fixed by ``seed``.

    Rows are ordered by a seeded hash of ``row_id`` and the first ``n`` kept:
    every row is equally likely and the same seed gives the same rows. The
    limit is the feature; Spark runs it as a distributed top-k.
    """
    keyed = log.dropDuplicates(["row_id"]).withColumn("_h", O.seeded_hash("row_id", seed))
    return keyed.orderBy("_h").limit(n).drop("_h")
