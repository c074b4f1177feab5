"""Profiling, fitted-statistic and catalog jobs over the answer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.functions.scalars import category, rate_bucket
from learnlog.operators import history as H
from learnlog.operators import ordered as O
from learnlog.operators import ordering as R
from learnlog.operators import profile as P
from learnlog.operators import stats as S
from learnlog.operators import timing as T
from learnlog.session import run_dir
from learnlog.sources import sinks
from learnlog.sources.tables import answer_log, read_table


KEYS = ("user_id", "item_id", "test_id", "tag")


def _once(spark, folder, *columns, name="answer_log"):
    """Each row once, with ``columns`` only: copies share their row_id, so the others need not be read."""
    log = read_table(spark, folder, name)
    return (log.select("row_id", *columns) if columns else log).distinct()


def test_sizes_table(spark: SparkSession, folder: str) -> DataFrame:
    return H.test_sizes(answer_log(spark, folder))


def fit_target_stats_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit mean/sum/count per item, test, tag and learner and store the table for scoring."""
    fitted = S.target_stats(_once(spark, folder, *KEYS, "answer"))
    path = sinks.save_fitted(fitted, run_dir(spark, "target_stats", out_dir))
    return sinks.load_fitted(spark, path)


def category_signature_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.category_signature(answer_log(spark, folder))


def tests_with_gaps_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.tests_with_gaps(answer_log(spark, folder)).select("test_id", "max_item", "n_items")


def item_order_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.item_order(answer_log(spark, folder))


def distinct_pairs_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_pairs(answer_log(spark, folder), read_table(spark, folder, "scoring_log"))


def last_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_rows(_once(spark, folder))


def last_answer_stratum_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_rows(_once(spark, folder, "user_id", "answer", "ts")).select("user_id", F.col("answer").alias("last_answer"))


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe(_once(spark, folder, *KEYS, "answer"))


def overview_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.overview(_once(spark, folder, *KEYS, "answer"), "train").unionByName(
        P.overview(_once(spark, folder, *KEYS, "answer", name="scoring_log"), "score"))


def id_audit_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.id_audit(_once(spark, folder, "item_id", "test_id"))


def group_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.group_profile(_once(spark, folder, *KEYS, "answer"))


def categories_per_user_table(spark: SparkSession, folder: str) -> DataFrame:
    sig = S.category_signature(answer_log(spark, folder))
    return sig.groupBy("n_categories").agg(F.count(F.lit(1)).alias("users"))


def signature_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    sig = S.category_signature(answer_log(spark, folder))
    return sig.groupBy("signature").agg(F.count(F.lit(1)).alias("users"))


def histogram_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.histogram(R.per_user(_once(spark, folder, "user_id", "answer")), "accuracy", 20)


def volume_accuracy_trend_table(spark: SparkSession, folder: str) -> DataFrame:
    log = _once(spark, folder, "user_id", "tag", "answer")
    users = R.per_user(log)
    tags = log.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("rows"),
                                                                  F.avg("answer").alias("accuracy"))
    return P.trend(users, "user").unionByName(P.trend(tags, "tag"))


def volume_cohorts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy density (20 bins on [0, 1]) for learners at or above the mean row count, and below."""
    users = R.per_user(_once(spark, folder, "user_id", "answer"))
    mean_rows = users.agg(F.avg("rows").alias("_mean_rows"))
    tagged = O.with_scalars(users, mean_rows).withColumn(
        "cohort", F.when(F.col("rows") >= F.col("_mean_rows"), "high").otherwise("low"))
    # Bin i holds (i - 1) * 0.05 <= x < i * 0.05 with double edges; bin 20 also holds 1.
    tagged = tagged.withColumn("bin", rate_bucket("accuracy"))
    # One aggregation counts every (cohort, bin) cell, so empty cells and cohorts are kept.
    cells = [(c, i) for c in ("high", "low") for i in range(1, 21)]
    counts = tagged.agg(*[F.count_if((F.col("cohort") == c) & (F.col("bin") == i)).alias(f"{c}_{i}")
                          for c, i in cells],
                        *[F.count_if(F.col("cohort") == c).alias(f"_n_{c}") for c in ("high", "low")])
    long = counts.unpivot(["_n_high", "_n_low"], [f"{c}_{i}" for c, i in cells], "_cell", "users")
    cohort = F.split("_cell", "_")[0]
    n = F.when(cohort == "high", F.col("_n_high")).otherwise(F.col("_n_low"))
    return long.select(cohort.alias("cohort"), F.split("_cell", "_")[1].cast("int").alias("bin"),
                       F.col("users").cast("long").alias("users"),
                       F.coalesce(F.try_divide(F.col("users"), n * 0.05), F.lit(0.0)).alias("density"))


def accuracy_by_elapsed_table(spark: SparkSession, folder: str, min_rows: int = 100) -> DataFrame:
    d = T.time_since_previous(H.prepare(answer_log(spark, folder).select("row_id", "user_id", "ts", "answer")))
    # Each gap is seen more than min_rows times, so the table is small; it is read three times.
    g = O.kept(d.groupBy("elapsed").agg(F.count(F.lit(1)).alias("rows"), F.avg("answer").alias("accuracy"))
                .where(F.col("rows") > min_rows))
    top = g.agg(F.max("elapsed").alias("_top"))
    fit = (O.with_scalars(g, top).where(F.col("elapsed") < F.col("_top"))
            .agg(F.count(F.lit(1)).alias("_k"), F.regr_slope("accuracy", F.col("elapsed").cast("double")).alias("_s"),
                 F.stddev_samp(F.col("elapsed").cast("double")).alias("_sd")))
    slope = F.when((F.col("_k") >= 2) & (F.col("_sd") > 0), F.col("_s"))
    return O.with_scalars(g, fit).select("elapsed", "rows", "accuracy", slope.alias("slope"))


def target_coverage_table(spark: SparkSession, folder: str) -> DataFrame:
    train = _once(spark, folder, *KEYS, "answer")
    targets = _once(spark, folder, *KEYS, "answer", name="scoring_log").where(F.col("answer") == -1)

    def acc_on(col):
        keys = targets.where(F.col(col).isNotNull()).select(col).distinct()
        return train.join(keys, col, "left_semi").agg(F.avg("answer").alias(f"acc_{col}"))

    users = R.per_user(train).agg(F.min("accuracy").alias("min_user_acc"), F.avg("accuracy").alias("mean_user_acc"))
    out = acc_on("test_id").withColumnRenamed("acc_test_id", "acc_tests")
    for one in (acc_on("item_id").withColumnRenamed("acc_item_id", "acc_items"),
                acc_on("tag").withColumnRenamed("acc_tag", "acc_tags"), users):
        out = O.with_scalars(out, one)
    return out


def users_matching_targets_table(spark: SparkSession, folder: str) -> DataFrame:
    train = _once(spark, folder, "user_id", "test_id", "ts")
    tests = _once(spark, folder, "test_id", "answer", name="scoring_log").where(F.col("answer") == -1).select("test_id").distinct() \
        .withColumn("_target", F.lit(True))
    parts = []
    for edge, last in (("last", True), ("first", False)):
        e = R.last_rows(train, last=last).join(tests, "test_id", "left")
        parts.append(e.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("_target")).alias("matching"))
                      .select(F.lit(edge).alias("edge"), "users", "matching"))
    return parts[0].unionByName(parts[1])


def accuracy_by_volume_table(spark: SparkSession, folder: str) -> DataFrame:
    users = R.per_user(_once(spark, folder, "user_id", "answer"))
    return users.groupBy("rows").agg(F.count(F.lit(1)).alias("users"), F.avg("accuracy").alias("mean_accuracy"))


def top_users_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_users(R.per_user(_once(spark, folder, "user_id", "answer")), 9)


def median_users_table(spark: SparkSession, folder: str) -> DataFrame:
    users = R.per_user(_once(spark, folder, "user_id", "answer")).cache()
    return R.median_users(users, "rows").unionByName(R.median_users(users, "accuracy"))


def sample_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.sample_rows(answer_log(spark, folder), 1000, 1997)


def approx_describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) and gap quartiles (Greenwald-Khanna sketch)."""
    d = T._gap_free_next(H.prepare(answer_log(spark, folder)))
    pct = F.percentile_approx("gap", [0.25, 0.5, 0.75, 0.99], 10000)
    a = d.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", 0.02).alias("users"),
              F.approx_count_distinct("item_id", 0.02).alias("items"),
              F.approx_count_distinct("test_id", 0.02).alias("tests"), pct.alias("_q"))
    return a.select("rows", "users", "items", "tests",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["gap_p25", "gap_p50", "gap_p75", "gap_p99"])])



def first_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each learner's first answer row in time order, with all its columns."""
    return R.last_rows(_once(spark, folder), last=False)


def head_rows_table(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first and last ``n`` rows in learner and time order, to check a load by eye."""
    log = answer_log(spark, folder).dropDuplicates(["row_id"])
    order = ["user_id", "ts", "row_id"]
    # Two top-n selections of n rows each; only these are numbered.
    head = log.orderBy(*order).limit(n)
    tail = log.orderBy(*[F.desc(c) for c in order]).limit(n)
    both = head.withColumn("part", F.lit("head")).unionByName(tail.withColumn("part", F.lit("tail")))
    position = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return both.select("part", position.alias("position"), "row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag")


def log_shift_table(spark: SparkSession, folder: str) -> DataFrame:
    """How far the scoring log lies from the training log, to judge whether a model fitted on one suits the other.

    Numbers: rows and accuracy per learner, seconds since the previous row.
    Categories: item, test, tag and test category of each row. All are
    counted per value first, so later steps handle distinct values only.
    """
    numbers, categories = [], []
    for side, name in (("train", "answer_log"), ("score", "scoring_log")):
        log = _once(spark, folder, *KEYS, "answer", "ts", name=name)
        learners = log.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("rows"), F.avg(F.when(F.col("answer").isin(0, 1), F.col("answer"))).alias("accuracy"))
        # Copies are dropped while the log is placed, so these rows are shuffled once.
        elapsed = T.time_since_previous(H.prepare(read_table(spark, folder, name).select("row_id", "user_id", "ts")))
        values = learners.unpivot([], ["rows", "accuracy"], "measure", "value").unionByName(
            elapsed.select(F.lit("elapsed").alias("measure"), F.col("elapsed").cast("double").alias("value")))
        numbers.append(values.withColumn("side", F.lit(side)))
        keys = log.select(F.col("item_id").alias("item"), F.col("test_id").alias("test"), F.col("tag").cast("string").alias("tag"), category().alias("category"))
        categories.append(keys.unpivot([], keys.columns, "measure", "value").withColumn("side", F.lit(side)))

    def counted(parts):
        return O.shared(parts[0].unionByName(parts[1]).where("value IS NOT NULL").groupBy("measure", "value").agg(
            *[F.count_if(F.col("side") == side).alias(side) for side in ("train", "score")]))

    # At most 3,600 distinct gaps or 1,000 row counts share a bucket.
    bucket = F.floor(F.when(F.col("measure") == "accuracy", F.col("value") * 1000).when(F.col("measure") == "rows", F.col("value") / 1000).otherwise(F.col("value") / 3600))
    return P.largest_gap(counted(numbers), ["rows", "accuracy", "elapsed"], bucket).unionByName(
        P.moved_share(counted(categories), ["item", "test", "tag", "category"]))
