"""Profiles of answer and content logs: the tables behind the usual EDA plots.

Each profile is one or a few aggregations with partial (map-side) combine,
so heavy keys never gather in one task. Only the small result reaches the
driver, and only when a job collects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.functions.scalars import category
from learnlog.operators import ordered as O

NUMERIC = ("user_id", "answer", "tag")
TEXT = ("item_id", "test_id")


def quartiles(log: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """``column, p25, p50, p75``: exact, interpolated linearly between ranks.

    Rows are counted per value, and the values' running totals tell which ones
    hold the ranks next to each quartile. Totals are taken per range of values,
    so no task sees all values of a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in numeric])
    values = O.shared(log.select(F.explode(pairs).alias("p")).where(F.col("p.value").isNotNull()).groupBy("p.column", "p.value").agg(F.count(F.lit(1)).alias("n")))
    upto = O.global_running_sum(values, ["value"], O.value_buckets(values, "value"), "n", "upto", partition=["column"])
    upto = upto.join(F.broadcast(values.groupBy("column").agg(F.sum("n").alias("total"))), "column")
    spots = {f"p{round(100 * p)}": (F.col("total") - 1) * p for p in (0.25, 0.5, 0.75)}
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    ranks = upto.groupBy("column").agg(F.first("total").alias("total"), *[at(F.floor(s)).alias(f"{p}_low") for p, s in spots.items()],
                                       *[at(F.ceil(s)).alias(f"{p}_high") for p, s in spots.items()])
    between = lambda p, s: F.col(f"{p}_low") + (s - F.floor(s)) * (F.col(f"{p}_high") - F.col(f"{p}_low"))
    return ranks.select("column", *[between(p, s).alias(p) for p, s in spots.items()])


def describe(log: DataFrame, numeric: Sequence[str] = NUMERIC, text: Sequence[str] = TEXT) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numbers;
    count, distinct, most frequent value and its count for text."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    # At most one row per column.
    quarters = {r["column"]: r for r in quartiles(log, numeric).collect()}
    nums = log.agg(*aggs).select("*", *[F.lit(quarters[c][q] if c in quarters else None).cast("double").alias(f"{c}__{q}") for c in numeric for q in ("p25", "p50", "p75")])
    rows = [nums.select(F.lit(c).alias("column"),
                        F.col(f"{c}__count").cast("long").alias("count"),
                        *[F.col(f"{c}__{s}").alias(s) for s in ("mean", "stddev", "min", "p25", "p50", "p75", "max")],
                        F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"),
                        F.lit(None).cast("long").alias("top_count")) for c in numeric]
    for c in text:
        freq = log.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        # Most frequent value, ties to the smallest text: the least (-count, value).
        top = freq.agg(F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
                       F.min(F.struct(F.negative("_n").alias("m"), F.col(c).alias("v"))).alias("_best"))
        rows.append(top.select(
            F.lit(c).alias("column"), F.col("count").cast("long"),
            *[F.lit(None).cast("double").alias(s) for s in ("mean", "stddev", "min", "p25", "p50", "p75", "max")],
            F.col("distinct").cast("long"), F.col("_best.v").alias("top"),
            F.negative(F.col("_best.m")).cast("long").alias("top_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def overview(log: DataFrame, source: str) -> DataFrame:
    """Rows, distinct learners, items, tests and tags, accuracy on labeled rows,
    and target rows (answer -1), for a raw log with each row once."""
    return log.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"), F.count_distinct("test_id").alias("tests"),
        F.count_distinct("tag").alias("tags"),
        F.avg(F.when(F.col("answer").isin(0, 1), F.col("answer"))).alias("accuracy"),
        F.count_if(F.col("answer") == -1).alias("target_rows"),
    ).select(F.lit(source).alias("source"), "*")


def null_report(log: DataFrame, scopes: dict[str, DataFrame]) -> DataFrame:
    """Missing counts per (scope, column), listing only non-zero counts."""
    parts = []
    for scope, df in scopes.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in log.columns])
        parts.append(agg.unpivot("_rows", list(log.columns), "column", "nulls")
                        .select(F.lit(scope).alias("scope"), "column", F.col("_rows").alias("rows"), "nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("nulls") > 0)


def id_audit(log: DataFrame) -> DataFrame:
    """Distinct values of each id segment and rows whose item and test ids agree."""
    agree = F.substring("item_id", 2, 6) == F.concat(F.substring("test_id", 2, 3), F.substring("test_id", 8, 3))
    a = log.agg(
        F.count_distinct(category()).alias("categories"),
        F.count_distinct(F.substring("test_id", 8, 3)).alias("test_serials"),
        F.count_distinct(F.substring("item_id", 8, 3)).alias("item_numbers"),
        F.count_distinct("test_id").alias("tests"), F.count_distinct("item_id").alias("items"),
        F.count_if(agree).alias("rows_agree"), F.count_if(~agree | agree.isNull()).alias("rows_disagree"))
    names = ["categories", "test_serials", "item_numbers", "tests", "items", "rows_agree", "rows_disagree"]
    return a.unpivot([], names, "metric", "value").select("metric", F.col("value").cast("long"))


def group_profile(log: DataFrame) -> DataFrame:
    """Rows and accuracy per learner, item, test, tag and category, in one scan.

    One ``GROUPING SETS`` aggregation over the five keys.
    """
    keyed = log.select(F.col("user_id").cast("string").alias("user"), F.col("item_id").alias("item"),
                       F.col("test_id").alias("test"), F.col("tag").cast("string").alias("tag"),
                       category().alias("category"), "answer")
    keyed.createOrReplaceTempView("_profile_rows")
    g = log.sparkSession.sql("""
        SELECT user, item, test, tag, category, GROUPING_ID(user, item, test, tag, category) AS gid,
               COUNT(1) AS rows, AVG(answer) AS accuracy
        FROM _profile_rows
        GROUP BY GROUPING SETS ((user), (item), (test), (tag), (category))""")
    kind = (F.when(F.col("gid") == 15, "user").when(F.col("gid") == 23, "item").when(F.col("gid") == 27, "test")
             .when(F.col("gid") == 29, "tag").otherwise("category"))
    key = F.coalesce("user", "item", "test", "tag", "category")
    out = g.select(kind.alias("kind"), key.alias("key"), "rows", "accuracy")
    return out.where(~((F.col("kind") == "tag") & F.col("key").isNull()))


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of ``col`` from its min to max (last bin closed), with the mean.

    A constant column puts every value in bin 1. All bins are present.
    """
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.avg(col).alias("mean"))
    x = F.col(col)
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.floor((x - F.col("lo")) / w) + 1, F.lit(bins)).cast("int"))
    counted = (O.with_scalars(values.where(x.isNotNull()), stats.select("lo", "hi"))
                     .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("users")))
    grid = O.with_scalars(values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), stats)
    lw = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counted, "bin", "left")
                .select("bin", (F.col("lo") + (F.col("bin") - 1) * lw).alias("lower"),
                        (F.col("lo") + F.col("bin") * lw).alias("upper"),
                        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "mean"))


def trend(groups: DataFrame, kind: str, x: str = "rows", y: str = "accuracy") -> DataFrame:
    """Pearson r and the least-squares line of y on x; NULL where undefined."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    s = groups.agg(F.count(F.lit(1)).alias("groups"), F.covar_samp(xd, yd).alias("_cov"),
                   F.stddev_samp(xd).alias("_sx"), F.stddev_samp(yd).alias("_sy"),
                   F.regr_slope(yd, xd).alias("_slope"), F.regr_intercept(yd, xd).alias("_icpt"))
    ok_x = F.col("_sx") > 0
    return s.select(F.lit(kind).alias("kind"), F.col("groups").cast("long"),
                    F.when(ok_x & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("r"),
                    F.when(ok_x, F.col("_slope")).alias("slope"), F.when(ok_x, F.col("_icpt")).alias("intercept"))


def totals_per_measure(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``measure, train_n, score_n``: values per log, with a row for measures without any."""
    named = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    found = counts.groupBy("measure").agg(F.sum("train").alias("train_n"), F.sum("score").alias("score_n"))
    return named.join(found, "measure", "left").select("measure", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("train_n", "score_n")])


def largest_gap(counts: DataFrame, measures: Sequence[str], bucket: Column) -> DataFrame:
    """How far two logs' distributions of numbers lie apart, per measure.

    ``counts`` has ``measure, value, train, score``: how often each log has the
    value. The distance is the largest difference, over all x, between the
    logs' shares of values up to x. ``bucket`` must not decrease with the value.
    """
    totals = totals_per_measure(counts, measures)
    # Whole numbers, so that equal distributions are exactly 0 apart.
    lead = F.col("train") * F.col("score_n").cast("decimal(18,0)") - F.col("score") * F.col("train_n").cast("decimal(18,0)")
    steps = O.global_running_sum(counts.join(F.broadcast(totals), "measure").withColumn("_lead", lead), ["value"], bucket, "_lead", "_gap", ["measure"])
    gaps = steps.groupBy("measure").agg(F.max(F.abs("_gap")).cast("double").alias("_gap"))
    both = F.col("train_n").cast("double") * F.col("score_n")
    return totals.join(gaps, "measure", "left").select("measure", "train_n", "score_n", F.try_divide("_gap", both).alias("distance"),
                                                       F.lit(None).cast("double").alias("unseen"))


def moved_share(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """How far two logs' distributions of categories lie apart, per measure.

    The distance is the share of values that would have to change for the logs
    to agree; ``unseen`` is the share of the second log's values that the
    first lacks.
    """
    totals = totals_per_measure(counts, measures)
    lead = F.col("train") * F.col("score_n").cast("decimal(18,0)") - F.col("score") * F.col("train_n").cast("decimal(18,0)")
    moved = counts.join(F.broadcast(totals), "measure").groupBy("measure").agg(
        F.sum(F.abs(lead)).cast("double").alias("_moved"), F.sum(F.when(F.col("train") == 0, F.col("score")).otherwise(0)).alias("_new"))
    both = F.col("train_n").cast("double") * F.col("score_n")
    return totals.join(moved, "measure", "left").select(
        "measure", "train_n", "score_n", F.try_divide("_moved", 2 * both).alias("distance"),
        F.when(both > 0, F.try_divide("_new", "score_n")).alias("unseen"))
