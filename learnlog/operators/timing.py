"""Solve-time features: gaps between a learner's answers, per learner, test,
pass and sitting, and the pass-level durations built from them.

``sec`` is the answer's time in whole seconds. A gap is the next row's
``sec`` minus this row's, within the named group; the group's last row has
no next row and takes the group's mean gap. Because ``sec`` never decreases
in a learner's order, a group's gaps sum to ``max(sec) - min(sec)``, so its
mean gap is ``(max - min) / (rows - 1)`` and needs no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.functions.scalars import cap
from learnlog.operators import ordered as O
from learnlog.operators.history import PASS, USER, USER_TEST


def time_since_previous(d: DataFrame, out: str = "elapsed") -> DataFrame:
    """Seconds since the learner's previous row; 0 on the first."""
    d = O.neighbors(d, USER, ["sec"], lags=(1,))
    return d.withColumn(out, F.coalesce(F.col("sec") - F.col("sec_lag1"), F.lit(0)).cast("long")).drop("sec_lag1")


def _gap_free_next(d: DataFrame) -> DataFrame:
    """gap: seconds to the learner's next row, NULL on the last."""
    d = O.neighbors(d, USER, ["sec"], leads=(1,))
    return d.withColumn("gap", F.col("sec_lead1") - F.col("sec")).drop("sec_lead1")


def _group_span(d: DataFrame, part: list[str]) -> DataFrame:
    return O.whole(d, part, [("_gmin", "min", F.col("sec")), ("_gmax", "max", F.col("sec")),
                             ("_gn", "count", F.col("sec"))])


def _gap_with_mean(d: DataFrame, part: list[str], out: str, limit: float | None) -> DataFrame:
    """Gap to the group's next row; the last row takes the mean gap.

    With ``limit``, gaps are capped before the mean is taken.
    """
    made = not (part == USER and "sec_lead1" in d.columns)
    if made:
        d = O.neighbors(d, part, ["sec"], leads=(1,))
    gap = (F.col("sec_lead1") - F.col("sec")).cast("double")
    if limit is None:
        d = _group_span(d, part)
        mean = F.when(F.col("_gn") > 1, (F.col("_gmax") - F.col("_gmin")) / (F.col("_gn") - 1))
        d = d.withColumn(out, F.coalesce(gap, mean)).drop("_gmin", "_gmax", "_gn")
    else:
        d = d.withColumn("_g", cap(gap, limit))
        d = O.whole(d, part, [("_gs", "sum", F.col("_g")), ("_gc", "count", F.col("_g"))])
        d = d.withColumn(out, F.coalesce(F.col("_g"), F.try_divide(F.col("_gs"), F.col("_gc")))).drop("_g", "_gs", "_gc")
    return d.drop("sec_lead1") if made else d


def solve_time_by_user(d: DataFrame, limit: float = 300, out: str = "time") -> DataFrame:
    """Gap to the learner's next row capped at ``limit``; the last row takes the mean."""
    return _gap_with_mean(d, USER, out, limit)


def solve_time_by_test(d: DataFrame, out: str = "time") -> DataFrame:
    """Uncapped gap to the next row of the same (learner, test), across retakes."""
    return _gap_with_mean(d, USER_TEST, out, None)


def solve_time_by_attempt(d: DataFrame, out: str = "time") -> DataFrame:
    """Uncapped gap to the next row of the same pass. Needs ``attempt``."""
    return _gap_with_mean(d, PASS, out, None)


def _sitting_gaps(d: DataFrame) -> DataFrame:
    """g: gap to the learner's next row while a pass is open, with the sitting's mean of g.

    Reuses a ``sec_lead1`` column (the learner's next ``sec``) when present.
    """
    made = "sec_lead1" not in d.columns
    if made:
        d = O.neighbors(d, USER, ["sec"], leads=(1,))
    d = d.withColumn("_g", F.when(F.col("open") > 0, F.col("sec_lead1") - F.col("sec")))
    d = O.whole(d, ["user_id", "sitting"], [("_gs", "sum", F.col("_g")), ("_gc", "count", F.col("_g"))], O.ORDER)
    d = d.withColumn("_gmean", F.try_divide(F.col("_gs").cast("double"), F.col("_gc"))).drop("_gs", "_gc")
    return d.drop("sec_lead1") if made else d


def solve_time_by_sitting(d: DataFrame, limit: int = 300, out: str = "time") -> DataFrame:
    """Gap while a pass is open, else the floor of the sitting's mean gap, else 0; capped last.

    Needs ``open`` and ``sitting`` from :func:`learnlog.operators.history.sittings`.
    """
    d = _sitting_gaps(d)
    t = F.coalesce(F.col("_g"), F.floor(F.col("_gmean")), F.lit(0)).cast("long")
    return d.withColumn(out, cap(t, limit).cast("long")).drop("_g", "_gmean")


def sitting_clock(d: DataFrame) -> DataFrame:
    """t (uncapped gap, or the sitting's mean gap, or 0); its running total and mean
    within the sitting, and the sitting's total."""
    d = _sitting_gaps(d)
    d = d.withColumn("t", F.coalesce(F.col("_g").cast("double"), F.col("_gmean"), F.lit(0.0)))
    part = ["user_id", "sitting"]
    d = O.running(d, part, [("clock", "sum", F.col("t"), True), ("_cn", "sum", F.lit(1), True)])
    d = O.whole(d, part, [("sitting_total", "sum", F.col("t"))])
    return (d.withColumn("clock", F.col("clock").cast("double"))
             .withColumn("clock_mean", F.col("clock") / F.col("_cn"))
             .withColumn("sitting_total", F.col("sitting_total").cast("double"))
             .drop("_g", "_gmean", "_cn"))


def time_since_attempt_start(d: DataFrame, out: str = "since_start") -> DataFrame:
    """Seconds since the first row of the current pass."""
    d = O.whole(d, PASS, [("_pmin", "min", F.col("sec"))])
    return d.withColumn(out, (F.col("sec") - F.col("_pmin")).cast("long")).drop("_pmin")


def pass_table(d: DataFrame) -> DataFrame:
    """One row per pass: rows, start_sec, end_sec and duration.

    duration sums the pass's row times (gap to the pass's next row, the last
    row taking the mean gap): ``span + span / (rows - 1)``; NULL for one row.
    Partial aggregation keeps every learner's passes spread over tasks.
    """
    p = d.groupBy(*PASS).agg(F.count(F.lit(1)).alias("rows"), F.min("sec").alias("start_sec"),
                             F.max("sec").alias("end_sec"))
    span = (F.col("end_sec") - F.col("start_sec")).cast("double")
    return p.withColumn("duration", F.when(F.col("rows") > 1, span + span / (F.col("rows") - 1)))


def attempt_duration(d: DataFrame) -> DataFrame:
    """Each pass's total solve time, broadcast to its rows as ``attempt_time``."""
    return O.whole(d, PASS, [("_pmin", "min", F.col("sec")), ("_pmax", "max", F.col("sec")),
                             ("_pn", "count", F.col("sec"))]) \
        .withColumn("attempt_time", F.when(F.col("_pn") > 1, (F.col("_pmax") - F.col("_pmin"))
                                           * (1 + 1 / (F.col("_pn") - 1)))) \
        .drop("_pmin", "_pmax", "_pn")


def mean_attempt_duration(passes: DataFrame) -> DataFrame:
    """Per (test, attempt): passes and the mean of their non-NULL durations."""
    return passes.groupBy("test_id", "attempt").agg(F.count(F.lit(1)).alias("passes"),
                                                    F.avg("duration").alias("mean_duration"))


def mean_solve_time(timed: DataFrame, time_col: str = "time") -> DataFrame:
    """Mean of non-NULL per-answer solve times per learner and per item.

    ``rows`` counts the answers that entered the mean.
    """
    def per(kind, key):
        return (timed.groupBy(key).agg(F.count(time_col).alias("rows"), F.avg(time_col).alias("mean_time"))
                     .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), "rows", "mean_time"))
    return per("user", "user_id").unionByName(per("item", "item_id"))


def item_level(timed: DataFrame, time_col: str = "time", limit: float = 300) -> DataFrame:
    """Per item: (right - wrong) / (rows - slow rows) * 100, slow meaning time >= limit."""
    g = timed.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("answer") == 1).alias("right"),
        F.count_if(F.col("answer") == 0).alias("wrong"),
        F.count_if(F.col(time_col) >= limit).alias("slow"))
    return g.withColumn("level", F.when(F.col("rows") != F.col("slow"),
                                        (F.col("right") - F.col("wrong")) / (F.col("rows") - F.col("slow")) * 100.0))


def gap_between_attempts(passes: DataFrame, width: int = O.BLOCK_SECONDS) -> DataFrame:
    """For each pass: its start minus the end of the learner's previous pass to finish.

    Passes are numbered per learner by start and, separately, by end (ties by
    test, then attempt); the i-th by start is matched to the (i-1)-th by end.
    Numbers come from per-block counts, so a learner's passes are ranked in
    many tasks; the match is an equi-join on (learner, number).
    """
    by_start = O.global_rank(passes, ["start_sec", "test_id", "attempt"],
                             F.floor(F.col("start_sec") / width), "_i", partition=["user_id"])
    ends = O.global_rank(passes.select("user_id", "test_id", "attempt", "end_sec"),
                         ["end_sec", "test_id", "attempt"], F.floor(F.col("end_sec") / width), "_j",
                         partition=["user_id"])
    prev_end = ends.select("user_id", (F.col("_j") + 1).alias("_i"), F.col("end_sec").alias("_prev_end"))
    out = by_start.join(prev_end, ["user_id", "_i"], "left")
    return out.withColumn("gap", F.coalesce(F.col("start_sec") - F.col("_prev_end"), F.lit(0)).cast("long")) \
              .drop("_i", "_prev_end")
