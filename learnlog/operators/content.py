"""The content log: catalog, per-event timing, training index and missing values.

The content log's clock (``timestamp``) is milliseconds since the learner's
first event, and a learner's events are ordered by ``timestamp`` then
``row_id``. Ordered steps use the blocked windows of
:mod:`learnlog.operators.ordered`, so one very active learner is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.operators import encode as E
from learnlog.operators import ordered as O

CONTENT_ORDER = ("timestamp", "row_id")


def build_catalog(questions: DataFrame, lectures: DataFrame) -> DataFrame:
    """Questions (type 0) and lectures (type 1) stacked with aligned columns.

    A lecture's single tag becomes its ``tags`` text, so both kinds share one
    tag-set column.
    """
    q = questions.select(F.lit(0).alias("content_type_id"), F.col("question_id").alias("content_id"),
                         "part", "tags", "bundle_id", "correct_answer")
    lec = lectures.select(F.lit(1).alias("content_type_id"), F.col("lecture_id").alias("content_id"),
                          "part", F.col("tag").cast("string").alias("tags"), "type_of")
    return q.unionByName(lec, allowMissingColumns=True).select(
        F.col("content_type_id").cast("int"), F.col("content_id").cast("int"), F.col("part").cast("int"),
        "tags", F.col("bundle_id").cast("int"), F.col("correct_answer").cast("int"), F.col("type_of").cast("string"))


def prepare_content(log: DataFrame, width: int | None = None) -> DataFrame:
    """Each row_id once, placed by learner and block of the learner's clock."""
    return O.blocked(log.withColumn("_clock", F.col("timestamp")), "_clock", width, order=CONTENT_ORDER).drop("_clock")


def lag_time(d: DataFrame) -> DataFrame:
    """ts_s, lag_time (seconds since the learner's previous event), log_lag and prior_elapsed_s.

    Events of one bundle share a timestamp, so their lag is 0.
    """
    d = O.neighbors(d, ["user_id"], ["timestamp"], lags=(1,), order=CONTENT_ORDER)
    lag = F.coalesce((F.col("timestamp") - F.col("timestamp_lag1")) / F.lit(1000.0), F.lit(0.0))
    return (d.withColumn("ts_s", F.floor(F.col("timestamp") / 1000).cast("long"))
             .withColumn("lag_time", lag)
             .withColumn("log_lag", F.log1p("lag_time"))
             .withColumn("prior_elapsed_s", F.col("prior_question_elapsed_time") / F.lit(1000.0))
             .drop("timestamp_lag1"))


def sample_index(log: DataFrame) -> DataFrame:
    """Question rows with the learner's first row id (lectures included in the minimum).

    The per-learner minimum is a partial aggregation joined back on the
    learner, so a heavy learner is never gathered in one task.
    """
    first = log.groupBy("user_id").agg(F.min("row_id").alias("first_row_id"))
    q = log.where(F.col("content_type_id") == 0).select("user_id", "row_id")
    return q.join(first, "user_id").select("user_id", "row_id", "first_row_id")


def edge_rows(log: DataFrame, last: bool) -> DataFrame:
    """Each learner's first or last event, all columns kept."""
    return O.first_last(log, ["user_id"], order=CONTENT_ORDER, last=last).select(*log.columns)


EVENT_CODES = {"content": "content_id", "container": "task_container_id", "tags": "tags"}


def question_events(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Answered questions with the catalog's tag set; NULL for a question that it lacks."""
    tags = questions.select(F.col("question_id").alias("content_id"), "tags")
    rows = log.where(F.col("content_type_id") == 0).select("row_id", "user_id", "timestamp", "content_id", "task_container_id", "answered_correctly")
    return rows.join(tags, "content_id", "left")


def training_windows(events: DataFrame, vocab: DataFrame, steps: int = 20, width: int | None = None) -> DataFrame:
    """One window per answered question: the question and up to ``steps - 1`` that the learner answered before.

    Each channel is an array of ``steps`` values, oldest first and padded with 0
    on the left: codes of question, bundle and tag set from ``vocab`` (see
    :func:`learnlog.operators.encode.fit_offsets`), the answer, and a mask.
    Returns a log placed by learner and block.
    """
    coded = E.apply_offsets(events, vocab, list(EVENT_CODES.values()))
    coded = coded.select("row_id", "user_id", "timestamp", *[F.col(f"{c}_enc").alias(name) for name, c in EVENT_CODES.items()],
                         F.col("answered_correctly").alias("answer"))
    channels = [*EVENT_CODES, "answer"]
    d = O.trailing(prepare_content(coded, width), ["user_id"], channels, steps, "_window", order=CONTENT_ORDER)
    padding = F.array_repeat(F.lit(0), F.lit(steps) - F.size("_window"))
    windows = [F.concat(padding, F.col(f"_window.{c}")).alias(c) for c in channels]
    return d.select("row_id", "user_id", O.BLK, *windows, F.concat(padding, F.array_repeat(F.lit(1), F.size("_window"))).alias("mask"))


def lecture_effect(log: DataFrame, questions: DataFrame, lectures: DataFrame, width: int | None = None) -> DataFrame:
    """Per lecture, how well its viewers answered questions with its tag before and after watching it.

    A view is a learner's first time with the lecture. Views and answers
    stand in one order per learner and tag; a running count up to the view
    gives the answers before it, and the rest of the learner's total came after.
    So an answer is never paired with each of the lectures it fits.
    """
    tagged = F.explode(F.array_distinct(F.split("tags", " "))).alias("tag")
    topics = questions.select(F.col("question_id").alias("content_id"), tagged).join(
        lectures.select(F.col("tag").cast("string").alias("tag")).distinct(), "tag", "left_semi")
    place = ["row_id", "user_id", "timestamp"]
    answers = log.where(F.col("content_type_id") == 0).select(*place, "content_id", "answered_correctly").join(topics, "content_id")
    answers = answers.select(*place, "tag", (F.col("answered_correctly") == 1).cast("int").alias("right"), F.lit(None).cast("int").alias("lecture_id"))
    first = log.where(F.col("content_type_id") == 1).groupBy("user_id", F.col("content_id").alias("lecture_id")).agg(
        F.min(F.struct("timestamp", "row_id")).alias("at"))
    views = first.join(lectures.select("lecture_id", F.col("tag").cast("string").alias("tag")), "lecture_id").select(
        "at.row_id", "user_id", "at.timestamp", "tag", F.lit(None).cast("int").alias("right"), "lecture_id")
    d = O.shared(prepare_content(answers.unionByName(views), width))
    # A view has no answer, so it adds to neither sum.
    sums = [("before_rows", F.col("right").isNotNull().cast("int")), ("before_right", F.coalesce("right", F.lit(0)))]
    totals = d.groupBy("user_id", "tag").agg(F.count("right").alias("rows"), F.sum("right").alias("rights"))
    seen = O.running(d, ["user_id", "tag"], [(name, "sum", value, False) for name, value in sums], order=CONTENT_ORDER)
    seen = seen.where("lecture_id IS NOT NULL").join(totals, ["user_id", "tag"]).groupBy("lecture_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("before_rows").alias("before_rows"), F.sum("before_right").alias("before_right"),
        F.sum(F.col("rows") - F.col("before_rows")).alias("after_rows"),
        F.sum(F.coalesce("rights", F.lit(0)) - F.col("before_right")).alias("after_right"))
    names = ["views", "before_rows", "before_right", "after_rows", "after_right"]
    found = lectures.select("lecture_id", "tag").join(seen, "lecture_id", "left").select(
        "lecture_id", "tag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    return found.withColumn("gain", F.try_divide("after_right", "after_rows") - F.try_divide("before_right", "before_rows"))
