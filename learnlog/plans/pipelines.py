"""End-to-end feature tables: wide tabular features, pass timings, padded
learner sequences and the content log's model table.

Each pipeline composes the operators of :mod:`learnlog.operators`; every
per-answer step keeps the log placed by learner and time block, so the
chain shuffles the log by learner once and then works inside those
partitions (plus small per-block tables). Fitted statistics come from the
training log only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.scalars import cut, log_scale, parse_ids, slow_flag, time_bucket
from learnlog.operators import ability as A
from learnlog.operators import content as C
from learnlog.operators import encode as E
from learnlog.operators import frames as X
from learnlog.operators import history as H
from learnlog.operators import known_before as K
from learnlog.operators import ordered as O
from learnlog.operators import ordering as R
from learnlog.operators import sequences as Q
from learnlog.operators import splits as V
from learnlog.operators import stats as S
from learnlog.operators import timing as T
from learnlog.plans.model_inputs import HOLDOUT_THRESHOLD
from learnlog.plans.models import select_features
from learnlog.session import rows_in_place, run_dir
from learnlog.sources import sinks
from learnlog.sources.tables import answer_log, both_logs, read_table

# Left-closed 10-second bins of the capped solve time, 0..30 (0, 10, ..., 310).
TIME_BIN_EDGES = [10 * i for i in range(32)]

WIDE_COLUMNS = [
    "row_id", "user_id", "answer", "tag", "test_mean", "test_sum", "item_mean", "item_sum", "tag_mean", "tag_sum",
    "problem_number", "test_pre", "test_post", "clock_mean", "clock", "right", "wrong", "right_run", "wrong_run",
    "rate", "prior_right", "prior_count", "prior_acc", "time", "slow", "level", "order", "k_right", "k", "k_acc",
    "n", "attempt", "pos", "attempt_right", "attempt_acc", "test_total_id", "time_bin",
]


def _stats(train: DataFrame) -> DataFrame:
    rows = train.select("row_id", "item_id", "test_id", "tag", "answer").distinct()
    return O.kept(S.target_stats(rows, kinds=("item", "test", "tag")))


def wide_features(log: DataFrame, train: DataFrame) -> DataFrame:
    """The 35 tabular features per answer of ``log``, with statistics fitted on ``train``.

    ``log`` can hold the training rows beside others, marked by a column
    ``source`` with 'train'; the result then has that column too.

    Id parts, target statistics of item, test and tag, learner history,
    per-test history, passes, pass tallies and streaks, sitting clock,
    capped solve time with its slow flag and 10-second bin, item level and
    item order. NULLs stay NULL; the model step fills them.
    """
    fitted = _stats(train)
    sizes = H.sizes_for(log, train)
    d = H.prepare(log)
    d = H.user_test_history(d)
    d = H.attempts(d, sizes)
    d = H.pass_features(d)
    d = H.history_and_sittings(d)
    # The learner's next row feeds both the sitting clock and the per-learner solve time.
    d = O.neighbors(d, ["user_id"], ["sec"], leads=(1,))
    d = T.sitting_clock(d)
    d = T.solve_time_by_user(d)
    d = parse_ids(d.drop("sec_lead1"))
    for kind in ("test", "item", "tag"):
        d = S.apply_lookup(d, fitted, kind, fields=("mean", "sum"))
    # Item level needs the training rows' solve times, but few columns of them.
    marked = ["source"] if "source" in log.columns else []
    timed = T.solve_time_by_user(H.prepare((log if marked else train).select("row_id", "user_id", "ts", "item_id", "answer", *marked)))
    level = O.kept(T.item_level(timed.where("source = 'train'") if marked else timed).select("item_id", "level"))
    order = O.kept(S.item_order(train).select("test_id", "item_id", "order"))
    d = d.join(F.broadcast(level), "item_id", "left").join(F.broadcast(order), ["test_id", "item_id"], "left")
    d = (d.withColumn("slow", slow_flag("time"))
          .withColumn("time_bin", cut("time", TIME_BIN_EDGES, right=False)))
    return d.select(*marked, *WIDE_COLUMNS)


def wide_features_table(spark: SparkSession, folder: str) -> DataFrame:
    log = answer_log(spark, folder)
    return wide_features(log, log)


# The wide features under the names that models are fitted with.
MODEL_COLUMNS = {
    "KnowledgeTag": "tag", "test_mean": "test_mean", "test_sum": "test_sum", "ItemID_mean": "item_mean", "ItemID_sum": "item_sum",
    "tag_mean": "tag_mean", "tag_sum": "tag_sum", "problem_number": "problem_number", "test_pre": "test_pre", "test_post": "test_post",
    "userSolTime": "clock_mean", "userTestTime": "clock", "userTestAnswer": "right", "userTestWrong": "wrong", "userTestContAnswer": "right_run",
    "userTestContWrong": "wrong_run", "userTestCorrectRate": "rate", "correctAnswer": "prior_right", "totalAnswer": "prior_count", "userAcc": "prior_acc",
    "problem_time_diff_in_user": "time", "time_elapsed_over_300": "slow", "level_assessment": "level", "origin_problem_order": "order",
    "user_total_correct_cnt": "k_right", "user_total_ans_cnt": "k", "user_total_acc": "k_acc", "total_num_prob_in_test": "n", "nth_test": "attempt",
    "user_test_ans_cnt": "pos", "user_test_correct_cnt_per_test": "attempt_right", "user_acc_per_test": "attempt_acc", "int_KnowledgeTag": "tag",
    "test_total_id": "test_total_id", "time_diff_to_bins": "time_bin",
}


def filled_features(logs: DataFrame, out_dir: str) -> DataFrame:
    """Wide features as numbers, with missing values replaced by means of the training rows.

    ``logs`` marks its rows by ``source``; only those marked 'train' are fitted
    on. The features are written to ``out_dir`` first and the means beside them;
    filling reads both back, as scoring rows that come later would. A column
    without any value in the training rows stays as it is.
    """
    spark = logs.sparkSession
    number = lambda c: F.nanvl(F.expr(f"try_cast({c} AS double)"), F.lit(None).cast("double"))
    wide = wide_features(logs, logs.where(F.col("source") == "train"))
    wide = wide.select("source", "row_id", "user_id", "answer", *[number(c).alias(name) for name, c in MODEL_COLUMNS.items()])
    wide = sinks.read_features(spark, sinks.write_features(wide, f"{out_dir}/features"))
    means = X.fit_means(wide.where(F.col("source") == "train"), list(MODEL_COLUMNS))
    return X.fill_mean(wide, sinks.load_fitted(spark, sinks.save_fitted(means, f"{out_dir}/means")))


def fill_mean_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Features of both logs, complete and ready for fitting and scoring."""
    return filled_features(both_logs(spark, folder), run_dir(spark, "fill_mean", out_dir))


def select_features_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Feature selection on held-out learners' last rows; everything else trains and is fitted on."""
    base = run_dir(spark, "select_features", out_dir)
    log = answer_log(spark, folder)
    rows = log.distinct()
    users = R.per_user(rows).withColumn("stratum", F.col("accuracy") > HOLDOUT_THRESHOLD)
    held = V.stratified_holdout(users.select("user_id", "stratum"), "stratum", 0.3).where("held")
    last = R.last_rows(rows.select("row_id", "user_id", "ts")).join(held, "user_id", "left_semi").select("row_id", F.lit("valid").alias("source"))
    marked = log.join(last, "row_id", "left").withColumn("source", F.coalesce("source", F.lit("train")))
    return select_features(filled_features(marked, base), list(MODEL_COLUMNS), base)


def timing_features(log: DataFrame, train: DataFrame) -> DataFrame:
    """Per answer: pass number and position, seconds since the pass started, the
    gap since the learner's previous pass ended, the pass duration, the
    answer's solve time within its pass, and the mean pass duration of the
    (test, pass) and mean solve times of the learner and the item, fitted
    on ``train``."""
    columns = ["row_id", "user_id", "ts", "item_id", "test_id"]
    sizes = O.kept(H.sizes_for(log, train))
    passes = H.attempts(H.prepare(log.select(*columns)), sizes)
    d = T.solve_time_by_attempt(T.time_since_attempt_start(passes))
    gaps = T.gap_between_attempts(T.pass_table(passes)).select("user_id", "test_id", "attempt", "duration", F.col("gap").alias("pass_gap"))
    train_passes = passes if log is train else H.attempts(H.prepare(train.select(*columns)), sizes)
    mean_pass = O.kept(T.mean_attempt_duration(T.pass_table(train_passes)).select("test_id", "attempt", F.col("mean_duration").alias("mean_pass_duration")))
    solve = T.mean_solve_time(T.solve_time_by_attempt(train_passes))
    by_user = solve.where(F.col("kind") == "user").select(F.col("key").cast("long").alias("user_id"), F.col("mean_time").alias("user_mean_time"))
    by_item = O.kept(solve.where(F.col("kind") == "item").select(F.col("key").alias("item_id"), F.col("mean_time").alias("item_mean_time")))
    d = O.per_learner(d, by_user).join(F.broadcast(by_item), "item_id", "left").drop("item_id", "ts", "sec", O.BLK)
    d = d.join(gaps, ["user_id", "test_id", "attempt"], "left").join(mean_pass, ["test_id", "attempt"], "left")
    return d.select("row_id", "user_id", "test_id", "n", "attempt", "pos", "since_start", "pass_gap", "duration",
                    F.col("time").alias("solve_time"), "mean_pass_duration", "user_mean_time", "item_mean_time")


def timing_features_table(spark: SparkSession, folder: str) -> DataFrame:
    log = answer_log(spark, folder)
    return timing_features(log, log)


# Ten-second classes of the capped solve time.
TIME_CLASSES = list(range(1, 31))


def sequence_steps(log: DataFrame, train: DataFrame, max_len: int = 300, augment: bool = True) -> DataFrame:
    """Per answer: id parts, pass number, solve time with its class and log scale, and the
    item, tag and test means fitted on ``train``.

    With ``augment`` the histories are first cut into pseudo-learners (chunks of
    ``max_len`` steps from the newest end), and every value is computed per
    pseudo-learner.
    """
    d = H.prepare(log)
    if augment:
        d = Q.chunk_histories(d, max_len).withColumn("user_id", F.col("pseudo_user")).drop("pseudo_user", "chunk")
        d = H.prepare(d.drop("_blk", "sec"))
    d = H.attempts(d, H.sizes_for(log, train))
    d = T.solve_time_by_sitting(H.sittings(d))
    d = parse_ids(d)
    fitted = _stats(train)
    for kind in ("item", "tag", "test"):
        d = S.apply_lookup(d, fitted, kind, fields=("mean",))
    return O.shared(d.withColumn("log_time", log_scale("time")).withColumn("time_class", time_bucket("time")))


def fit_step_classes(steps: DataFrame) -> DataFrame:
    """One row: the highest problem and pass number and the range of the log solve time."""
    return steps.agg(F.max("problem_number").alias("problem_number"), F.max("attempt").alias("attempt"),
                     F.min("log_time").alias("log_time_min"), F.max("log_time").alias("log_time_max"))


def padded_steps(steps: DataFrame, classes: DataFrame, max_len: int = 300) -> DataFrame:
    """Padded per-learner model input of :func:`sequence_steps`.

    Steps carry one-hot vectors of the item's number, the pass number and the
    solve-time class, the fitted means and the min-max scaled log solve time.
    Only the last ``max_len`` steps are kept, left-padded, with a mask.

    ``classes`` (see :func:`fit_step_classes`) tells which problem and pass
    numbers have a place of their own, and the time scale. Other numbers share
    the last place, so a model reads scoring rows, however few, as it read its
    training rows.
    """
    d = steps
    most = classes.first()
    places = {c: int(most[c] if most[c] is not None else -1) + 2 for c in ("problem_number", "attempt")}
    d = E.min_max_scale(d, classes.select("log_time_min", "log_time_max"), ["log_time"])

    def one_hot(place, n):
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (i == place).cast("int"))

    def numbered(col):
        known = F.col(col).between(0, places[col] - 2)
        return one_hot(F.when(known, F.col(col)).otherwise(places[col] - 1), places[col])

    d = (d.withColumn("problem_onehot", numbered("problem_number"))
          .withColumn("attempt_onehot", numbered("attempt"))
          .withColumn("time_onehot", F.array(*[(F.col("time_class") == F.lit(v)).cast("int") for v in TIME_CLASSES])))
    for c in ("item_mean", "tag_mean", "test_mean"):
        d = d.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    cols = ["problem_onehot", "attempt_onehot", "time_onehot", "item_mean", "tag_mean", "test_mean",
            "log_time_scaled", "answer"]
    recent = Q.keep_recent(d, max_len)
    seqs = Q.to_sequences(recent, cols)
    widths = {"problem_onehot": places["problem_number"], "attempt_onehot": places["attempt"],
              "time_onehot": len(TIME_CLASSES)}
    out = seqs
    for c in cols:
        fill = F.array_repeat(F.lit(0), widths[c]) if c in widths else F.lit(0)
        out = out.withColumn(c, F.concat(F.array_repeat(fill, F.lit(max_len) - F.size(c)), F.col(c)))
    out = (out.withColumn("mask", Q.pad_left(F.array_repeat(F.lit(1), F.col("length")), max_len))
              .withColumn("gather_index", (F.col("length") - 1).cast("int")))
    out = out.withColumn("answer", F.transform("answer", lambda a: F.coalesce(a, F.lit(0))))
    return out.withColumn("channel", Q.previous_answer_channel())


def sequence_features_table(spark: SparkSession, folder: str, max_len: int = 300, out_dir: str | None = None) -> DataFrame:
    """Model input of the training log; its classes and time scale are stored for scoring."""
    log = answer_log(spark, folder)
    steps = sequence_steps(log, log, max_len)
    path = sinks.save_fitted(fit_step_classes(steps), run_dir(spark, "step_classes", out_dir))
    return padded_steps(steps, sinks.load_fitted(spark, path), max_len)


CONTENT_CATEGORICAL = ["content_id", "task_container_id", "tags", "type_of", "part"]
CONTENT_NUMERIC = ["timestamp_s", "prior_elapsed", "had_explanation", "lag_time", "answered_correctly"]


def content_features(spark: SparkSession, folder: str) -> DataFrame:
    """Question rows of the content log with shared-id codes of content, bundle,
    tag set, lecture type and part, and five numeric columns: the clock in
    seconds, the prior bundle's time in seconds, the explanation flag and the
    gap since the learner's previous question (all but the flag and the label
    on a log scale), and the label."""
    log = read_table(spark, folder, "content_log")
    catalog = C.build_catalog(read_table(spark, folder, "questions"), read_table(spark, folder, "lectures"))
    d = C.prepare_content(log.where(F.col("content_type_id") == 0))
    d = C.lag_time(d).join(catalog, ["content_type_id", "content_id"], "left")
    d = (d.withColumn("timestamp_s", log_scale(F.floor(F.col("timestamp") / 1000).cast("double")))
          .withColumn("prior_elapsed", log_scale(F.coalesce(F.col("prior_question_elapsed_time"), F.lit(0.0)) / 1000.0))
          .withColumn("had_explanation", F.coalesce(F.col("prior_question_had_explanation").cast("double"), F.lit(0.0)))
          .withColumn("lag_time", F.col("log_lag"))
          .withColumn("answered_correctly", F.col("answered_correctly").cast("double")))
    vocab = E.fit_offsets(d, CONTENT_CATEGORICAL)
    d = E.apply_offsets(d, vocab, CONTENT_CATEGORICAL)
    return d.select("row_id", "user_id", *[f"{c}_enc" for c in CONTENT_CATEGORICAL], *CONTENT_NUMERIC)


def content_features_table(spark: SparkSession, folder: str) -> DataFrame:
    return content_features(spark, folder)


def pretrain_samples(log: DataFrame, questions: DataFrame, steps: int = 20, out_dir: str | None = None, width: int | None = None) -> DataFrame:
    """Samples for pre-training a sequence model on the content log: one window per answered question.

    Seven tenths of the learners, drawn with a seed, are for training, the
    others for validation. The codes' vocabulary is stored, so that later logs
    can be encoded alike.
    """
    spark = log.sparkSession
    events = C.question_events(log, questions)
    vocab = E.fit_offsets(events, list(C.EVENT_CODES.values()))
    vocab = sinks.load_fitted(spark, sinks.save_fitted(vocab, run_dir(spark, "pretrain_vocab", out_dir)))
    windows = C.training_windows(events, vocab, steps, width)
    split = V.split_users(log.where(F.col("content_type_id") == 0).select("user_id"), 0.7)
    return O.per_learner(windows, split).select("row_id", "user_id", "split", *C.EVENT_CODES, "answer", "mask")


def point_in_time_features_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every answer with what was known of its learner, item, test and tag before it.

    Unlike statistics fitted on the whole log, these hold no later answer and
    not the row's own, so a model trained on them sees no label. The
    statistics are stored by kind and moment, so each is computed once.
    """
    columns = ["source", "row_id", "user_id", "item_id", "test_id", "tag", "answer", "ts"]
    log = O.shared(both_logs(spark, folder).select(*columns).repartition("ts").distinct())
    path = sinks.write_features(K.statistics_before(log), run_dir(spark, "statistics_before", out_dir), partition_by=["kind"])
    found = K.with_statistics(log, sinks.load_fitted(spark, path))
    names = [f"{kind}_{field}" for kind in ("user", "item", "test", "tag") for field in ("count", "mean")]
    table = found.select("source", "row_id", "user_id", F.when(F.col("answer") != -1, F.col("answer")).alias("answer"), *names)
    # The log is placed by time, and so are the statistics: four lookups shuffle it once.
    with rows_in_place(spark):
        path = sinks.write_features(table, run_dir(spark, "point_in_time_features", out_dir))
    return sinks.read_features(spark, path)


def learner_ability_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ability of every learner and difficulty of every item in both logs, estimated together."""
    log = both_logs(spark, folder).select("source", "row_id", "user_id", "item_id", "answer").distinct()
    return A.learner_ability(log, out_dir)
