"""Jobs that turn answer logs into model inputs: encoded ids, scaled numbers,
padded learner sequences, pseudo-learner chunks and learner splits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.scalars import category
from learnlog.operators import encode as E
from learnlog.operators import frames as X
from learnlog.operators import history as H
from learnlog.operators import ordering as R
from learnlog.operators import sequences as Q
from learnlog.operators import splits as V
from learnlog.operators import timing as T
from learnlog.session import run_dir
from learnlog.sources import sinks
from learnlog.sources.tables import answer_log, read_table

LABEL_COLUMNS = ("item_id", "test_id", "tag")


def label_encode_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit item, test and tag vocabularies on the training log, store them, encode scoring rows."""
    vocab = E.fit_labels(answer_log(spark, folder), LABEL_COLUMNS)
    vocab = sinks.load_fitted(spark, sinks.save_fitted(vocab, run_dir(spark, "label_vocab", out_dir)))
    score = read_table(spark, folder, "scoring_log").select("row_id", *LABEL_COLUMNS).distinct()
    enc = E.apply_labels(score, vocab, LABEL_COLUMNS)
    return enc.select("row_id", F.col("item_id_code").alias("item_code"), F.col("test_id_code").alias("test_code"),
                      F.col("tag_code").alias("tag_code"))


def cardinalities_table(spark: SparkSession, folder: str) -> DataFrame:
    return E.cardinalities(E.fit_labels(answer_log(spark, folder), LABEL_COLUMNS))


def one_hot_category_table(spark: SparkSession, folder: str) -> DataFrame:
    score = read_table(spark, folder, "scoring_log").select("row_id", "test_id").distinct()
    d = E.one_hot(score.withColumn("_cat", category()), "_cat", [str(i) for i in range(1, 10)], prefix="cat_")
    return d.select("row_id", *[f"cat_{i}" for i in range(1, 10)])


def offset_encode_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Shared ids for question, part and tag-set values of the content log, stored for reuse."""
    log = read_table(spark, folder, "content_log").where(F.col("content_type_id") == 0)
    q = read_table(spark, folder, "questions").select(F.col("question_id").alias("content_id"), "part", "tags")
    rows = log.select("row_id", "content_id").join(q, "content_id")
    vocab = E.fit_offsets(rows, ["content_id", "part", "tags"])
    return sinks.load_fitted(spark, sinks.save_fitted(vocab, run_dir(spark, "offset_vocab", out_dir)))


def _elapsed(spark, folder, name):
    return T.time_since_previous(H.prepare(read_table(spark, folder, name).select("row_id", "user_id", "ts")))


def min_max_scale_table(spark: SparkSession, folder: str) -> DataFrame:
    ranges = E.fit_range(_elapsed(spark, folder, "answer_log"), ["elapsed"])
    d = E.min_max_scale(_elapsed(spark, folder, "scoring_log"), ranges, ["elapsed"])
    return d.select("row_id", "elapsed", F.col("elapsed_scaled").alias("scaled"))


def standard_scale_table(spark: SparkSession, folder: str) -> DataFrame:
    moments = E.fit_moments(_elapsed(spark, folder, "answer_log"), ["elapsed"])
    d = E.standard_scale(_elapsed(spark, folder, "scoring_log"), moments, ["elapsed"])
    return d.select("row_id", "elapsed", F.col("elapsed_z").alias("z"))


def to_sequences_table(spark: SparkSession, folder: str) -> DataFrame:
    return Q.to_sequences(H.prepare(answer_log(spark, folder)), ["item_id", "test_id", "tag", "answer"])


def padded_sequences_table(spark: SparkSession, folder: str, max_len: int = 300) -> DataFrame:
    recent = Q.keep_recent(H.prepare(answer_log(spark, folder)), max_len)
    seqs = Q.pad_sequences(Q.to_sequences(recent, ["answer"]), ["answer"], max_len)
    return seqs.select("user_id", F.col("answer").cast("array<int>"), F.col("mask").cast("array<int>"),
                       Q.previous_answer_channel().cast("array<int>").alias("channel"), "gather_index")


def chunk_histories_table(spark: SparkSession, folder: str, max_len: int = 300) -> DataFrame:
    d = Q.chunk_histories(H.prepare(answer_log(spark, folder)), max_len)
    return d.select("row_id", "user_id", "chunk", "pseudo_user")


def model_inputs_table(spark: SparkSession, folder: str, max_len: int = 300) -> DataFrame:
    """Masked model inputs per learner: encoded item, test and tag codes (shifted by one),
    scaled seconds since the previous answer, and the previous-answer channel."""
    train = answer_log(spark, folder)
    vocab = E.fit_labels(train, LABEL_COLUMNS)
    d = T.time_since_previous(H.prepare(train))
    d = E.min_max_scale(d, E.fit_range(d, ["elapsed"]), ["elapsed"])
    d = E.apply_labels(d, vocab, LABEL_COLUMNS)
    recent = Q.keep_recent(d, max_len)
    cols = ["item_id_code", "test_id_code", "tag_code", "elapsed_scaled", "answer"]
    seqs = Q.pad_sequences(Q.to_sequences(recent, cols), cols, max_len)
    seqs = seqs.withColumn("channel", Q.previous_answer_channel())
    out = Q.model_inputs(seqs, ["item_id_code", "test_id_code", "tag_code"], ["elapsed_scaled"])
    return out.select("user_id", "length", "gather_index", "in_item_id_code", "in_test_id_code", "in_tag_code",
                      "in_elapsed_scaled", "in_channel", F.col("answer").alias("target"))


def running_accuracy_model():
    """A fixed sequence scorer: smoothed accuracy of the answers seen so far.

    Takes the channel array (0 padding, 1 after a wrong, 2 after a right
    answer) and returns per-step probabilities (1 + right) / (2 + seen).
    """
    def predict(channel: np.ndarray) -> np.ndarray:
        seen = np.cumsum(channel > 0, axis=1)
        right = np.cumsum(channel == 2, axis=1)
        return ((1.0 + right) / (2.0 + seen)).astype(np.float32)
    return predict


def score_sequences_table(spark: SparkSession, folder: str, max_len: int = 300) -> DataFrame:
    """Score each scoring learner's padded sequence with a supplied model; keep the last step."""
    recent = Q.keep_recent(H.prepare(read_table(spark, folder, "scoring_log")
                                     .withColumn("answer", F.when(F.col("answer") >= 0, F.col("answer")))), max_len)
    seqs = Q.pad_sequences(Q.to_sequences(recent, ["answer"]), ["answer"], max_len)
    seqs = seqs.withColumn("answer", F.transform("answer", lambda a: F.coalesce(a, F.lit(0))))
    seqs = seqs.withColumn("channel", Q.previous_answer_channel())
    scored = Q.score_sequences(seqs, running_accuracy_model, ["channel"], max_len)
    return scored.select("user_id", "length", "prediction")


def split_users_table(spark: SparkSession, folder: str) -> DataFrame:
    return V.split_users(answer_log(spark, folder).select("user_id"), 0.9, V.SEED)


def kfold_users_table(spark: SparkSession, folder: str) -> DataFrame:
    return V.kfold(answer_log(spark, folder).select("user_id"), 5, V.SEED)


def stratified_kfold_table(spark: SparkSession, folder: str) -> DataFrame:
    last = R.last_rows(answer_log(spark, folder).select("row_id", "user_id", "answer", "ts").distinct()).select("user_id", F.col("answer").alias("stratum"))
    return V.stratified_kfold(last, "stratum", 5, V.SEED).select("user_id", "stratum", "fold")


def split_by_row_budget_table(spark: SparkSession, folder: str) -> DataFrame:
    log = answer_log(spark, folder).select("row_id", "user_id", "answer", "ts").distinct()
    users = R.per_user(log).select("user_id", "rows")
    split = V.split_by_row_budget(users, 0.7, V.SEED)
    train = log.join(split.where(F.col("split") == "train"), "user_id").select("row_id", "user_id", "split")
    valid = (R.last_rows(log.join(split.where(F.col("split") == "valid").select("user_id"), "user_id", "left_semi"))
              .select("row_id", "user_id", F.lit("valid").alias("split")))
    return train.unionByName(valid)


# Learners above this accuracy form the high stratum of the holdout.
HOLDOUT_THRESHOLD = 0.610425595902904


def stratified_holdout_table(spark: SparkSession, folder: str) -> DataFrame:
    log = answer_log(spark, folder).select("row_id", "user_id", "answer", "ts").distinct()
    users = R.per_user(log).withColumn("stratum", F.col("accuracy") > HOLDOUT_THRESHOLD)
    held = V.stratified_holdout(users.select("user_id", "stratum"), "stratum", 0.3, V.SEED)
    last = R.last_rows(log).select("row_id", F.lit(True).alias("_last"))
    out = (log.select("row_id", "user_id").join(held.select("user_id", "held"), "user_id")
              .join(last, "row_id", "left"))
    return out.select("row_id", "user_id", F.when(F.col("held") & F.col("_last").isNotNull(), "valid")
                      .otherwise("train").alias("split"))


def move_rows_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out whole learners, then move all but their last rows back into training."""
    log = answer_log(spark, folder).dropDuplicates(["row_id"])
    users = R.per_user(log).withColumn("stratum", F.col("accuracy") > HOLDOUT_THRESHOLD)
    held = V.stratified_holdout(users.select("user_id", "stratum"), "stratum", 0.3, V.SEED)
    last = R.last_rows(log).select("user_id", F.col("row_id").alias("_last"))
    dealt = log.join(held.select("user_id", "held").join(last, "user_id"), "user_id")
    valid = F.col("held") & (F.col("row_id") == F.col("_last"))
    return dealt.select(*[F.col(c) for c in ("row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag")],
                        F.when(valid, "valid").otherwise("train").alias("split"), (F.col("held") & ~valid).alias("moved"))


def drop_incomplete_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each answer with the learner's four previous answers, tags and problem numbers; only complete rows."""
    number = F.substring("item_id", -3, 3)
    log = answer_log(spark, folder).withColumn("problem_number", F.when(number.rlike(r"\A[0-9]{3}\z"), F.expr("try_cast(right(item_id, 3) AS INT)") - 1))
    values = ["answer", "tag", "problem_number"]
    d = H.lag_features(H.prepare(log.select("row_id", "user_id", "ts", *values)), values)
    shifted = [f"{c}_shift{k}" for k in (1, 2, 3, 4) for c in values]
    return X.drop_incomplete(d.select("row_id", "user_id", *values, *shifted), [*values, *shifted])
