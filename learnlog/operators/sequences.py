"""Per-learner sequences: time-ordered arrays, recent windows, padding and masks.

Arrays are assembled from per-block pieces: each (learner, time block)
collects its own rows in order, and the learner's row concatenates its
blocks in block order. Truncation to the last ``max_len`` steps happens
before anything is collected, so a padded row never holds more than
``max_len`` elements.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.operators import ordered as O


def to_sequences(d: DataFrame, cols: Sequence[str], key: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per learner with one time-ordered array per column and ``length``.

    ``d`` is a blocked log (:func:`learnlog.operators.history.prepare`).
    NULL values stay NULL elements.
    """
    key = list(key)
    rec = F.struct(F.col("ts").alias("_o1"), F.col("row_id").alias("_o2"), *[F.col(c) for c in cols])
    pieces = d.groupBy(*key, O.BLK).agg(F.array_sort(F.collect_list(rec)).alias("_piece"))
    seq = (pieces.groupBy(*key)
                 .agg(F.array_sort(F.collect_list(F.struct(F.col(O.BLK).alias("_b"), F.col("_piece").alias("_p")))).alias("_ps"))
                 .select(*key, F.flatten(F.transform("_ps", lambda s: s["_p"])).alias("_rows")))
    return seq.select(*key, F.size("_rows").cast("int").alias("length"),
                      *[F.transform("_rows", _field(c)).alias(c) for c in cols])


def _field(name: str):
    """A one-argument lambda for ``transform`` that takes one struct field."""
    return lambda r: r.getField(name)


def keep_recent(d: DataFrame, max_len: int = 300, out: str = "_from_end") -> DataFrame:
    """Keep each learner's last ``max_len`` rows; ``out`` is the 1-based rank from the end."""
    d = O.running(d, ["user_id"], [("_i", "sum", F.lit(1), True)])
    d = O.whole(d, ["user_id"], [("_total", "count", F.lit(1))])
    d = d.withColumn(out, F.col("_total") - F.col("_i") + 1).drop("_i", "_total")
    return d.where(F.col(out) <= max_len)


def pad_left(col: str | F.Column, max_len: int, fill=0) -> F.Column:
    """Left-pad an array to ``max_len`` with ``fill``."""
    a = F.col(col) if isinstance(col, str) else col
    return F.concat(F.array_repeat(F.lit(fill), F.lit(max_len) - F.size(a)), a)


def pad_sequences(seqs: DataFrame, cols: Sequence[str], max_len: int) -> DataFrame:
    """Fixed-length arrays: zeros on the left, ``mask`` 1 on real steps,
    ``gather_index`` = real steps - 1 (the last real step's position in the
    unpadded sequence)."""
    out = seqs
    for c in cols:
        out = out.withColumn(c, pad_left(c, max_len))
    length = F.col("length")
    return (out.withColumn("mask", pad_left(F.array_repeat(F.lit(1), length), max_len))
               .withColumn("gather_index", (length - 1).cast("int")))


def previous_answer_channel(answer: str = "answer", mask: str = "mask") -> F.Column:
    """Previous answer + 1 (1 wrong, 2 right); 0 on padding and on the first real step."""
    step = F.zip_with(F.col(answer), F.col(mask), lambda a, m: (a + 1) * m)
    n = F.size(F.col(answer))
    shifted = F.concat(F.array(F.lit(0)), F.slice(step, 1, n - 1))
    # Zero the step that follows the padding (the first real step).
    return F.zip_with(shifted, F.concat(F.array(F.lit(0)), F.slice(F.col(mask), 1, n - 1)),
                      lambda s, pm: s * pm)


def model_inputs(seqs: DataFrame, categorical: Sequence[str], continuous: Sequence[str],
                 mask: str = "mask", channel: str = "channel") -> DataFrame:
    """Mask sequences for a model: categories ``(x + 1) * mask``, numbers ``x * mask``,
    the previous-answer channel last among the categories."""
    out = seqs
    for c in categorical:
        out = out.withColumn(f"in_{c}", F.zip_with(F.col(c), F.col(mask), lambda x, m: (x + 1) * m))
    for c in continuous:
        out = out.withColumn(f"in_{c}", F.zip_with(F.col(c), F.col(mask), lambda x, m: x * m))
    return out.withColumn(f"in_{channel}", F.col(channel))


def chunk_histories(d: DataFrame, max_len: int = 300, base: int = 10000) -> DataFrame:
    """Cut histories from the newest end into pseudo-learners.

    ``r`` is the 1-based rank from the newest row and ``chunk = r div
    max_len``, so the newest chunk has ``max_len - 1`` rows. Pseudo ids are
    ``base`` + the rank of (user_id descending, chunk ascending).
    """
    d = keep_recent(d, max_len=2**62, out="_r")
    d = d.withColumn("chunk", F.floor(F.col("_r") / max_len).cast("int"))
    pairs = d.select("user_id", "chunk").distinct()
    ranked = O.global_rank(pairs, [F.desc("user_id"), "chunk"], F.negative(F.floor(F.col("user_id") / 64)), "_pr")
    return (d.join(ranked, ["user_id", "chunk"], "left")
             .withColumn("pseudo_user", (F.col("_pr") + base).cast("long")).drop("_pr", "_r"))


def score_sequences(seqs: DataFrame, make_predict_fn: Callable, cols: Sequence[str], max_len: int,
                    batch_size: int = 256, out: str = "prediction") -> DataFrame:
    """Run a sequence model in Arrow batches and keep the last step's probability.

    ``make_predict_fn`` follows ``pyspark.ml.functions.predict_batch_udf``: it
    returns a function of NumPy arrays ``(batch, max_len)`` (one per column
    of ``cols``, in order) to per-step probabilities ``(batch, max_len)``.
    With left padding the last real step is the final position.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import FloatType

    def make_last():
        fn = make_predict_fn()

        def last(*arrays):
            probs = fn(*arrays)
            return probs[:, -1]
        return last

    udf = predict_batch_udf(make_last, return_type=FloatType(), batch_size=batch_size,
                            input_tensor_shapes=[[max_len] for _ in cols])
    return seqs.withColumn(out, udf(*[F.col(c).cast("array<float>") for c in cols]).cast("double"))
