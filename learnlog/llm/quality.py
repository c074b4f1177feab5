"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are fitted: one to all texts, one to
labelled good ones. A text's log weight is the mean, over its n-grams, of the log
ratio of their probabilities: how much more likely the text is as a good one than
as any. Documents are then drawn without replacement in proportion to their
weights: with Gumbel noise added to each log weight, the ``k`` highest are such a
draw. ``k`` is the number of documents whose weight passes the cut that best
separates labelled documents not used in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm import words as W
from learnlog.llm.tables import stored

BUCKETS = 1 << 15
# Labelled documents used, half to fit the model of good texts and half to find the cut.
MOST_LABELS = 20_000
# N-grams' worth of belief that good texts are like all others.
PRIOR = 1e5
# Weights are raised to this power before the draw: high values leave little to chance.
SHARPNESS = 1000.0

# Letters of one case, digits and bytes above 127 look alike; other signs stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97


def gram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the n-grams that end at each word, four to a word, and where texts begin.

    These are the word, the pair of words (one bucket for all repeated words),
    the word's shape and the pair of shapes.
    """
    for _, _, data, bounds in W.text_chunks(column):
        words, at = W.word_hashes(data, bounds, lower=False)
        shapes, _ = W.word_hashes(_SHAPE[data], bounds, lower=False)
        grams = np.zeros((len(words), 4), W.U64)
        grams[:, 0], grams[:, 2] = words, W.mix(shapes)
        grams[1:, 1] = np.where(words[1:] == words[:-1], 1, W.mix(words[:-1] * W.U64(31) + words[1:]))
        grams[1:, 3] = W.mix(shapes[:-1] * W.U64(37) + shapes[1:])
        begins = at[:-1][at[:-1] < at[1:]]
        grams[begins, 1] = grams[begins, 3] = 0
        yield (grams % W.U64(BUCKETS)).astype(np.int64), at


def gram_counts(docs: DataFrame, good: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams per bucket in all texts and in the ``good`` ones: two arrays of fixed size."""
    # At most MOST_LABELS ids.
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    marked = texts.join(F.broadcast(good.select("doc", F.lit(True).alias("good"))), "doc", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good, row = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool), 0
            for grams, at in gram_buckets(batch.column(0)):
                seen[0] += np.bincount(grams.ravel(), minlength=BUCKETS)
                mine = good[row:row + len(at) - 1]
                row += len(at) - 1
                if mine.any():
                    seen[1] += np.bincount(grams[np.repeat(mine, np.diff(at))].ravel(), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen[0]), pa.array(seen[1])], names=["bucket", "n", "good"])

    rows = marked.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect()
    every, some = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, g in rows:
        every[bucket], some[bucket] = n, g
    return every, some


def log_ratios(every: np.ndarray, good: np.ndarray) -> np.ndarray:
    raw = (every + 1) / (every.sum() + BUCKETS)
    return np.log((good + PRIOR * raw) / (good.sum() + PRIOR) / raw)


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that separates good from bad with the fewest errors, halfway between neighbours.

    Of equally good cuts it is the one in the widest gap. Without examples of
    both kinds there is no cut, and everything passes.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    errors = np.concatenate(([0], np.cumsum(g))) + np.concatenate((np.cumsum(~g[::-1])[::-1], [0]))
    gaps = np.diff(w, prepend=w[0] - 1e-9, append=w[-1] + 1e-9)
    at = int(np.lexsort((-gaps, errors + (gaps == 0) * len(w)))[0])
    return float(w[0] - 1e-9 if at == 0 else w[-1] + 1e-9 if at == len(w) else (w[at - 1] + w[at]) / 2)


def log_weights(docs: DataFrame, ratios: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc, log_weight`` per row; 0 for a text without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [np.zeros(0)]
            for grams, at in gram_buckets(batch.column(1)):
                sums = np.concatenate(([0.0], np.cumsum(ratios[grams].sum(1))))
                means.append((sums[at[1:]] - sums[at[:-1]]) / np.maximum(1, 4 * np.diff(at)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(means))], names=["doc", "log_weight"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(score, "doc long, log_weight double")


def kth_highest(scores: DataFrame, k: int, bins: int = 4096) -> float:
    """The ``k``-th highest ``priority``, from counts in ever narrower ranges."""
    low, high = scores.agg(F.min("priority"), F.max("priority")).first()
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col("priority") - low) / width), F.lit(bins - 1))
        counts = (scores.where(F.col("priority").between(low, high)).groupBy(at.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("priority").alias("low"), F.max("priority").alias("high"))
                  .orderBy(F.desc("bin")).collect())
        for row in counts:
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
    return low


def quality_draw(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 quality_col: str = "quality", seed: int = 7) -> DataFrame:
    """``doc, log_weight, priority, kept`` for every row of ``docs``.

    ``labels`` has the id and 1 (good) or 0 for some documents; null labels and
    ids are ignored. The draw depends on ids and ``seed`` alone, so repeated
    rows are kept or rejected together, and reruns agree. Texts that are null
    or have no word have weight 0. Ties at the last place are all kept.
    """
    sample = labels.select(F.col(id_col).alias("doc"), (F.col(quality_col) > 0).alias("good")).dropna()
    sample = sample.groupBy("doc").agg(F.min("good").alias("good"))
    sample = stored(sample.orderBy(F.xxhash64("doc", F.lit(seed)), "doc").limit(MOST_LABELS), "label-sample")
    fits = F.pmod(F.xxhash64("doc", F.lit(seed + 1)), F.lit(2)) == 0
    ratios = log_ratios(*gram_counts(docs, sample.where(fits & F.col("good")), id_col, text_col))
    chance = (F.pmod(F.xxhash64("doc", F.lit(seed + 2)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = stored(log_weights(docs, ratios, id_col, text_col).withColumn(
        "priority", SHARPNESS * F.col("log_weight") - F.log(-F.log(F.coalesce(chance, F.lit(0.5))))), "log-weights")
    held = scores.join(F.broadcast(sample.where(~fits)), "doc").select("log_weight", "good").toPandas()
    cut = best_cut(held["log_weight"].to_numpy(float), held["good"].to_numpy(bool))
    k = scores.where(F.col("log_weight") >= F.lit(cut)).count()
    last = kth_highest(scores, k) if k else float("inf")
    return scores.withColumn("kept", F.col("priority") >= F.lit(last))
