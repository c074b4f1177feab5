"""Abilities of learners and difficulties of items, estimated together.

A learner of ability ``a`` answers an item of difficulty ``b`` right with
probability ``1 / (1 + exp(b - a))``. The estimates minimise the negative log
likelihood of all answers plus half the sum of all squared estimates.

For given difficulties each learner's best ability depends on that learner's
answers only, so tasks find it on the spot. What remains is a smooth
function of the difficulties, minimised by a quasi-Newton method (L-BFGS). Each
of its steps is one pass over the learners, whose answers are kept as counts per
item, so a learner is never larger than the item catalog.

The driver holds some twenty numbers per item and nothing per learner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.operators.ordered import global_rank
from learnlog.session import run_dir

# The penalty makes the function's curvature at least 1, so no estimate is further from the optimum than the slope's length.
SLOPE = 3e-4
MEMORY = 8
MOST_STEPS = 500


def answer_counts(log: DataFrame, items: DataFrame) -> DataFrame:
    """``user_id, items, rows, rights``: per learner the numbers of the items answered, with answers and right ones."""
    cells = log.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("answer").cast("double").alias("r"))
    cells = cells.join(items.select("item_id", "item"), "item_id").groupBy("user_id").agg(F.collect_list(F.struct("item", "n", "r")).alias("c"))
    return cells.select("user_id", F.col("c.item").alias("items"), F.col("c.n").alias("rows"), F.col("c.r").alias("rights"))


def best_abilities(learner: np.ndarray, b: np.ndarray, n: np.ndarray, r: np.ndarray, learners: int) -> np.ndarray:
    """Each learner's ability for difficulties ``b`` of the answered items, by Newton steps of at most 1."""
    a = np.zeros(learners)
    for _ in range(200):
        p = chance(a[learner] - b)
        slope = np.bincount(learner, n * p - r, learners) + a
        step = slope / (np.bincount(learner, n * p * (1 - p), learners) + 1)
        a -= np.clip(step, -1, 1)
        if np.abs(step).max(initial=0) < 1e-10:
            break
    return a


def chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _learners(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), 1000):
        part = batch.slice(start, 1000)
        items, n, r = (part.column(i).flatten().to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        learner = np.repeat(np.arange(len(part)), part.column(1).value_lengths().to_numpy(zero_copy_only=False))
        yield part.column(0), learner, len(part), items, n, r


def cost_and_slope(counts: DataFrame, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The function's value at difficulties ``b``, its slope and the answers' curvature per item."""
    shared = counts.sparkSession.sparkContext.broadcast(b)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = shared.value
        cost, slope, bend = 0.0, np.zeros(len(b)), np.zeros(len(b))
        for batch in batches:
            for _, learner, size, items, n, r in _learners(batch):
                a = best_abilities(learner, b[items], n, r, size)
                x = a[learner] - b[items]
                p = chance(x)
                cost += float((n * np.logaddexp(0, x) - r * x).sum() + (a * a).sum() / 2)
                slope += np.bincount(items, r - n * p, len(b))
                bend += np.bincount(items, n * p * (1 - p), len(b))
        seen = np.flatnonzero(bend)
        columns = [np.append(seen, -1), np.append(slope[seen], cost), np.append(bend[seen], 0.0)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "slope", "bend"])

    found = counts.mapInArrow(sums, "item long, slope double, bend double").groupBy("item").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).toArrow()
    shared.unpersist()
    item, slope, bend = (found.column(c).to_numpy() for c in ("item", "slope", "bend"))
    full, curve, known = b.copy(), np.ones(len(b)), item >= 0
    full[item[known]] += slope[known]
    curve[item[known]] += bend[known]
    return float(slope[~known].sum() + b @ b / 2), full, curve


def fit_difficulties(counts: DataFrame, items: int) -> np.ndarray:
    """The difficulties that minimise the function, each within :data:`SLOPE` of the exact ones."""
    b = np.zeros(items)
    cost, slope, curve = cost_and_slope(counts, b)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MOST_STEPS):
        if np.linalg.norm(slope) <= SLOPE:
            return b
        way, weights = slope.copy(), []
        for moved, turned in reversed(past):
            weights.append((moved @ way) / (moved @ turned))
            way -= weights[-1] * turned
        way /= curve
        for (moved, turned), weight in zip(past, reversed(weights), strict=True):
            way += (weight - (turned @ way) / (moved @ turned)) * moved
        size = 1.0
        while True:
            new = b - size * way
            new_cost, new_slope, new_curve = cost_and_slope(counts, new)
            # Near the optimum the gain is smaller than the rounding of the cost.
            if new_cost <= cost - 1e-4 * size * (slope @ way) + 1e-11 * abs(cost) or size < 1e-6:
                break
            size /= 2
        if (new - b) @ (new_slope - slope) > 0:
            past = [*past, (new - b, new_slope - slope)][-MEMORY:]
        b, cost, slope, curve = new, new_cost, new_slope, new_curve
    raise RuntimeError(f"difficulties did not settle in {MOST_STEPS} steps")


def learner_ability(log: DataFrame, out_dir: str | None = None) -> DataFrame:
    """``kind, key, rows, chance`` for every learner and item of ``log (user_id, item_id, answer)``.

    ``chance`` is a learner's chance on an item of difficulty 0, or that of a
    learner of ability 0 on the item. Rows whose answer is not 0 or 1 are
    left out; a log without others gives an empty table.
    """
    spark = log.sparkSession
    log = log.where(F.col("answer").isin(0, 1))
    per_item = log.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
    path = run_dir(spark, "ability-items", out_dir)
    global_rank(per_item, ["item_id"], F.substring("item_id", 1, 7), out="item").write.parquet(path)
    items = spark.read.parquet(path)
    path = run_dir(spark, "ability-answers", out_dir)
    answer_counts(log, items).write.parquet(path)
    counts = spark.read.parquet(path).persist()
    b = fit_difficulties(counts, items.count())
    counts.unpersist()

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for users, learner, size, numbers, n, r in _learners(batch):
                a = best_abilities(learner, b[numbers], n, r, size)
                rows = np.bincount(learner, n, size).astype(np.int64)
                yield pa.RecordBatch.from_arrays([users, pa.array(rows), pa.array(chance(a))], names=["user_id", "rows", "chance"])

    users = spark.read.parquet(path).mapInArrow(abilities, "user_id long, rows long, chance double")
    hard = spark.createDataFrame(pa.table({"item": np.arange(len(b)), "chance": chance(-b)}))
    found = items.join(hard, "item").select(F.lit("item").alias("kind"), F.col("item_id").alias("key"), "rows", "chance")
    return users.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"), "rows", "chance").unionByName(found)
