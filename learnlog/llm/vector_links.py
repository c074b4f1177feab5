"""Near-duplicate vectors with spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it.
Vectors at a small angle pass mostly the same filters, so only vectors that share
a filter are compared. Directions come from a random product code: the
coordinates are turned at random and cut in two halves, each half has a short
list of code words, and every pair of code words is one direction. A vector's
product with a direction is the sum of two products, so all directions it
exceeds are read off two sorted lists without trying each of them.

Pairs that share a filter are compared in double precision inside tasks; each
link is counted at the lowest filter the two share, so counts are exact and no
pair leaves a task. Caps are made as wide as it takes for nearly all pairs to share
a filter, which with a few dimensions means few filters with many vectors each.
Such filters are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.components import components
from learnlog.llm.tables import stored

# Filters a vector passes: each vector's cap is as wide as that takes, so none is left without.
PASSED = 40
# Share of random pairs at the least cosine that must have a filter in common; closer pairs share more.
RECALL = 0.999
# Vectors a filter should hold on average, if RECALL allows; more vectors get more and narrower filters.
HELD = 100
BLOCK = 1500


def product_code(dim: int, vectors: int, cosine: float = 0.95, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of code words, as columns over all coordinates.

    There are as many words as :data:`HELD` asks for, or fewer if too many pairs
    would be missed. With the fewest, any two vectors share a filter, as each
    passes more than half of them.
    """
    words = max(24, math.ceil(math.sqrt(PASSED * max(1, vectors) / HELD)))
    fewest = math.ceil(math.sqrt(PASSED))
    pairs = random_pairs(dim, cosine)
    while True:
        rng = np.random.default_rng(seed)
        turn = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        half = (dim + 1) // 2
        code = []
        for part in (turn[:, :half], turn[:, half:]):
            w = rng.normal(size=(part.shape[1], words))
            code.append(part @ (w / np.maximum(np.linalg.norm(w, axis=0), 1e-12)))
        if words == fewest or share_a_filter(*pairs, (code[0], code[1])) >= RECALL:
            return code[0], code[1]
        words = max(fewest, words * 3 // 4)


def random_pairs(dim: int, cosine: float, n: int = 4000, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors ``x`` and ``y`` with the given cosine between those of the same row."""
    x, y = np.random.default_rng(seed).normal(size=(2, n, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    return x, cosine * x + math.sqrt(max(0.0, 1 - cosine**2)) * y


def share_a_filter(x: np.ndarray, y: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> float:
    """The share of rows whose two vectors pass a filter in common."""
    both = np.sort(np.concatenate([passed_filters(x, code), passed_filters(y, code)], axis=1), axis=1)
    return float((both[:, 1:] == both[:, :-1]).any(1).mean())


def passed_filters(x: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each unit vector the sorted numbers of the :data:`PASSED` directions it exceeds most.

    The pair of the i-th best word on the left and the j-th best on the right is
    outdone by i * j - 1 others, so only pairs with i * j up to PASSED can be among them.
    """
    left, right = x @ code[0], x @ code[1]
    first, second = np.argsort(-left, axis=1)[:, :PASSED], np.argsort(-right, axis=1)[:, :PASSED]
    rank = np.arange(1, first.shape[1] + 1)
    i, j = np.nonzero(rank[:, None] * rank <= PASSED)
    sums = np.take_along_axis(left, first, 1)[:, i] + np.take_along_axis(right, second, 1)[:, j]
    best = np.argpartition(-sums, PASSED - 1, axis=1)[:, :PASSED]
    row = np.arange(len(x))[:, None]
    return np.sort(first[row, i[best]] * left.shape[1] + second[row, j[best]], axis=1)


def unit_rows(vectors: pd.Series | list) -> np.ndarray:
    x = np.array(list(vectors), np.float64)
    # Scaled first, so that squares neither vanish nor overflow.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_in_task(ids: np.ndarray, x: np.ndarray, filters: list[np.ndarray], here: int, split: int,
                  cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, how many links are counted at filter ``here``, and its class within the task.

    With ``split`` > 0 only links between the first ``split`` vectors and the others count.
    """
    n = len(ids)
    lower = [f[f < here] for f in filters]
    known, at = np.unique(np.concatenate(lower), return_inverse=True)
    shares = np.zeros((n, max(1, len(known))), np.float32)
    shares[np.repeat(np.arange(n), [len(f) for f in lower]), at] = 1
    near = np.zeros((n, n), bool)
    for a in range(0, n, 256):
        near[a:a + 256] = x[a:a + 256] @ x.T >= cosine
    np.fill_diagonal(near, False)
    if split:
        near[:split, :split] = near[split:, split:] = False
    some = np.flatnonzero(near.any(1))
    near, shares = near[np.ix_(some, some)], shares[some]
    counts, label = np.zeros(n, np.int64), ids.copy()
    for a in range(0, len(some), 256):
        counts[some[a:a + 256]] = (near[a:a + 256] & (shares[a:a + 256] @ shares.T == 0)).sum(1)
    best = ids[some]
    while len(some):
        # The smallest label around each vector, until nothing changes.
        new = np.minimum(best, np.array([best[row].min() for row in near]))
        if (new == best).all():
            break
        best = new
    label[some] = best
    return counts, label


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """``vec, n_links, component`` for every id: its direct links and the smallest id that links reach.

    Vectors that are null, zero, or hold a null or non-finite component link
    with nothing; so do vectors of different lengths with each other. Of
    repeated rows of an id one counts (the largest vector). Rows without an id
    are left out.
    """
    once = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("vec")).agg(
        F.max(F.col(vector_col).cast("array<double>")).alias("x"))
    once = stored(once, "vectors")
    usable = once.where(F.size("x") > 0).where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    usable = usable.where(F.exists("x", lambda v: v != 0)).withColumn("dim", F.size("x"))
    links, ties = [], []
    # One code for each length of vector, usually a single one.
    for dim, total in usable.groupBy("dim").count().orderBy("dim").collect():
        counts, edges = _links_of_length(usable.where(F.col("dim") == dim), dim, total, cosine)
        links.append(counts)
        ties.append(edges)
    if not links:
        return once.select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component"))
    for more, edges in zip(links[1:], ties[1:], strict=True):
        links[0], ties[0] = links[0].unionByName(more), ties[0].unionByName(edges)
    classes = components(ties[0]).withColumnRenamed("node", "vec")
    return once.select("vec").join(links[0], "vec", "left").join(classes, "vec", "left").select(
        "vec", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec").alias("component"))


def _links_of_length(usable: DataFrame, dim: int, total: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    code = product_code(dim, total, cosine)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                passed = passed_filters(unit_rows(batch.column(1).to_pylist()), code)
                ends = np.cumsum([0] + [len(f) for f in passed])
                filters = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(passed).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), filters], names=["vec", "x", "filters"])

    listed = stored(usable.select("vec", "x").mapInArrow(decode, "vec long, x array<double>, filters array<long>"), "passed-filters")
    passed = listed.select("vec", F.explode("filters").alias("filter"))
    held = stored(passed.groupBy("filter").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "filter-sizes")
    blocks = F.ceil(F.col("held") / BLOCK)
    rows = (listed.withColumn("filter", F.explode("filters")).join(held, "filter")
            .withColumn("block", F.pmod(F.xxhash64("vec"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "vec", "x", "filters"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "vec"])
        ids = group["vec"].to_numpy()
        first = int((group["block"] == group["low"]).sum()) if group["low"].iat[0] != group["high"].iat[0] else 0
        if first == len(ids) or (first == 0 and group["low"].iat[0] != group["high"].iat[0]):
            return pd.DataFrame({"vec": ids[:0], "n": ids[:0], "label": ids[:0]})
        counts, label = links_in_task(ids, unit_rows(group["x"]), list(group["filters"]), int(group["filter"].iat[0]), first, cosine)
        out = pd.DataFrame({"vec": ids, "n": counts, "label": label})
        return out[(counts > 0) | (label != ids)]

    found = stored(rows.groupBy("filter", "low", "high").applyInPandas(compare, "vec long, n long, label long"), "vector-links")
    return (found.groupBy("vec").agg(F.sum("n").alias("n_links")),
            found.where("vec <> label").select(F.col("vec").alias("a"), F.col("label").alias("b")).distinct())
