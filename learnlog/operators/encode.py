"""Encoders and scalers with separate fit and apply steps.

Each fit returns a keyed DataFrame (a vocabulary ``(column, value, id)`` or
a one-row moments table) that can be stored with
:func:`learnlog.sources.sinks.save_fitted` and applied to scoring data, so
scoring never refits on its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.operators import ordered as O

UNKNOWN = "unknown"


def fit_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Vocabulary per column: distinct non-NULL values as text plus 'unknown',
    sorted by text (code-point order), ids from 0."""
    parts = [df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
             for c in cols]
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    unknown = df.sparkSession.createDataFrame([(c, UNKNOWN) for c in cols], "column string, value string")
    vals = vals.unionByName(unknown).distinct()
    # Leading characters of a text are an order-preserving bucket of it.
    ranked = O.global_rank(vals, ["value"], F.substring("value", 1, 6), "id", partition=["column"])
    return ranked.select("column", "value", F.col("id").cast("int").alias("id"))


def apply_labels(df: DataFrame, vocab: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Replace each value by its id; NULL or unseen values take the 'unknown' id."""
    unk = vocab.where(F.col("value") == UNKNOWN).select("column", F.col("id").alias("_unk"))
    for c in cols:
        look = vocab.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("id").alias("_id"))
        u = unk.where(F.col("column") == c).select("_unk")
        df = (df.withColumn("_v", F.col(c).cast("string")).join(look, "_v", "left").transform(lambda x, u=u: O.with_scalars(x, u))
                .withColumn(f"{c}{suffix}", F.coalesce("_id", "_unk").cast("int")).drop("_v", "_id", "_unk"))
    return df


def one_hot(df: DataFrame, col: str, classes: Sequence, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per class (``{prefix}{class}``); no class dropped, unseen gives all zeros."""
    prefix = prefix if prefix is not None else col
    return df.select("*", *[(F.col(col) == F.lit(v)).cast("int").alias(f"{prefix}{v}") for v in classes])


def fit_offsets(df: DataFrame, cols: Sequence[str], order: str = "row_id") -> DataFrame:
    """One id space over several columns, numbered by first appearance.

    Within a column values are ordered by the smallest ``order`` at which they
    appear; ids start at 1 and run on from column to column. 0 stays free for
    a missing value.
    """
    values = F.array(*[F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)])
    firsts = (df.select(F.col(order).alias("_o"), F.explode(values).alias("_v")).where(F.col("_v.value").isNotNull())
                .groupBy("_v._ci", "_v.column", "_v.value").agg(F.min("_o").alias("_first")))
    bucket = F.struct(F.col("_ci"), F.floor(F.col("_first") / F.lit(1 << 16)))
    ranked = O.global_rank(firsts, ["_ci", "_first", "value"], bucket, "_r")
    return ranked.select("column", "value", (F.col("_r") + 1).cast("int").alias("id"))


def apply_offsets(df: DataFrame, vocab: DataFrame, cols: Sequence[str], suffix: str = "_enc") -> DataFrame:
    """Replace values by their shared ids; missing or unseen values give 0."""
    for c in cols:
        look = vocab.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("id").alias("_id"))
        df = (df.withColumn("_v", F.col(c).cast("string")).join(look, "_v", "left")
                .withColumn(f"{c}{suffix}", F.coalesce("_id", F.lit(0)).cast("int")).drop("_v", "_id"))
    return df


def fit_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``{c}_min`` and ``{c}_max`` per column."""
    return df.agg(*[F.min(c).alias(f"{c}_min") for c in cols], *[F.max(c).alias(f"{c}_max") for c in cols])


def min_max_scale(df: DataFrame, ranges: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min) with fitted min and max; a constant column gives 0.

    The one-row range table is attached as constants.
    """
    df = O.with_scalars(df, ranges)
    for c in cols:
        lo, hi = F.col(f"{c}_min"), F.col(f"{c}_max")
        df = df.withColumn(f"{c}{suffix}", F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return df.drop(*[f"{c}_min" for c in cols], *[f"{c}_max" for c in cols])


def fit_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``{c}_mean`` and ``{c}_sd`` (population deviation) per column."""
    return df.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols], *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols])


def standard_scale(df: DataFrame, moments: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / sd with fitted moments; a constant column gives 0."""
    df = O.with_scalars(df, moments)
    for c in cols:
        mu, sd = F.col(f"{c}_mean"), F.col(f"{c}_sd")
        df = df.withColumn(f"{c}{suffix}", F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mu) / sd))
    return df.drop(*[f"{c}_mean" for c in cols], *[f"{c}_sd" for c in cols])


def cardinalities(vocab: DataFrame) -> DataFrame:
    """Classes per encoded column and their total, to size model inputs."""
    per = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("classes"))
    total = per.agg(F.sum("classes").alias("classes")).select(F.lit("total").alias("column"), "classes")
    return per.unionByName(total).select("column", F.col("classes").cast("long"))
