"""Fitted target statistics, test and item catalog facts, and lookups.

Fitted tables are keyed DataFrames (never driver-side dicts), so they grow
with the data without passing through the driver. Joins against them are
left joins: broadcast joins for item, test and tag tables, and a shuffle
join for learner-keyed tables, which grow with the number of learners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.functions.scalars import category, item_number

KEY_KINDS = {"item": "item_id", "test": "test_id", "tag": "tag", "user": "user_id"}


def target_stats(train: DataFrame, kinds: Sequence[str] = ("item", "test", "tag", "user")) -> DataFrame:
    """Mean, sum (right answers) and count of ``answer`` per key, one table for all kinds.

    The row's own label is included and there is no smoothing. A NULL key
    forms no group; rows with a NULL answer are not counted.
    """
    answered = train.where(F.col("answer").isNotNull())

    def per(kinds: Sequence[str]) -> DataFrame:
        # Rows are counted per combination of keys first: there are few of items, tests and tags.
        cells = answered.groupBy(*[KEY_KINDS[k] for k in kinds]).agg(
            F.sum("answer").alias("_s"), F.count_if(F.col("answer") == 1).alias("_right"), F.count(F.lit(1)).alias("_n"))
        keys = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(KEY_KINDS[k]).cast("string").alias("key")) for k in kinds])
        return (cells.select(F.explode(keys).alias("_k"), "_s", "_right", "_n").where("_k.key IS NOT NULL").groupBy("_k.kind", "_k.key")
                     .agg((F.sum("_s").cast("double") / F.sum("_n")).alias("mean"), F.sum("_right").alias("sum"), F.sum("_n").alias("count")))

    catalog = [k for k in kinds if k != "user"]
    parts = [per(ks) for ks in (catalog, [k for k in kinds if k == "user"]) if ks]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def apply_lookup(df: DataFrame, fitted: DataFrame, kind: str, prefix: str | None = None,
                 fields: Sequence[str] = ("mean", "sum", "count")) -> DataFrame:
    """Attach one kind of fitted statistic as ``{prefix}_{field}``; unseen keys give NULL.

    Items, tests and tags are few, whatever the log's size, so their statistics
    are broadcast and ``df`` keeps its place.
    """
    col = KEY_KINDS[kind]
    prefix = prefix or kind
    look = (fitted.where(F.col("kind") == kind)
                  .select(F.col("key").alias("_key"), *[F.col(f).alias(f"{prefix}_{f}") for f in fields]))
    return (df.withColumn("_key", F.col(col).cast("string"))
              .join(look if kind == "user" else F.broadcast(look), "_key", "left").drop("_key"))


def category_signature(log: DataFrame) -> DataFrame:
    """A learner's distinct test categories, sorted and joined (e.g. '137')."""
    return (log.groupBy("user_id")
               .agg(F.array_sort(F.collect_set(category())).alias("_cats"))
               .select("user_id", F.array_join("_cats", "").alias("signature"),
                       F.size("_cats").cast("long").alias("n_categories")))


def test_number_profile(log: DataFrame) -> DataFrame:
    """Per test: highest item number and distinct items."""
    return log.groupBy("test_id").agg(F.max(item_number()).alias("max_item"),
                                      F.count_distinct("item_id").alias("n_items"))


def tests_with_gaps(log: DataFrame) -> DataFrame:
    """Tests whose highest item number differs from their count of distinct items."""
    return test_number_profile(log).where(F.col("max_item") != F.col("n_items"))


def item_order(log: DataFrame) -> DataFrame:
    """0-based rank of each item's number within its test, closing gaps.

    Ranks are taken on the distinct (test, item) table, whose groups are
    bounded by a test's item count.
    """
    from pyspark.sql import Window
    pairs = log.select("test_id", "item_id").distinct().withColumn("_num", item_number())
    w = Window.partitionBy("test_id").orderBy("_num")
    return pairs.select("test_id", "item_id", (F.dense_rank().over(w) - 1).cast("int").alias("order"))


def distinct_pairs(train: DataFrame, score: DataFrame) -> DataFrame:
    """Distinct (test, item) pairs of two logs and which log each occurs in."""
    a = train.select("test_id", "item_id", F.lit(1).alias("_t"), F.lit(0).alias("_s"))
    b = score.select("test_id", "item_id", F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    return (a.unionByName(b).groupBy("test_id", "item_id")
             .agg((F.max("_t") == 1).alias("in_train"), (F.max("_s") == 1).alias("in_score")))
