"""Mixing sources to target weights.

Every source gets a target number of words; the quotient of target and size is
its repetition rate. A document is taken ``floor(rate)`` times, and once more
with a probability of the rate's fraction, drawn from a hash of its id. Of a few
hash seeds each source uses the one whose draw comes nearest to its target, so
that small sources with some very long documents meet theirs as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.tables import stored

WEIGHTS = (5, 2, 1)
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc: Column, seed: Column | int) -> Column:
    """A number from 0 to 1 that depends on nothing but the id and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(doc, seed.cast("long")), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)``, one row per source, from rows ``(source, size)``.

    Sources in code point order (null last) take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is cut off goes to the other sources by weight. The targets are
    ``least(most * size, level * weight)`` with one level for all, which a
    running sum over the sources by ``size / weight`` finds.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rated = total.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    rated = rated.withColumn("most", most * F.col("source_size"))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    rated = rated.withColumn("level", level)
    # The first source that its share does not fill sets the level; if none does, all are full.
    filled = F.col("most") / F.col("weight")
    rated = rated.withColumn("level", F.min(F.when(F.col("level") <= filled, F.struct(filled, "level"))).over(everything)["level"])
    return rated.select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` from rows ``(doc, source, size)``."""
    targets = stored(source_targets(sizes, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mixing-targets")
    part = F.col("rate") - F.floor("rate")
    same = sizes["source"].eqNullSafe(targets["source"])
    extra = [F.sum(F.when(draw(F.col("doc"), s) < part, F.col("size")).otherwise(0)).alias(f"extra{s}") for s in range(SEEDS)]
    drawn = sizes.join(targets.select("source", "rate"), same).groupBy(targets["source"], "rate").agg(*extra, F.sum("size").alias("once"))
    off = [F.struct(F.abs(F.col(f"extra{s}") - part * F.col("once")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    seeds = drawn.select(F.col("source").alias("_source"), F.array_min(F.array(*off))["seed"].alias("seed"))
    return stored(targets.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mixing-plan")


def copies_to_take(doc: Column) -> Column:
    """How often the mix takes a document, given its source's ``rate`` and ``seed``."""
    whole = F.floor("rate")
    return (whole + (draw(doc, F.col("seed")) < F.col("rate") - whole).cast("int")).cast("int")


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **mix) -> DataFrame:
    """``doc, size, source_size, target, copies`` for every row.

    A null text has size 0; null is a source of its own. Repeated rows count
    each time, and all draw alike.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "text-sizes")
    plan = mixing_plan(sizes, **mix)
    joined = sizes.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc", "size", "source_size", "target", copies_to_take(F.col("doc")).alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **mix) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, no column added."""
    sizes = stored(docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "text-sizes")
    plan = mixing_plan(sizes, **mix)
    joined = docs.join(plan, docs[source_col].cast("string").eqNullSafe(plan["source"]))
    whole = F.floor(plan["rate"])
    extra = (draw(docs[id_col], plan["seed"]) < plan["rate"] - whole).cast("int")
    taken = F.explode(F.array_repeat(F.lit(1), (whole + extra).cast("int")))
    return joined.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), taken).select("row.*")
