"""Exact duplicate texts, found by grouping and kept in an extendible-hash index on shared files.

Texts are equal when they are the same bytes after removing white space. The
index holds one entry per distinct text under its 64-bit key:

* *Chains.* Entries are grouped by key and by the text itself, so texts whose
  keys collide stay apart: their bytes are compared, not only their keys. Each
  entry of a chain keeps a second hash that tells it from the others.
* *Directory.* A bucket is a range of keys with the same leading bits. A bucket
  with more than ``capacity`` entries is split in two by one more bit, again and
  again; the directory doubles until every bucket fits.
* *Files.* Each bucket is written by one task, in key order, to the shared folder
  named by ``spark.checkpoint.dir``; every row of the table then looks up its
  entry there.

Copies are combined before they are shuffled, so a text that makes up a large
part of the table is no burden to any task. Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm.tables import free_name, stored

CAPACITY = 50_000
MAX_DEPTH = 20
ADDRESS = ["key", "tag", "n_bytes"]


def without_space(text: str) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def addressed(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """``keep`` columns with the bare text and its address in the index."""
    rows = docs.select(*keep, F.char_length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("n_points"),
                       without_space(text_col).alias("body"))
    return rows.select("*", F.xxhash64("body").alias("key"), F.xxhash64(F.lit(1), "body").alias("tag"),
                       F.octet_length("body").alias("n_bytes"))


def prefix(key: Column, depth: Column | int) -> Column:
    """The ``depth`` leading bits of a key, as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(64) - depth).cast("int")))


def directory(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``(slot, depth)``: for each leading-bits value of full depth, how many bits its bucket uses.

    A bucket is the shortest prefix that holds ``capacity`` entries or fewer.
    The table has at most ``2 ** MAX_DEPTH`` rows whatever the input.
    """
    full = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)) + 3))
    slots = entries.groupBy(prefix(F.col("key"), full).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(full))))
    levels = levels.withColumn("bucket", F.floor(F.col("slot") / F.pow(F.lit(2.0), F.lit(full) - F.col("depth"))))
    fits = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held")).where((F.col("held") <= capacity) | (F.col("depth") == full))
    return levels.join(fits, ["depth", "bucket"]).groupBy("slot").agg(F.min("depth").alias("depth")).withColumn("full", F.lit(full))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """Write the index of all texts; returns it with the address of every row.

    An index entry has the text's address, SHA-256, number of copies, and
    ``keep_id``: the row with the most code points in its original text, then
    the smallest id.
    """
    rows = stored(addressed(docs, text_col, F.col(id_col).alias("doc")).drop("body"), "text-addresses")
    texts = (addressed(docs, text_col).groupBy(*ADDRESS, "body").agg(F.count(F.lit(1)).alias("group_size"))
             .select(*ADDRESS, "group_size", F.sha2("body", 256).alias("text_sha256")))
    best = F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("doc").isNull().alias("unnamed"), "doc"))
    stays = rows.groupBy(*ADDRESS).agg(best.alias("best")).select(*ADDRESS, F.col("best.doc").alias("keep_id"))
    entries = stored(texts.join(stays, ADDRESS), "index-entries")
    slots = directory(entries, capacity)
    full = slots.agg(F.max("full")).first()[0] or 0
    # At most 2 ** MAX_DEPTH short rows, so the directory fits in every task.
    placed = entries.withColumn("slot", prefix(F.col("key"), full)).join(F.broadcast(slots.drop("full")), "slot")
    owned = placed.withColumn("bucket", F.col("slot") - F.pmod(F.col("slot"), F.pow(F.lit(2.0), F.lit(full) - F.col("depth")).cast("long")))
    index = stored(owned.drop("slot").repartitionByRange("bucket").sortWithinPartitions("bucket", "key", "tag"), "text-index")
    return index, rows


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``doc, keep_id, group_size, text_sha256`` for every row.

    Null, empty and blank texts are equal to each other. Repeated rows are
    copies like any others and share their id's fate. An empty table gives an
    empty result.
    """
    index, rows = build_index(docs, id_col, text_col, capacity)
    return rows.join(index, ADDRESS).select("doc", "keep_id", "group_size", "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Repeated rows of one id become one row; different texts under one id each
    keep a row. Rows without an id cannot be told apart and stay.
    """
    address = F.struct(F.xxhash64(without_space(text_col)), F.octet_length(without_space(text_col)))
    mark = free_name(docs, "address")
    index, rows = build_index(docs, id_col, text_col)
    keep = rows.join(index, ADDRESS).where("doc = keep_id").select("doc", F.struct("key", "n_bytes").alias("address")).distinct()
    marked = docs.withColumn(mark, address)
    once = marked.join(keep, (marked[id_col] == keep["doc"]) & (marked[mark] == keep["address"]), "left_semi").dropDuplicates([id_col, mark]).drop(mark)
    return once.unionByName(docs.where(docs[id_col].isNull()))
