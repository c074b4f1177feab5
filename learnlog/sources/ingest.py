"""Loading raw deliveries into clean tables: validation, quarantine and merges.

Inputs are read with declared schemas. Redelivered copies share a
``row_id`` and are identical, so each ``row_id`` is kept once. Rows that
fail a check are not dropped silently: they are written with a reason to a
quarantine table next to the clean one.

The merge of answer-log deliveries keeps a versioned table, cut into buckets
of consecutive row_ids. A merge writes the buckets that its delivery touches
anew, into a fresh folder, and only then records the delivery with those
buckets in a journal. Readers use the newest recorded version of each bucket,
so a merge that stops part way leaves the table as it was; running it again
writes a fresh folder, and repeating a recorded delivery is a no-op.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.functions.scalars import ITEM_ID_PATTERN, TEST_ID_PATTERN, ids_agree
from learnlog.operators.content import build_catalog
from learnlog.sources import journal, schemas
from learnlog.sources.tables import read_table

ANSWER_COLUMNS = ["row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag"]


def answer_check(source: str) -> F.Column:
    """Reason a raw answer row is invalid, or NULL when it is valid.

    ``source`` 'score' also accepts answer -1 (the row to predict). Ids must
    match their patterns exactly: no other case and no padding.
    """
    answers = [0, 1, -1] if source == "score" else [0, 1]
    item, test = F.col("item_id"), F.col("test_id")
    return (F.when(~(item.rlike(ITEM_ID_PATTERN) & (F.length(item) == 10)), F.lit("malformed item_id"))
             .when(~(test.rlike(TEST_ID_PATTERN) & (F.length(test) == 10)), F.lit("malformed test_id"))
             .when(~ids_agree(), F.lit("item_id and test_id disagree"))
             .when(F.col("answer").isNull() | ~F.col("answer").isin(*answers), F.lit("bad answer code")))


def checked_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Both answer logs, each (source, row_id) once, with a ``reason`` (NULL when valid)."""
    parts = []
    for name, source in (("answer_log", "train"), ("scoring_log", "score")):
        raw = read_table(spark, folder, name).dropDuplicates(["row_id"])
        parts.append(raw.select(F.lit(source).alias("source"), *ANSWER_COLUMNS,
                                answer_check(source).alias("reason")))
    return parts[0].unionByName(parts[1])


def ingest_answer_logs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the clean answer table (partitioned by source) and its quarantine; return the clean table.

    Target rows keep their place with answer NULL.
    """
    checked = checked_answers(spark, folder)
    clean_path = os.path.join(out_dir, "answers")
    quarantine_path = os.path.join(out_dir, "quarantine")
    # One pass computes the checks; both writes read the persisted result.
    checked = checked.persist()
    (checked.where(F.col("reason").isNull())
            .select("source", *[F.when(F.col("answer") == -1, None).otherwise(F.col("answer")).alias("answer")
                                if c == "answer" else F.col(c) for c in ANSWER_COLUMNS])
            .write.mode("errorifexists").partitionBy("source").parquet(clean_path))
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    checked.unpersist()
    clean = spark.read.parquet(clean_path)
    return clean.select("source", *[F.col(c).cast(schemas.ANSWER_LOG[c].dataType) for c in ANSWER_COLUMNS])


def checked_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content events, each row_id once, joined to the catalog, with a ``reason`` (NULL when valid).

    The catalog holds one row per (type, id); the join adds no rows.
    """
    log = read_table(spark, folder, "content_log").dropDuplicates(["row_id"])
    catalog = build_catalog(read_table(spark, folder, "questions"), read_table(spark, folder, "lectures")) \
        .select("content_type_id", "content_id", "part", "tags", F.lit(True).alias("_known"))
    joined = log.join(catalog, ["content_type_id", "content_id"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no catalog entry"))
    return joined.withColumn("reason", reason).drop("_known")


def ingest_content_log(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the enriched clean content table and its quarantine; return the clean table.

    On lectures the -1 placeholders of user_answer and answered_correctly
    become NULL.
    """
    checked = checked_content(spark, folder).persist()
    lecture = F.col("content_type_id") == 1
    cols = [F.when(lecture & (F.col(c) == -1), None).otherwise(F.col(c)).alias(c)
            if c in ("user_answer", "answered_correctly") else F.col(c)
            for c in schemas.CONTENT_LOG.fieldNames()]
    clean_path = os.path.join(out_dir, "content")
    checked.where(F.col("reason").isNull()).select(*cols, "part", "tags") \
        .write.mode("errorifexists").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    checked.unpersist()
    return spark.read.parquet(clean_path)


# Consecutive row_ids per bucket: some 150 MB of answers. The buckets, not their size, grow with the table.
BUCKET_ROWS = 10_000_000


class VersionedTable:
    """A table keyed by the integer column ``key`` that deliveries are merged into.

    Layout under ``root``: ``versions/<uuid>/bucket=<n>/`` holds the buckets
    that one merge wrote; ``commits`` is the journal, with an entry for each
    bucket of each committed delivery. New rows mostly have new ids, so a small
    delivery rewrites the last few buckets and leaves the rest in place. One
    merge may run at a time. Rows without a key count as copies of each other.
    """

    ENTRY = "seq long, delivery string, bucket long, folder string"

    def __init__(self, spark: SparkSession, root: str, schema=schemas.ANSWER_LOG, key: str = "row_id",
                 bucket_rows: int = BUCKET_ROWS):
        self.spark, self.root, self.schema, self.key = spark, root, schema, key
        self.bucket = F.coalesce(F.expr(f"`{key}` div {bucket_rows}"), F.lit(0))

    def commits(self) -> DataFrame:
        """``seq, delivery, bucket, folder`` of all committed deliveries; an empty delivery has no bucket."""
        return journal.entries(self.spark, os.path.join(self.root, "commits"), self.ENTRY)

    def _read(self, commits: DataFrame, buckets: set[int] | None = None) -> DataFrame:
        newest = commits.where("bucket is not null").groupBy("bucket").agg(F.max_by("folder", "seq").alias("folder"))
        paths = [os.path.join(self.root, r.folder) for r in newest.collect() if buckets is None or r.bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        return self._read(self.commits())

    def merge(self, delivery: DataFrame, delivery_id: str) -> bool:
        """Insert new keys and replace known ones; False when already committed."""
        commits = self.commits()
        last, known = commits.agg(F.max("seq"), F.bool_or(F.col("delivery") == delivery_id)).first()
        if known:
            return False
        seq = 0 if last is None else last + 1
        touched = {r[0] for r in delivery.select(self.bucket).distinct().collect()}
        entries = [(seq, delivery_id, None, None)]
        if touched:
            incoming = delivery.select(*self.schema.fieldNames()).dropDuplicates([self.key])
            replaced = incoming.select(F.col(self.key).alias("_key"))
            kept = self._read(commits, touched).join(replaced, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
            version = os.path.join("versions", uuid.uuid4().hex)
            # Rebalancing gives each bucket few files, and a large one more than one task.
            (kept.unionByName(incoming).withColumn("bucket", self.bucket).hint("rebalance", "bucket")
                 .write.mode("errorifexists").partitionBy("bucket").parquet(os.path.join(self.root, version)))
            entries = [(seq, delivery_id, b, os.path.join(version, f"bucket={b}")) for b in sorted(touched)]
        journal.append(self.spark, os.path.join(self.root, "commits"), entries, self.ENTRY)
        return True


# The first delivery holds the rows shown before this instant; the second is the whole log again.
FIRST_DELIVERY_END = "2020-07-01 00:00:00"


def answer_log_deliveries(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    log = read_table(spark, folder, "answer_log")
    first = log.where(F.col("ts") < F.to_timestamp_ntz(F.lit(FIRST_DELIVERY_END)))
    return [("first", first), ("full", log)]


def upsert_answer_log(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Merge both deliveries into the table at ``root`` and return its current version."""
    table = VersionedTable(spark, root)
    for delivery_id, rows in answer_log_deliveries(spark, folder):
        table.merge(rows, delivery_id)
    return table.current()
