"""Per-learner progress tables maintained while a log arrives as a stream.

Each job is a Structured Streaming query: the file source reads the log,
``dropDuplicates(['row_id'])`` keeps every row_id it has seen in the state
store, so a redelivered row counts once however far apart its copies
arrive, and a running aggregation per (learner, test) or (learner,
bundle) follows; each micro-batch rolls those groups up to learners. No watermark is set
because late rows must count fully; the de-duplication state therefore
grows with the number of distinct row_ids and lives, partitioned by row_id,
in the checkpoint (RocksDB when the session asks for it).

After every micro-batch the full per-learner table is written as a new
version next to the checkpoint and then entered in a journal, so readers
never see a half-written table. A restart with the same checkpoint resumes
from the last committed batch.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.sources import journal, schemas

ENTRY = "batch long, folder string"


def _publisher(out_dir: str, rollup):
    """foreachBatch function: roll the batch's groups up to learners, write the
    result as a version of its own and enter it in the journal."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop gets a new folder: readers may be using the old one.
        folder = os.path.join("versions", f"{batch_id:09d}-{uuid.uuid4().hex[:12]}")
        rollup(batch).write.mode("errorifexists").parquet(os.path.join(out_dir, folder))
        journal.append(batch.sparkSession, os.path.join(out_dir, "published"), [(batch_id, folder)], ENTRY)
    return publish


def latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published version of a progress table."""
    published = journal.entries(spark, os.path.join(out_dir, "published"), ENTRY)
    folder = published.agg(F.max_by("folder", "batch")).first()[0]
    if folder is None:
        raise FileNotFoundError(f"no progress table was published below {out_dir}")
    return spark.read.parquet(os.path.join(out_dir, folder))


def run(spark: SparkSession, groups: DataFrame, rollup, out_dir: str) -> DataFrame:
    """Process everything available now, then return the published table.

    ``groups`` is the streaming aggregation (complete mode: every batch sees
    all groups); ``rollup`` turns it into the per-learner table.
    """
    q = (groups.writeStream.outputMode("complete")
               .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
               .foreachBatch(_publisher(out_dir, rollup))
               .trigger(availableNow=True)
               .start())
    q.awaitTermination()
    return latest(spark, out_dir)


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``; a single file streams from its folder, filtered by name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    name = os.path.basename(path.rstrip("/"))
    if [unquote(os.path.basename(f)) for f in spark.read.schema(schema).parquet(path).inputFiles()] == [name]:
        reader = reader.option("pathGlobFilter", name)
        path = os.path.dirname(path.rstrip("/"))
    return reader.parquet(path)


def user_test_groups(answers: DataFrame) -> DataFrame:
    """Streaming state per (learner, test): rows, right answers, first and last ts.

    Keyed by (learner, test), so no state row grows with a learner's whole
    history.
    """
    once = answers.dropDuplicates(["row_id"])
    return once.groupBy("user_id", "test_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("answer") == 1).alias("right"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def user_rollup(groups: DataFrame) -> DataFrame:
    """Per-learner rows, right answers, accuracy, first and last ts and tests taken."""
    g = groups.groupBy("user_id").agg(F.sum("rows").alias("rows"), F.sum("right").alias("right"),
                                      F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                      F.count(F.lit(1)).alias("tests"))
    return g.select("user_id", F.col("rows").cast("long"), F.col("right").cast("long"),
                    (F.col("right") / F.col("rows")).alias("accuracy"), "first_ts", "last_ts",
                    F.col("tests").cast("long"))


def bundle_groups(events: DataFrame) -> DataFrame:
    """Streaming state per (learner, bundle): question, correct, lecture and explained counts and last clock."""
    once = events.dropDuplicates(["row_id"])
    question = F.col("content_type_id") == 0
    return once.groupBy("user_id", "task_container_id").agg(
        F.count_if(question).alias("questions"),
        F.count_if(question & (F.col("answered_correctly") == 1)).alias("correct"),
        F.count_if(F.col("content_type_id") == 1).alias("lectures"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(question & F.coalesce(F.col("prior_question_had_explanation"), F.lit(False))).alias("explained"))


def content_rollup(groups: DataFrame) -> DataFrame:
    """Per-learner questions, correct answers, lectures, bundles, last clock and explained questions."""
    g = groups.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("questions", "correct", "lectures")],
                                      F.count(F.lit(1)).alias("bundles"),
                                      F.max("last_timestamp").alias("last_timestamp"),
                                      F.sum("explained").alias("explained"))
    return g.select("user_id", *[F.col(c).cast("long") for c in
                                 ("questions", "correct", "lectures", "bundles", "last_timestamp", "explained")])


def stream_user_progress(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-learner progress over the answer-log files under ``source``."""
    return run(spark, user_test_groups(read_stream(spark, source, schemas.ANSWER_LOG, max_files)),
               user_rollup, out_dir)


def stream_content_progress(spark: SparkSession, source: str, out_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Per-learner progress over the content-log files under ``source``."""
    return run(spark, bundle_groups(read_stream(spark, source, schemas.CONTENT_LOG, max_files)),
               content_rollup, out_dir)

