"""Typed readers for the project's tables.

Each reader takes the folder that holds one Parquet dataset per table
(``<folder>/<name>.parquet``) and applies the declared schema, so the scan
reads only the columns and row groups that the plan asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


# Text comes back exactly: only an empty field without quotes is NULL, and quotes inside text are doubled.
CSV_OPTIONS = {"header": True, "mode": "FAILFAST", "nullValue": "\u0000", "escape": '"'}


def read_catalog(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the catalog ``name`` (``questions`` or ``lectures``) with its declared types.

    A CSV file must have a header with the catalog's column names.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    return reader.parquet(path) if fmt == "parquet" else reader.options(**CSV_OPTIONS, enforceSchema=False).csv(path)


def read_interactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an answer log.

    Parquet input carries the library's column names. CSV input carries the
    platform's export header (``userID, assessmentItemID, testId, answerCode,
    Timestamp, KnowledgeTag``); it gets typed columns, a parsed timestamp and
    a ``row_id`` that keeps file order (file path, then position), which the
    log's tied timestamps need as a tie-breaker.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.ANSWER_LOG).parquet(path)
    raw = (spark.read.options(**CSV_OPTIONS)
           .schema("userID BIGINT, assessmentItemID STRING, testId STRING, "
                   "answerCode INT, Timestamp STRING, KnowledgeTag INT")
           .csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block")))
    # Position inside a file split: monotonically_increasing_id is ordered
    # within a partition, and one CSV split is one partition.
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    # A split's rows are numbered in place: only one row per split is shuffled.
    split = ["_file", "_block"]
    splits = raw.groupBy(*split).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select(*split, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    ranked = raw.join(F.broadcast(starts), split, "left").withColumn("row_id", F.col("_pos") + F.col("_shift"))
    return ranked.select(
        F.col("row_id").cast("bigint"),
        F.col("userID").alias("user_id"),
        F.col("assessmentItemID").alias("item_id"),
        F.col("testId").alias("test_id"),
        F.when(F.col("answerCode") == -1, None).otherwise(F.col("answerCode")).alias("answer"),
        F.to_timestamp_ntz("Timestamp", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.col("KnowledgeTag").alias("tag"),
    )


def answer_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "answer_log")


def scoring_log(spark: SparkSession, folder: str, target_as_null: bool = True) -> DataFrame:
    """The scoring log; its target rows (answer -1) load as NULL by default."""
    df = read_table(spark, folder, "scoring_log")
    if target_as_null:
        df = df.withColumn("answer", F.when(F.col("answer") == -1, None).otherwise(F.col("answer")))
    return df


def both_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Training and scoring logs stacked, with ``source`` 'train' or 'score'."""
    train = answer_log(spark, folder).withColumn("source", F.lit("train"))
    score = scoring_log(spark, folder).withColumn("source", F.lit("score"))
    return train.unionByName(score)
