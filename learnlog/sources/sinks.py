"""Writers and readers for fitted tables, feature tables, predictions and scores.

Paths are taken as given; nothing here deletes a path it did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("auc", T.DoubleType()), T.StructField("acc", T.DoubleType()),
])


def save_fitted(table: DataFrame, path: str) -> str:
    """Store a fitted lookup (statistics or vocabulary) as Parquet; returns the path."""
    table.write.mode("errorifexists").parquet(path)
    return path


def load_fitted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_features(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_predictions(preds: DataFrame, path: str) -> str:
    """CSV with header ``id,prediction``; ``preds`` carries ``id`` already.

    Files hold ranges of ids, so that reading them by name gives all rows in
    ``id`` order; a small table is one file.
    """
    (preds.select(F.col("id").cast("long"), F.col("prediction").cast("double"))
          .repartitionByRange("id").sortWithinPartitions("id")
          .write.mode("errorifexists").option("header", True).csv(path))
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("id BIGINT, prediction DOUBLE").option("header", True).csv(path)


def read_fold_predictions(spark: SparkSession, pattern: str) -> DataFrame:
    """One ``id,prediction`` CSV per fold; the fold number comes from the file path (``fold<k>``)."""
    df = spark.read.schema("id BIGINT, prediction DOUBLE").option("header", True).csv(pattern)
    return df.withColumn("fold", F.regexp_extract(F.col("_metadata.file_path"), r"fold[_=-]?(\d+)", 1).cast("int"))


def read_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """``run, fold, id, prediction`` of all files ``RUN-output_FOLD.csv`` below ``root``.

    Run and fold come from the file's path; a folder may carry the path's name
    in its encoded form, as partitioned writers name it. Files without a fold are left out; ``nan`` is NULL.
    """
    df = (spark.read.schema("id BIGINT, prediction DOUBLE").option("header", True).option("nanValue", "nan")
          .option("recursiveFileLookup", True).csv(root))
    path = F.url_decode(F.url_decode("_metadata.file_path"))
    name = r"([^/]+)-output_([0-9]+)\.csv"
    found = df.select(F.regexp_extract(path, name, 1).alias("run"), F.regexp_extract(path, name, 2).alias("fold"), "id",
                      F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction"))
    return found.where("fold <> ''").withColumn("fold", F.col("fold").cast("int"))


def write_metrics(df: DataFrame, path: str) -> str:
    """Scores per run and fold as JSON lines."""
    df.write.mode("errorifexists").json(path)
    return path


def read_metrics(spark: SparkSession, path: str, schema: T.StructType = METRICS) -> DataFrame:
    return spark.read.schema(schema).json(path)
