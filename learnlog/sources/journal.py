"""Journals: small append-only tables that say which written data counts.

A job first writes its data to a fresh folder and then appends the folder's name
to a journal. Readers only follow the journal, so data of a job that stopped
part way is never seen. Spark writes the entries as a single file, which appears
whole or not at all on any file system that Spark can write to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def append(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Add ``rows`` to the journal at ``path``, all of them at once."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(path)


def entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All entries of the journal at ``path``; none if nothing was ever appended."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
