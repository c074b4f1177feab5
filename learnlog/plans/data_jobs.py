"""Loading, merging, streaming and content-log jobs.

Jobs that write tables put them in a fresh folder of one run, under
``out_dir`` when given, else under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.operators import content as C
from learnlog.operators import profile as P
from learnlog.session import run_dir
from learnlog.sources import ingest
from learnlog.sources.tables import read_table, table_path
from learnlog.streaming import progress


def ingest_answer_logs_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_answer_logs(spark, folder, run_dir(spark, "ingest_answer_logs", out_dir))


def ingest_content_log_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_content_log(spark, folder, run_dir(spark, "ingest_content_log", out_dir))


def upsert_answer_log_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ingest.upsert_answer_log(spark, folder, run_dir(spark, "upsert_answer_log", out_dir))


def stream_user_progress_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return progress.stream_user_progress(spark, table_path(folder, "answer_log"),
                                         run_dir(spark, "stream_user_progress", out_dir))


def stream_content_progress_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return progress.stream_content_progress(spark, table_path(folder, "content_log"),
                                            run_dir(spark, "stream_content_progress", out_dir))


def build_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_catalog(read_table(spark, folder, "questions"), read_table(spark, folder, "lectures"))


def content_lag_time_table(spark: SparkSession, folder: str) -> DataFrame:
    d = C.lag_time(C.prepare_content(read_table(spark, folder, "content_log")))
    return d.select("row_id", "user_id", "ts_s", "lag_time", "log_lag", "prior_elapsed_s")


def sample_index_table(spark: SparkSession, folder: str) -> DataFrame:
    return C.sample_index(read_table(spark, folder, "content_log").dropDuplicates(["row_id"]))


def null_report_table(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "content_log").dropDuplicates(["row_id"])
    scopes = {"all": log, "first": C.edge_rows(log, last=False), "last": C.edge_rows(log, last=True)}
    return P.null_report(log, scopes).select("scope", "column", F.col("rows").cast("long"),
                                             F.col("nulls").cast("long"))
