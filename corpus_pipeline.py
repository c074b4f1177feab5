"""From raw documents to encoded training text in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back as the next stage's documents:

1. *quality*: documents that the importance draw rejects go;
2. *exact copies*: one document of each group of equal texts stays;
3. *near copies*: one document of each group of similar texts stays;
4. *mixing*: documents are repeated or left out until sources have their shares;
5. *encoding*: texts become piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm import exact_copies, jobs, mixing, pieces, quality, shingle_join
from learnlog.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows whose document the quality draw keeps; rows without an id stay."""
    drawn = quality.quality_draw(docs, table(spark, folder, "labels"))
    rejected = drawn.where(~F.col("kept")).select("doc")
    return docs.join(rejected, docs["doc_id"] == rejected["doc"], "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of texts that are equal but for white space; rows without an id stay."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that stand for their class of similar texts; rows without an id stay."""
    found = shingle_join.near_copies(docs)
    others = found.where("doc <> component").select("doc")
    return docs.join(others, docs["doc_id"] == others["doc"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows as often as their source's share of the mix asks for, at most twice."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, pieces`` for each row of the mix."""
    found = pieces.encoded(docs, jobs.model_file())
    return found.select(F.col("doc").alias("doc_id"), "pieces")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
