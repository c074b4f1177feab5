"""The operators applied to the tables of a folder, one function of ``(spark, folder)`` each.

Every job reads its whole table and returns one row per row of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm import exact_copies as copies
from learnlog.llm import contamination, language, mixing, page_text, periodic_runs, pieces, quality, shingle_join, url_filter, vector_links, whitening
from learnlog.llm.tables import table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def model_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, to give each source its share."""
    mix = mixing.mix_report(table(spark, folder, "documents"))
    return mix.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids for training, and whether they decode to its exact text."""
    found = pieces.encoded(table(spark, folder, "documents"), model_file(), decode=True)
    return found.select(F.col("doc").alias("doc_id"), "pieces", F.size("pieces").alias("n_pieces"), "exact")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links, group and whether the vector stays."""
    found = vector_links.vector_links(table(spark, folder, "embeddings"))
    return found.select(F.col("vec").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("vec") == F.col("component")).alias("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts but for white space, and which document of each group stays."""
    found = copies.exact_copies(table(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "keep_id", "group_size", (F.col("doc") == F.col("keep_id")).alias("kept"), "text_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl keeps, by rules and learned path templates."""
    found = url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)
    return found.withColumnRenamed("page", "page_id")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.page_texts(table(spark, folder, "pages"))
    return found.select(F.col("page").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out for measuring accuracy."""
    docs = table(spark, folder, "documents")
    found = language.languages(docs, language.fit_languages(docs))
    return found.select(F.col("doc").alias("doc_id"), language.held_out(F.col("doc")).alias("held_out"), "lang_pred", "score")


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents an importance draw towards labelled good texts keeps."""
    found = quality.quality_draw(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.withColumnRenamed("doc", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    found = shingle_join.near_copies(table(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items, and a checksum of those items' ids."""
    found = contamination.contamination(docs, items)
    return found.select(F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its four main components, scaled to unit variance; deviations beyond a long are null."""
    found = whitening.whitened_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)")).withColumnRenamed("vec", "vec_id")


def run_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats words on end, its run of most periods, and checksums of
    all its runs and of the text without them."""
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = periodic_runs.periodic_runs(docs).select("doc", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                                                     F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select(F.col("doc").alias("doc_id"), "n_runs", "best.start", "best.length", "best.period",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
