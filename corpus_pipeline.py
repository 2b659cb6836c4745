"""Preparing a training corpus: from raw documents to a mixture of their sources.

``STAGES`` lists the steps in order. Each takes (spark, documents, tables folder) and returns documents with the
same columns; the last returns the mixture. ``run`` applies them, writing each result to the shared folder and
reading it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import decontamination, language, mixing, near_duplicates, personal_data
from billflow.session import new_run_dir
from billflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and correct the language of the others."""
    found = language.identify(docs, language.learn(docs))
    return found.where("not lang_rejected").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows without an id stay if any of them has a text of its own.
    """
    kept = near_duplicates.duplicate_groups(docs).where("kept").select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the documents; what is left of them stays."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return with_length(decontamination.cut_passages(found)).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return with_length(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: a row for each piece of a document in a block of the mixture."""
    return mixing.mixed_texts(docs)


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from all documents in a tables folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
