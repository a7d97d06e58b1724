"""Make training text from raw documents, stage by stage.

Every stage takes what the one before has kept, as a Parquet table, and all but
the last return the columns of ``documents``. ``run`` applies them in order and
returns the last result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import bpe, decontaminate, secret_scan, simhash, toxicity
from shelfmark.llm.corpus_queries import LIKELY_TOXIC, ranks_path, read
from shelfmark.session import WrittenTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic; the model is trained on all labels."""
    score = toxicity.scorer(spark, toxicity.train(docs, read(spark, sf_dir, "labels")))
    return docs.where(score("text")["score"] < LIKELY_TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of them go."""
    return decontaminate.remove_items(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return docs.withColumn("text", secret_scan.masker(spark, secret_scan.train(docs))("text"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", bpe.encoder(spark, ranks_path())("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = WrittenTables(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir))
        tables.drop_all_but_last()
    return docs
