"""Reports of the text operators over a folder of corpus tables.

Each takes a session and the folder with ``documents``, ``pages``,
``benchmark`` and ``labels``, works on every row of its table and returns a row
for each. Long outputs (ids, texts, spans) are given as digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (bpe, chat_format, collocations, decontaminate, nearest, quality_model, quality_rules, secret_scan, simhash,
                           token_alignment, toxicity, url_filter, warc_archive)
from shelfmark.session import scratch_path
from shelfmark.sources.tables import table_path

LIKELY_GOOD = 0.7
LIKELY_TOXIC = 0.5


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def fold(key: str, folds: int) -> Column:
    """A document's fold: stable, and independent of how rows are dealt out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and of the text decoded from them."""
    there_and_back = bpe.round_tripper(spark, ranks_path())
    return read(spark, folder, "documents").select("doc_id", there_and_back("text").alias("t")).select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    rows = decontaminate.find_items(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    n_hit = decontaminate.hit_words(F.col("found"))
    return rows.select(
        "doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        digest(F.array_join("found.items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turns and learnt text of each conversation, read back from its formatted text."""
    def told(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    chats = chat_format.format_chats(turns)
    back = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        chat_format.parse(F.col("formatted")).alias("turns"),
                        chat_format.learnt_text(F.col("formatted"), F.col("mask")).alias("learnt"))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(F.transform("turns", told), "")).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), digest(F.col("learnt")).alias("loss_sha256"), "formatted_chars")


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality measures and verdict of each document."""
    return quality_rules.judge(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good text; fold 2 of 4 is held out of training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    known = labels.where(~held_out & F.col("quality").isin(0, 1))
    share_good = known.agg(F.avg("quality")).first()[0]
    prior = 0.5 if share_good is None else share_good
    model = quality_model.train(docs, known.where("quality = 1"), docs.where(~held_out), prior)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY_GOOD).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, as kind:start:end."""
    docs = read(spark, folder, "documents")
    scan = secret_scan.scanner(spark, secret_scan.train(docs))
    rows = docs.select("doc_id", scan("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def told(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_rule = F.filter("found", lambda s: s["kind"] != "random")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), digest(told(by_rule)).alias("base_sha256"),
                       told("found").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    rows = simhash.near_duplicates(read(spark, folder, "documents"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each page's address is allowed, by rule or through its aliases."""
    return url_filter.judge(pages, rules, links.unionByName(url_filter.declared_links(pages)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic, with the offending sentences; fold 0 of 5 is held out of training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    score = toxicity.scorer(spark, toxicity.train(docs, labels.where(~held_out)))
    rows = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("found"))
    return rows.select("doc_id", "held_out", "found.score", (F.col("found.score") >= LIKELY_TOXIC).cast("int").alias("predicted"),
                       F.col("found.sentences").alias("sentences"))


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each restored record."""
    archive = scratch_path(spark, "warc-" + os.urandom(8).hex())
    warc_archive.write_archive(read(spark, folder, "pages"), archive)
    field = warc_archive.header_field
    refers = F.nullif(F.regexp_extract(field("WARC-Refers-To"), r"^<urn:page:(.*)>$", 1), F.lit(""))
    return warc_archive.read_archive(spark, archive).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        field("WARC-Type").alias("record_type"), refers.cast("long").alias("refers_to"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"), "score")


def hex_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return token_alignment.align(read(spark, folder, "documents"), *files, tell=hex_digest).withColumnRenamed("groups", "groups_sha256")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words bind best."""
    return collocations.collocations(read(spark, folder, "documents"))
