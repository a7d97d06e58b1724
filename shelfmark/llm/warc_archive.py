"""Content-addressed archive of WARC records.

The archive is two tables. ``payloads`` holds every distinct payload once under
its SHA-256 digest; ``records`` holds each record's exact header and its
payload's digest. Joining the two restores the original records, and every
restored payload is checked against its digest.

Among records with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
with the largest id is the response and the others are revisits that name it.
Smaller payloads are always responses.

Edge cases: a NULL payload is an empty one; rows that share the largest id are
all responses; NULL ids rank lowest; line breaks in addresses are escaped.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_header(key: str, date: str) -> Column:
    """The WARC header block of a row with columns ``url``, ``sha1``, ``size`` and ``response``; ``date`` is in UTC, as 2024-01-31T12:00:00Z."""
    revisit = F.col("response").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col(key))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", name(F.col("response"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write both tables under ``folder``, which must not hold an archive yet.

    Responses are chosen on digests alone; a payload crosses the network once,
    after copies within a task have been put together. Pages have no date of
    their own, so all records carry the time of writing.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key), F.col(url).alias("url"), data.alias("payload"))
    rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")
    heads = rows.select(key, "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
                        F.octet_length("payload").cast("long").alias("size"))
    shared = heads.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.max(key).alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "response")
    # Dealing the shared digests out anew leaves a plain shuffle on both sides of the join, so that a very common payload can be split.
    chosen = heads.join(shared.repartition("response", "digest"), "digest", "left").withColumn(
        "response", F.when(~F.col(key).eqNullSafe(F.col("response")), F.col("response")))
    chosen.select(key, "digest", record_header(key, date).alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(key, header, payload) of every original record, a revisit's payload included."""
    payloads = spark.read.parquet(f"{folder}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").withColumn("payload", checked).drop("digest")


def header_field(name: str) -> Column:
    """A field of the column ``header``; NULL if it is missing."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def warc_bytes() -> Column:
    """The record as it stands in a WARC file: a revisit has no payload of its own."""
    own = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), own, F.lit("\r\n\r\n").cast("binary"))
