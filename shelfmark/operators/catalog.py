"""Catalogue projections of parsed records and per-record heading reports.

All operators here are narrow (no shuffle): each output row depends on one
stored record, so they scale with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M

# Bibliographic columns: (name, tag, codes) read in 'first' mode.
BIBLIO_COLUMNS = [
    ("title", "200", ["a", "c", "v", "h", "i"]),
    ("author", "200", ["f"]),
    ("edition", "205", None),
    ("place", "210", ["a"]),
    ("publisher", "210", ["c"]),
    ("date", "210", ["d"]),
    ("extent", "215", None),
    ("series", "225", None),
    ("isbn", "010", ["a"]),
    ("lang", "101", ["a"]),
]

CONTEXT_COLUMNS = ["bib_id", "server_id", "source_bibid", "title", "author", "edition", "place",
                   "publisher", "date", "extent", "series", "lang"]

AUTH_HEADING_CODES = {"200": ["a", "b", "d", "g", "c", "f"], "210": ["a", "b", "c", "d", "e", "f", "g", "h"]}


def biblio_columns(rec: Column) -> list[Column]:
    cols = [M.record_id(rec).alias("source_bibid")]
    cols += [M.read_first(rec, tag, codes).alias(name) for name, tag, codes in BIBLIO_COLUMNS]
    cols.append(M.marc_timestamp(M.control_value(rec, "005")).alias("lastupdated"))
    return cols


def context_columns(rec: Column) -> list[tuple[str, Column]]:
    """The report context (CONTEXT_COLUMNS) of a parsed record, as (name, column) pairs."""
    read = dict(zip(["source_bibid", *[n for n, _, _ in BIBLIO_COLUMNS], "lastupdated"], biblio_columns(rec)))
    cols = {"bib_id": F.col("bib_id"), "server_id": F.col("server_id"), **read}
    return [(name, cols[name]) for name in CONTEXT_COLUMNS]


def biblio_project(parsed: DataFrame) -> DataFrame:
    """The twelve catalogue columns of each well-formed bibliographic record.

    ``parsed`` is ``with_parsed`` over catalog_biblio (it needs ``bib_id``,
    ``server_id`` and ``rec``).
    """
    rec = F.col("rec")
    return parsed.where(rec.isNotNull()).select("bib_id", "server_id", *biblio_columns(rec))


def auth_type(rec: Column) -> Column:
    """The first data-field tag that starts with '2'."""
    return F.try_element_at(
        F.filter(F.transform(M.datafields(rec), lambda f: f["_tag"]), lambda t: t.startswith("2")), F.lit(1))


def auth_heading(rec: Column, authtype: Column) -> Column:
    """Heading over fields with the record's type tag, with the codes that type reads."""
    def read(f: Column) -> Column:
        return (F.when(authtype == "200", M.field_text_first(f, AUTH_HEADING_CODES["200"]))
                .when(authtype == "210", M.field_text_first(f, AUTH_HEADING_CODES["210"]))
                .otherwise(M.field_text_first(f, None)))
    per_field = F.transform(F.filter(M.datafields(rec), lambda f: f["_tag"] == authtype), read)
    return F.nullif(F.array_join(F.filter(per_field, lambda t: t != ""), " "), F.lit(""))


def language_from_100(f100: Column) -> Column:
    """Characters 10-12 of a 100 $a text longer than 12 characters, else NULL."""
    return F.when(F.length(f100) > 12, F.substring(f100, 10, 3))


def auth_project(parsed: DataFrame) -> DataFrame:
    """Id, type, heading, language, raw ISNI and update time of each authority record."""
    rec = F.col("rec")
    typed = parsed.where(rec.isNotNull()).withColumn("authtype", auth_type(rec))
    return typed.select(
        "auth_id", "server_id",
        M.record_id(rec).alias("source_authid"),
        "authtype",
        auth_heading(rec, F.col("authtype")).alias("title"),
        language_from_100(M.read_first(rec, "100", ["a"])).alias("lang"),
        M.read_first(rec, "010", ["a"]).alias("isni"),
        M.marc_timestamp(M.control_value(rec, "005")).alias("lastupdated"),
    )


def heading_audit(parsed: DataFrame) -> DataFrame:
    """(bib_id, issue, n) for missing/short leaders and repeated 700 or 710 fields."""
    rec = F.col("rec")
    leader = rec["leader"]
    n700 = F.size(M.fields_with_tag(rec, "700"))
    n710 = F.size(M.fields_with_tag(rec, "710"))
    issues = F.array(
        F.when(leader.isNull() | (leader == ""), F.struct(F.lit("missing_leader").alias("issue"), F.lit(1).alias("n"))),
        F.when(leader.isNotNull() & (leader != "") & (F.length(leader) <= 7),
               F.struct(F.lit("short_leader").alias("issue"), F.lit(1).alias("n"))),
        F.when(n700 > 1, F.struct(F.lit("repeated_700").alias("issue"), n700.alias("n"))),
        F.when(n710 > 1, F.struct(F.lit("repeated_710").alias("issue"), n710.alias("n"))),
    )
    return (
        parsed.where(rec.isNotNull())
        .select("bib_id", "server_id", F.explode(F.array_compact(issues)).alias("i"))
        .select("bib_id", "server_id", F.col("i.issue").alias("issue"), F.col("i.n").cast("int").alias("n"))
    )


def record_type(rec: Column) -> Column:
    leader = rec["leader"]
    return (
        F.when(rec.isNull(), F.lit("Missing record"))
        .when(leader.isNull() | (leader == ""), F.lit("Missing leader"))
        .when(F.length(leader) <= 7, F.lit("Invalid leader length"))
        .otherwise(F.substring(leader, 8, 1))
    )


def first_authority_number(rec: Column, tags=("700", "710", "500")) -> Column:
    """First non-empty $3 (before $9) over tags in order, then fields in order; '' if none."""
    def per_field(f: Column) -> Column:
        return F.coalesce(M.first_nonblank_of_code(f, "3"), M.first_nonblank_of_code(f, "9"))
    hits = F.flatten(F.array(*[F.transform(M.fields_with_tag(rec, t), per_field) for t in tags]))
    return F.coalesce(F.try_element_at(F.filter(hits, lambda h: h.isNotNull()), F.lit(1)), F.lit(""))


HEADING_REPORT_CODES = {
    "PrAuthor": ("700", ["a", "b", "d", "g", "c", "f"]),
    "PrCorpAuth": ("710", ["a", "b", "c", "d", "e", "f", "g", "h"]),
    "UnifTitle": ("500", ["a", "b", "h", "i", "k", "l", "m"]),
}


def heading_report(parsed: DataFrame) -> DataFrame:
    """Main headings, record type and first authority number, then the context columns.

    One row per well-formed payload; a payload without a record element gives
    'Missing record' and empty headings.
    """
    rec = F.col("rec")
    empty_rec = F.lit(None).cast(M.RECORD)
    r = F.coalesce(rec, empty_rec)
    ctx = biblio_columns(r)
    return parsed.where(F.col("well_formed")).select(
        *[M.read_all(r, tag, codes).alias(name) for name, (tag, codes) in HEADING_REPORT_CODES.items()],
        record_type(rec).alias("RecordType"),
        first_authority_number(r).alias("AuthNo"),
        "bib_id", "server_id",
        *ctx,
    ).select("PrAuthor", "PrCorpAuth", "UnifTitle", "RecordType", "AuthNo", *CONTEXT_COLUMNS)
