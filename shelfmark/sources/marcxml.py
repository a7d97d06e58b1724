"""Stored MARCXML records: parsing, quarantine and the long subfield table.

Stored payloads are parsed once per job with Spark's native ``from_xml``
(PERMISSIVE mode), so the parse runs in the JVM next to the scan and every
later reading is a higher-order array expression over the struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M

BIBLIO = "biblio"
AUTH = "auth"

# Reasons for rejecting a payload, in the order they are tested.
REASONS = ("empty", "not_xml", "malformed", "no_record", "no_id")


def stored_records(biblio: DataFrame | None = None, auth: DataFrame | None = None) -> DataFrame:
    """Both catalogue tables as one frame of (kind, record_id, server_id, source_id, …)."""
    parts = []
    if biblio is not None:
        parts.append(biblio.select(
            F.lit(BIBLIO).alias("kind"), F.col("bib_id").alias("record_id"), "server_id",
            F.col("source_bibid").alias("source_id"), "lastupdated", "deleted", "xmlrecord"))
    if auth is not None:
        parts.append(auth.select(
            F.lit(AUTH).alias("kind"), F.col("auth_id").alias("record_id"), "server_id",
            F.col("source_authid").alias("source_id"), "lastupdated", "deleted", "xmlrecord"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payload_state(xml: Column, parsed: Column) -> Column:
    """NULL for a usable payload, else the first reason that applies."""
    rec = parsed["record"]
    return (
        F.when(~M.nonblank(xml), F.lit("empty"))
        .when(~xml.rlike(r"(?U)^\s*<"), F.lit("not_xml"))
        .when(parsed.isNull() | parsed["_corrupt_record"].isNotNull(), F.lit("malformed"))
        .when(rec.isNull(), F.lit("no_record"))
        .when(M.record_id(rec).isNull(), F.lit("no_id"))
    )


def parse_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value is produced by a one-element generator, so later filters on it
    stay above the parse instead of being pushed down with the parse inlined
    into every predicate (which would run ``from_xml`` once per reference).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_parsed(df: DataFrame, xml_col: str = "xmlrecord") -> DataFrame:
    """Add ``rec`` (the parsed record, NULL when unusable) and ``reject_reason``.

    ``well_formed`` is true when the payload parsed as XML, with or without a
    record element.
    """
    parsed = parse_once(df, M.parse_collection(F.col(xml_col)), "_parsed")
    state = payload_state(F.col(xml_col), F.col("_parsed"))
    return (
        parsed.withColumn("reject_reason", state)
        .withColumn("well_formed", ~F.coalesce(F.col("reject_reason").isin("empty", "not_xml", "malformed"), F.lit(False)))
        .withColumn("rec", F.when(F.col("well_formed"), F.col("_parsed")["record"]))
        .drop("_parsed")
    )


def record_quarantine(records: DataFrame, xml_col: str = "xmlrecord") -> tuple[DataFrame, DataFrame]:
    """Split records into (usable, rejects).

    Usable rows pass on with their columns unchanged; rejects carry
    (kind, record_id, server_id, source_id, reason).
    """
    parsed = parse_once(records, M.parse_collection(F.col(xml_col)), "_parsed")
    tagged = parsed.withColumn("_reason", payload_state(F.col(xml_col), F.col("_parsed"))).drop("_parsed")
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "kind", "record_id", "server_id", "source_id", F.col("_reason").alias("reason"))
    return good, rejects


def marc_shred(parsed: DataFrame) -> DataFrame:
    """Long table (kind, record_id, field_pos, tag, ind1, ind2, sub_pos, code, value).

    Control and data fields share one 1-based ``field_pos`` in document
    order (control fields come first in MARCXML). A control field is one row
    with ``sub_pos`` 0; each non-blank subfield is one row, and blank ones
    keep their position number.
    """
    rec = F.col("rec")
    # A control field takes the form of a data field with one subfield, so that both come from one reading of the record.
    control = F.transform(M.controlfields(rec), lambda c: F.struct(
        c["_tag"].alias("_tag"), F.lit(None).cast("string").alias("_ind1"), F.lit(None).cast("string").alias("_ind2"),
        F.array(F.struct(F.lit(None).cast("string").alias("_code"), c["_VALUE"].alias("_VALUE"))).alias("subfield")))
    fields = parsed.where(rec.isNotNull()).select(
        "kind", "record_id", F.size(M.controlfields(rec)).alias("n_control"), F.posexplode(F.concat(control, M.datafields(rec))).alias("i", "f"))
    is_control, value = F.col("i") < F.col("n_control"), F.col("s._VALUE")
    return fields.select("*", F.posexplode(M.subfields(F.col("f"))).alias("j", "s")).where(is_control | M.nonblank(value)).select(
        "kind", "record_id", (F.col("i") + 1).cast("int").alias("field_pos"),
        F.col("f._tag").alias("tag"), F.col("f._ind1").alias("ind1"), F.col("f._ind2").alias("ind2"),
        F.when(is_control, F.lit(0)).otherwise(F.col("j") + 1).cast("int").alias("sub_pos"), F.col("s._code").alias("code"), value.alias("value"))
