"""What a harvest changed in the stored catalogue, record by record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.sources.marcxml import parse_once

KEY = ["kind", "server_id", "source_id"]
UNTOLD = ("005",)  # control fields whose changes say nothing about the content
CONTENT = "array<struct<tag:string,values:array<struct<code:string,value:string>>>>"


def content(rec: Column) -> Column:
    """A record's fields in order: tag, and codes and values. Blank subfields, indicators and leader don't count."""
    control = F.transform(F.filter(M.controlfields(rec), lambda c: ~c["_tag"].isin(*UNTOLD)), lambda c: F.struct(
        c["_tag"].alias("tag"), F.array(F.struct(F.lit(None).cast("string").alias("code"), c["_VALUE"].alias("value"))).alias("values")))
    data = F.transform(M.datafields(rec), lambda f: F.struct(f["_tag"].alias("tag"), F.transform(
        F.filter(M.subfields(f), lambda s: M.nonblank(s["_VALUE"])), lambda s: F.struct(s["_code"].alias("code"), s["_VALUE"].alias("value"))).alias("values")))
    return F.coalesce(F.filter(F.concat(control, data), lambda f: F.size(f["values"]) > 0).cast(CONTENT), F.array().cast(CONTENT))


def changed_tags(old: Column, new: Column) -> Column:
    """The tags whose fields differ, in order."""
    tags = F.array_sort(F.array_distinct(F.transform(F.concat(old, new), lambda f: f["tag"])))
    return F.filter(tags, lambda tag: F.filter(old, lambda f: f["tag"] == tag) != F.filter(new, lambda f: f["tag"] == tag))


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """(kind, server_id, source_id, record_id, status, changed_tags) of each record that is not as it was.

    Only records whose text differs are parsed.
    """
    old = before.select(*KEY, F.col("deleted").alias("was_deleted"), F.col("xmlrecord").alias("old_xml"), F.lit(True).alias("was_there"))
    both = after.select(*KEY, "record_id", "deleted", "xmlrecord").join(old, KEY, "left")
    differs = ~F.col("xmlrecord").eqNullSafe(F.col("old_xml"))
    for side, xml in (("old", "old_xml"), ("new", "xmlrecord")):
        both = parse_once(both, M.parse_collection(F.when(differs, F.col(xml))), f"{side}_rec")
        fine = F.col(f"{side}_rec._corrupt_record").isNull()
        both = parse_once(both, content(F.when(fine, F.col(f"{side}_rec.record"))), side)
    status = (F.when(F.col("was_there").isNull(), "new").when(F.col("deleted") & ~F.col("was_deleted"), "deleted")
              .when(~F.col("deleted") & F.col("was_deleted"), "revived").when(F.size("changed_tags") > 0, "changed"))
    return both.withColumn("changed_tags", changed_tags(F.col("old"), F.col("new"))).withColumn("status", status).where(
        F.col("status").isNotNull()).select(*KEY, "record_id", "status", "changed_tags")
