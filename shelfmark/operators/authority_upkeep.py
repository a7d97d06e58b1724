"""Carry changes of authority records into the bibliographic records that cite them.

Authority numbers are compared as text and within a library, which is all
servers with the same host. Changed records are written anew from their fields;
all other records keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.functions import marcbuild as B
from shelfmark.operators import names as N
from shelfmark.operators.authority_links import PERSON_TAGS, headings, normalized_headings, with_library
from shelfmark.operators.catalog import AUTH_HEADING_CODES
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import look_up
from shelfmark.sources.marcxml import parse_once

NAME_CODES = AUTH_HEADING_CODES["200"]
NUMBER_CODES = ("3", "9")
AUTHORITY = ["server_id", "source_authid"]


def with_fields(biblio: DataFrame, changed: DataFrame) -> DataFrame:
    """The bibliographic table with the data fields in ``changed`` (bib_id, field_pos, field) put in place of the old ones."""
    fields = changed.groupBy("bib_id").agg(F.map_from_entries(F.collect_set(F.struct("field_pos", "field"))).alias("_fields"))
    found = biblio.join(fields, "bib_id", "left")
    parsed = parse_once(found, F.when(F.col("_fields").isNotNull(), M.parse_collection(F.col("xmlrecord"))["record"]), "_rec")
    rec = F.col("_rec").withField("datafield", F.transform(
        M.datafields(F.col("_rec")), lambda f, i: F.coalesce(F.try_element_at(F.col("_fields"), i + 1), f)))
    xml = F.when(F.col("_rec").isNotNull(), B.collection_xml(rec)).otherwise(F.col("xmlrecord"))
    return parsed.withColumn("xmlrecord", xml).select(*biblio.columns)


# ---------------------------------------------------------------- merging duplicates

def followed_merges(survivors: DataFrame, auth: DataFrame) -> DataFrame:
    """(server_id, source_authid, new_authno): what every merged authority ends up as.

    Authorities that merges connect, through any chain or circle, become one: the
    live one with the most citations, then with the lowest form id. Where none is
    live, nothing is merged.
    """
    def end(number: str) -> Column:
        return F.struct("server_id", F.col(number).alias("source_authid"))

    merges = survivors.where(F.col("role") == "merge").select(end("source_authid").alias("a"), end("kept_authid").alias("b"))
    groups = connected_components(merges).select("node.*", F.col("label").alias("group"))
    ids = survivors.groupBy(*AUTHORITY).agg(F.min("id").alias("id"))
    live = auth.where(~F.col("deleted")).groupBy(*AUTHORITY).agg(F.max(F.coalesce("used_count", F.lit(0))).alias("used"))
    members = groups.join(ids, AUTHORITY).join(live, AUTHORITY, "left")
    rank = F.when(F.col("used").isNotNull(), F.struct("used", -F.col("id")))
    kept = members.groupBy("group").agg(F.max_by("source_authid", rank).alias("new_authno"))
    return look_up(members, kept, ["group"]).where(F.col("source_authid") != F.col("new_authno")).select(*AUTHORITY, "new_authno")


def relinked_headings(parsed_biblio: DataFrame, merged: DataFrame, auth: DataFrame, servers: DataFrame) -> DataFrame:
    """Headings of live records that cite a merged authority, with both numbers and the new ``field``.

    A number that several authorities of the library share doesn't tell which one is
    meant, so headings with it stay as they are.
    """
    alone = with_library(auth, servers).where(F.col("host").isNotNull()).groupBy("host", "source_authid").agg(
        F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    moved = with_library(merged, servers).join(alone, ["host", "source_authid"]).select(
        "host", F.col("source_authid").alias("authno"), "new_authno")
    cited = with_library(headings(parsed_biblio.where(~F.col("deleted"))).where(F.col("authno").isNotNull()), servers)
    found = look_up(cited, moved, ["host", "authno"]).where(F.col("new_authno").isNotNull())

    def renumbered(s: Column) -> Column:
        names_it = s["_code"].isin(*NUMBER_CODES) & (M.utrim(s["_VALUE"]) == F.col("authno"))
        return F.when(names_it, s.withField("_VALUE", F.col("new_authno"))).otherwise(s)

    field = F.col("field").withField("subfield", F.transform(M.subfields(F.col("field")), renumbered))
    return found.select("bib_id", "server_id", "field_pos", "tag", F.col("authno").alias("old_authno"), "new_authno", field.alias("field"))


def without_merged(auth: DataFrame, merged: DataFrame) -> DataFrame:
    """The authority table with merged authorities soft-deleted, all else unchanged."""
    found = look_up(auth, merged.select(*AUTHORITY, F.lit(True).alias("_merged")), AUTHORITY)
    return found.withColumn("deleted", F.col("deleted") | F.col("_merged").isNotNull()).select(*auth.columns)


# ---------------------------------------------------------------- refreshing headings

def is_name(subfield: Column) -> Column:
    return F.coalesce(subfield["_code"].isin(*NAME_CODES), F.lit(False))


def name_text(field: Column) -> Column:
    """The first text of each part of a name, joined; '' if there is none."""
    return F.array_join(F.array(*[M.first_nonblank_of_code(field, c) for c in NAME_CODES]), " ")


def accepted_names(parsed_auth: DataFrame, servers: DataFrame) -> DataFrame:
    """(host, authno, auth_id, accepted, surnames): live personal authorities whose number no other live one of the library has.

    ``accepted`` is the first 200 field, ``surnames`` are those of all its name forms in lower case.
    """
    live = with_library(parsed_auth.where(~F.col("deleted")), servers).where(F.col("host").isNotNull())
    numbers = live.groupBy("host", "source_authid").agg(F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    carry = ("host", "source_authid", "accepted")
    first_name = F.try_element_at(M.fields_with_tag(F.col("rec"), "200"), F.lit(1))
    forms = N.normalize_forms(N.name_forms(live.withColumn("accepted", first_name), carry=carry), carry=carry)
    people = forms.groupBy("host", "source_authid", "auth_id").agg(
        F.first("accepted").alias("accepted"), F.collect_set(F.lower("entryname")).alias("surnames"))
    return people.join(numbers, ["host", "source_authid"]).withColumnRenamed("source_authid", "authno")


def with_name(field: Column, accepted: Column) -> Column:
    """The field with the accepted name where its own name began; other subfields keep their order."""
    subs = M.subfields(field)
    start = F.array_position(F.transform(subs, is_name), True).cast("int")
    name = F.filter(M.subfields(accepted), lambda s: is_name(s) & M.nonblank(s["_VALUE"]))
    rest = F.filter(subs, lambda s, i: ~is_name(s) & (i >= start - 1))
    return field.withField("subfield", F.concat(F.slice(subs, 1, F.greatest(start - 1, F.lit(0))), name, rest))


def outdated_headings(parsed_biblio: DataFrame, parsed_auth: DataFrame, servers: DataFrame) -> DataFrame:
    """Personal headings of live records that differ from the accepted name of the authority they cite, with the new ``field``.

    A heading whose surname is one of the authority's is to be refreshed; any other
    may cite the wrong authority and is to be checked.
    """
    cited = with_library(headings(parsed_biblio.where(~F.col("deleted")), PERSON_TAGS).where(F.col("authno").isNotNull()), servers)
    found = look_up(cited, accepted_names(parsed_auth, servers), ["host", "authno"]).where(F.col("auth_id").isNotNull())
    texts = found.withColumns({"old_heading": name_text(F.col("field")), "new_heading": name_text(F.col("accepted"))})
    differing = texts.where((F.col("new_heading") != "") & (F.col("old_heading") != F.col("new_heading"))).withColumns(
        {"position": F.col("field_pos"), "cited_id": F.col("auth_id"), "new_field": with_name(F.col("field"), F.col("accepted"))})
    named = normalized_headings(differing, ("position", "tag", "cited_id", "surnames", "old_heading", "new_heading", "new_field"))
    known = (F.col("entryname") != "") & F.array_contains("surnames", F.lower("entryname"))
    return named.select(
        F.col("auth_id").alias("bib_id"), "server_id", F.col("position").alias("field_pos"), "tag", F.col("cited_id").alias("auth_id"),
        F.when(known, "refresh").otherwise("check").alias("status"), "old_heading", "new_heading", F.col("new_field").alias("field"))
