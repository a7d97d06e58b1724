"""Which authority records a library's bibliographic headings cite, or should cite.

A library is all servers with the same host. Authority numbers are compared as
text, since leading zeros matter, and only within a library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.operators import names as N
from shelfmark.operators.joins import look_up

LINK_TAGS = ("700", "701", "702", "710")
PERSON_TAGS = ("700", "701", "702")


def headings(parsed_biblio: DataFrame, tags: tuple[str, ...] = LINK_TAGS) -> DataFrame:
    """(bib_id, server_id, field_pos, tag, authno, field): each heading, with its first $3 or else $9 as ``authno``."""
    fields = parsed_biblio.where(F.col("rec").isNotNull()).select(
        "bib_id", "server_id", F.posexplode(M.datafields(F.col("rec"))).alias("i", "field"))
    field = F.col("field")
    return fields.where(field["_tag"].isin(*tags)).select(
        "bib_id", "server_id", (F.col("i") + 1).cast("int").alias("field_pos"), field["_tag"].alias("tag"),
        F.coalesce(M.first_nonblank_of_code(field, "3"), M.first_nonblank_of_code(field, "9")).alias("authno"), "field")


def with_library(rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Adds ``host``; NULL for an unknown server. There is one row per server, a small fixed table."""
    return rows.join(F.broadcast(servers.select("server_id", "host")), "server_id", "left")


# ---------------------------------------------------------------- usage

def usage_counts(parsed_biblio: DataFrame, auth: DataFrame, servers: DataFrame) -> DataFrame:
    """(auth_id, server_id, source_authid, old_count, new_count): live records of its library that cite each authority."""
    live = headings(parsed_biblio.where(~F.col("deleted"))).where(F.col("authno").isNotNull())
    cited = with_library(live, servers).where(F.col("host").isNotNull()).select("host", F.col("authno").alias("source_authid"), "bib_id")
    counts = cited.distinct().groupBy("host", "source_authid").agg(F.count(F.lit(1)).alias("n"))
    return look_up(with_library(auth, servers), counts, ["host", "source_authid"]).select(
        "auth_id", "server_id", "source_authid", F.col("used_count").alias("old_count"), F.coalesce("n", F.lit(0)).alias("new_count"))


def with_usage(auth: DataFrame, counts: DataFrame) -> DataFrame:
    """The authority table with ``used_count`` replaced by the new counts, other columns unchanged."""
    fresh = counts.select("auth_id", F.col("new_count").cast(auth.schema["used_count"].dataType).alias("_fresh"))
    return auth.join(fresh, "auth_id", "left").select(*[F.col("_fresh").alias(c) if c == "used_count" else F.col(c) for c in auth.columns])


# ---------------------------------------------------------------- proposals

def normalized_headings(found: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Headings as normalised name forms, as if each were a 700 field of an authority record; ``auth_id`` holds the bib_id."""
    forms = found.select(F.col("bib_id").alias("auth_id"), "server_id", "field_pos", F.lit(700).alias("field"),
                         *[M.last_of_code(F.col("field"), c).alias(f"sub_{c}") for c in N.SUBFIELD_CODES],
                         F.lit(None).cast("string").alias("isni_raw"), F.lit(None).cast("string").alias("f100"), *carry)
    return N.normalize_forms(forms, carry=carry)


def heading_names(found: DataFrame) -> DataFrame:
    """The normalised name of each heading: its surname and the first letter of its initials, as ``name``, and ``birth``."""
    return normalized_headings(found, ("tag", "host", "position")).select(
        F.col("auth_id").alias("bib_id"), "server_id", F.col("position").alias("field_pos"), "tag", "host", name_key().alias("name"), birth_year().alias("birth"))


def name_key() -> Column:
    """What two names must share; NULL if either part is missing."""
    surname, initial = F.lower("entryname"), F.lower(F.substring("initials", 1, 1))
    return F.when((surname != "") & (initial != ""), F.struct(surname.alias("surname"), initial.alias("initial")))


def birth_year() -> Column:
    return F.nullif(F.regexp_extract("dates", "[0-9]{4}", 0), F.lit(""))


def authorities_by_name(forms: DataFrame) -> DataFrame:
    """(host, name, birth, source): a row for each authority and each different name in its 200 and 400 fields.

    ``forms`` are normalised name forms of live authorities with ``host`` and
    ``source_authid``; the year of birth is that of the first 200 field.
    """
    main = F.when(F.col("field") == 200, F.col("id"))
    people = forms.where(F.col("field").isin(200, 400)).groupBy("host", "auth_id", "source_authid").agg(
        F.min_by(F.coalesce(birth_year(), F.lit("")), main).alias("birth"), F.collect_set(name_key()).alias("names"))
    return people.select("host", F.explode("names").alias("name"), F.nullif("birth", F.lit("")).alias("birth"),
                         F.struct("auth_id", "source_authid").alias("source"))


def propose(names: DataFrame, people: DataFrame) -> DataFrame:
    """How many authorities fit each heading, and which one, if only one does.

    An authority fits unless both years of birth are known and differ. So those
    that fit are counted from groups by name and year: all of the name for a
    heading without a year, else those without a year and those of that year.
    No pair of heading and authority is built.
    """
    by_year = people.groupBy("host", "name", "birth").agg(F.count(F.lit(1)).alias("n"), F.min("source").alias("one"))
    undated = F.col("birth").isNull()
    by_name = by_year.groupBy("host", "name").agg(
        F.sum("n").alias("n_all"), F.min("one").alias("one_all"), F.max(F.when(undated, F.col("n"))).alias("n_undated"), F.min(F.when(undated, F.col("one"))).alias("one_undated"))
    found = look_up(look_up(names, by_name, ["host", "name"]), by_year.where(~undated), ["host", "name", "birth"])
    open_year = F.col("birth").isNull()
    n = F.when(open_year, F.coalesce("n_all", F.lit(0))).otherwise(F.coalesce("n_undated", F.lit(0)) + F.coalesce("n", F.lit(0)))
    one = F.when(open_year, F.col("one_all")).otherwise(F.coalesce("one_undated", "one"))
    only = F.when(F.col("n_candidates") == 1, F.col("source"))
    return found.withColumns({"n_candidates": n, "source": one}).select(
        "bib_id", "server_id", "field_pos", "tag", "n_candidates",
        F.when(F.col("n_candidates") == 0, "none").when(F.col("n_candidates") == 1, "unique").otherwise("ambiguous").alias("status"),
        only["auth_id"].alias("auth_id"), only["source_authid"].alias("source_authid"))


def heading_link_proposals(parsed_biblio: DataFrame, auth: DataFrame, forms: DataFrame, servers: DataFrame) -> DataFrame:
    """Authorities of the same library for the personal headings of live records that cite none that is live.

    ``forms`` are the normalised name forms of live authorities, with ``source_authid``.
    """
    live = with_library(auth.where(~F.col("deleted")), servers).where(F.col("host").isNotNull())
    numbers = live.select("host", F.col("source_authid").alias("authno")).distinct().withColumn("works", F.lit(True))
    cited = with_library(headings(parsed_biblio.where(~F.col("deleted")), PERSON_TAGS), servers).withColumn("position", F.col("field_pos"))
    unlinked = look_up(cited, numbers, ["host", "authno"]).where(F.col("works").isNull())
    people = authorities_by_name(with_library(forms, servers).where(F.col("host").isNotNull()))
    return propose(heading_names(unlinked), people)


# ---------------------------------------------------------------- people

def identified_people(forms: DataFrame, isni_records: DataFrame, servers: DataFrame) -> DataFrame:
    """(host, authno, isni): the person that each live authority number of a library stands for.

    A superseded ISNI becomes the lowest of those that replaced it.
    """
    own = with_library(forms, servers).where((F.col("isni") != "") & F.col("host").isNotNull()).select(
        "host", F.col("source_authid").alias("authno"), "isni").distinct()
    merged = isni_records.select(F.col("isni").alias("now"), F.explode("merged_isni").alias("isni")).groupBy("isni").agg(F.min("now").alias("now"))
    replaced = merged.join(isni_records.select("isni"), "isni", "left_anti")
    return look_up(own, replaced, ["isni"]).select("host", "authno", F.coalesce("now", "isni").alias("isni")).distinct()


def person_bibliography(parsed_biblio: DataFrame, people: DataFrame, members: DataFrame, editions: DataFrame, servers: DataFrame) -> DataFrame:
    """One row per person and edition: the person's roles, and how many records and libraries hold it."""
    named = with_library(headings(parsed_biblio, PERSON_TAGS), servers).select(
        "bib_id", "host", "authno", F.filter(F.transform(M.values_of_code(F.col("field"), "4"), M.utrim), lambda role: role != "").alias("roles"))
    # Dealing people out by person leaves a plain shuffle on both sides, so that a much-cited number's headings can be split.
    found = named.join(people.repartition("isni", "host", "authno"), ["host", "authno"]).join(members, "bib_id")
    key = ["isni", "edition_id"]
    roles = found.select(*key, F.explode("roles").alias("role")).groupBy(*key).agg(F.array_sort(F.collect_set("role")).alias("roles"))
    held = found.select(*key, "host", "bib_id").distinct().groupBy(*key, "host").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_libraries"))
    return held.join(roles, key, "left").join(editions.select("edition_id", "title", "date"), "edition_id").select(
        *key, "title", "date", F.coalesce("roles", F.array().cast("array<string>")).alias("roles"), "n_records", "n_libraries")
