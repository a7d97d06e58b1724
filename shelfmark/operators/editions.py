"""Union catalogue: records of all libraries that describe the same edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.functions.text import nfkc
from shelfmark.operators import reports as R
from shelfmark.operators.catalog import biblio_columns
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import look_up


def main_surname(rec: Column) -> Column:
    """First non-empty $a of the first 700 field."""
    return M.first_nonblank_of_code(F.try_element_at(M.fields_with_tag(rec, "700"), F.lit(1)), "a")


def comparable(text: Column) -> Column:
    """Letters and digits only, in compatible form and lower case; NULL if there are none."""
    return F.nullif(F.regexp_replace(F.lower(nfkc(text)), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def edition_records(parsed_biblio: DataFrame) -> DataFrame:
    """Each live record's catalogue columns and the surname in its first 700 field."""
    rec = F.col("rec")
    return parsed_biblio.where(~F.col("deleted") & rec.isNotNull()).select("bib_id", "server_id", *biblio_columns(rec), main_surname(rec).alias("surname"))


def shared_keys(records: DataFrame, isbns: DataFrame) -> DataFrame:
    """(bib_id, key): records with a key in common describe the same edition."""
    parts = [comparable(F.col("title")), comparable(F.col("surname")), F.nullif(F.regexp_extract("date", "[0-9]{4}", 0), F.lit(""))]
    described = records.select("bib_id", *[part.alias(f"p{i}") for i, part in enumerate(parts)]).where("p0 IS NOT NULL AND p1 IS NOT NULL AND p2 IS NOT NULL")
    return isbns.select("bib_id", F.concat(F.lit("isbn "), "isbn13").alias("key")).unionByName(
        described.select("bib_id", F.concat(F.lit("text "), F.sha2(F.concat_ws(" ", "p0", "p1", "p2"), 256)).alias("key")))


def edition_members(records: DataFrame, keys: DataFrame) -> DataFrame:
    """(bib_id, edition_id): the lowest bib_id that a record reaches over shared keys, however long the chain.

    Each record is linked with the lowest one that has the same key, so a key
    that very many records share adds one link a record, and a key of a single
    record adds none.
    """
    lowest = keys.groupBy("key").agg(F.min("bib_id").alias("a"))
    links = look_up(keys, lowest, ["key"]).where("a <> bib_id").select("a", F.col("bib_id").alias("b"))
    found = connected_components(links).select(F.col("node").alias("bib_id"), F.col("label").alias("edition_id"))
    return records.select("bib_id").join(found, "bib_id", "left").select("bib_id", F.coalesce("edition_id", "bib_id").alias("edition_id"))


def merged_editions(records: DataFrame, isbns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per edition: each text from the lowest bib_id that has it, all ISBNs and all holding servers."""
    def first_known(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("bib_id"))).alias(name)

    held = records.select("bib_id", "server_id", "title", "author", "publisher", "date").join(members, "bib_id")
    numbers = isbns.join(members, "bib_id").groupBy("edition_id").agg(F.array_sort(F.collect_set("isbn13")).alias("isbns"))
    rows = held.groupBy("edition_id").agg(*[first_known(c) for c in ("title", "author", "publisher", "date")],
                                          F.array_sort(F.collect_set("server_id")).alias("server_ids"), F.count(F.lit(1)).alias("n_records"))
    return look_up(rows, numbers, ["edition_id"]).select(
        "edition_id", "title", "author", "publisher", "date", F.coalesce("isbns", F.array().cast("array<string>")).alias("isbns"), "server_ids", "n_records")


def edition_isbns(parsed_biblio: DataFrame) -> DataFrame:
    """(bib_id, isbn13) of each record's valid ISBNs in 010$a."""
    checked = R.isbn_validate(R.isbn_extract(parsed_biblio, [F.col("deleted")]), keep=["datafield", "deleted"])
    return checked.where((F.col("datafield") == "010$a") & (F.col("validity") == "Valid") & ~F.col("deleted")).select("bib_id", "isbn13").distinct()
