"""Authority records built from extracted ISNI rows read back field by field."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators import enrich as E
from shelfmark.sources import marcxml as X

EXTRACTED = ("request_id long, rec_pos int, isni string, merged_isni array<string>, name string, surname string, "
             "forename string, numeration string, marc_date string, wikidata string, viaf array<string>, "
             "lang string, script string, lcnaco_id string")


def _shred(spark, built):
    wrapped = built.select(F.col("request_id").alias("bib_id"), F.lit(1).alias("server_id"),
                           F.lit("x").alias("source_bibid"), F.current_timestamp().alias("lastupdated"),
                           F.lit(False).alias("deleted"),
                           F.concat(F.lit("<collection>"), F.col("marcxml"), F.lit("</collection>")).alias("xmlrecord"))
    return X.marc_shred(X.with_parsed(X.stored_records(biblio=wrapped)))


def test_isni_record_fields(spark):
    # Made-up registry rows: one full, one with only an ISNI and a surname.
    rows = [
        (1, 1, "000000012345678X", [], "Франко Іван 1856-1916", "Франко", "Іван Якович", None, "1856-1916",
         "Q1234", ["111", "222"], "rus", "ca", "n79000001"),
        (2, 1, "0000000198765432", None, None, "Smith", None, "", None, "", None, "", "ba", None),
    ]
    built = E.isni_to_marc(spark.createDataFrame(rows, EXTRACTED))
    shred = _shred(spark, built).orderBy("record_id", "field_pos", "sub_pos").collect()
    one = [(r.tag, r.ind1, r.ind2, r.code, r.value) for r in shred if r.record_id == 1]
    assert one == [
        ("010", " ", " ", "a", "000000012345678X"),
        ("035", " ", " ", "a", "(viaf)111"),
        ("035", " ", " ", "a", "(viaf)222"),
        ("035", " ", " ", "a", "(wikidata)Q1234"),
        ("700", " ", "1", "a", "Франко"),
        ("700", " ", "1", "b", "І. Я."),
        ("700", " ", "1", "g", "Іван Якович"),
        ("700", " ", "1", "f", "1856-1916"),
        ("700", " ", "1", "3", "n79000001"),
        ("700", " ", "1", "7", "ca"),
        ("700", " ", "1", "8", "rus"),
    ]
    two = [(r.tag, r.ind2, r.code, r.value) for r in shred if r.record_id == 2]
    assert two == [("010", " ", "a", "0000000198765432"), ("700", "0", "a", "Smith"), ("700", "0", "7", "ba")]
