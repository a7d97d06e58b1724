"""Statements of responsibility split into named people, and ordered access points (records made up)."""

from __future__ import annotations

from datetime import datetime

from shelfmark.operators import reports as R
from shelfmark.sources import marcxml as X


def _sub(code, value):
    return f'<subfield code="{code}">{value}</subfield>'


def _parsed(spark, fields):
    xml = ('<collection><record><leader>00000nam  2200000   4500</leader><controlfield tag="001">b1</controlfield>'
           + fields + '</record></collection>')
    df = spark.createDataFrame([(1, 2, "b1", datetime(2024, 1, 1), False, xml)],
                               "bib_id long, server_id int, source_bibid string, lastupdated timestamp, "
                               "deleted boolean, xmlrecord string")
    return X.with_parsed(df)


def test_statement_people(spark):
    fields = ('<datafield tag="200" ind1="1" ind2=" ">' + _sub("a", "Заголовок")
              + _sub("f", "Іван Франко ; пер. Леся Українка, М. П. Драгоманов")
              + _sub("g", "ілюстратор Олена Кульчицька")
              + _sub("g", "ED. John Smith-Jones; 1999") + "</datafield>")
    got = [(r.sub_ord, r.name_ord, r.field, r.role, r.name)
           for r in R.statement_authors(_parsed(spark, fields)).orderBy("sub_ord", "name_ord").collect()]
    assert got == [
        (1, 1, "200$f", "пер.", "Іван Франко"),
        (1, 2, "200$f", "пер.", "Леся Українка"),
        (1, 3, "200$f", "пер.", "Драгоманов М. П."),
        (2, 1, "200$g", "ілюстратор", "Олена Кульчицька"),
        (3, 1, "200$g", "ED.", "John Smith-Jones"),
    ]


def test_access_points_order(spark):
    fields = ('<datafield tag="702" ind1=" " ind2="1">' + _sub("a", "Кульчицька") + _sub("b", "О. Л.") + "</datafield>"
              + '<datafield tag="700" ind1=" " ind2="1">' + _sub("a", " Франко ") + _sub("4", "070")
              + _sub("g", "Іван") + "</datafield>"
              + '<datafield tag="710" ind1="0" ind2="2">' + _sub("a", "Товариство") + "</datafield>"
              + '<datafield tag="701" ind1=" " ind2="1">' + _sub("4", "730") + "</datafield>")
    parsed = _parsed(spark, fields)
    got = [(r.heading_ord, r.tag, r.heading) for r in R.access_points(parsed).orderBy("heading_ord").collect()]
    assert got == [(1, "700", "Франко Іван"), (2, "702", "Кульчицька О. Л.")]
    with_corporate = [r.tag for r in R.access_points(parsed, corporate=True).orderBy("heading_ord").collect()]
    assert with_corporate == ["700", "702", "710"]
