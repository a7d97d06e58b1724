"""Catalogue projections of parsed records (records made up, the authority one as in the fixture notes)."""

from __future__ import annotations

from datetime import datetime

from shelfmark.operators import catalog as C
from shelfmark.sources import marcxml as X

NS = "http://www.loc.gov/MARC21/slim"
AUTH = (f'<collection xmlns="{NS}"><record><leader>     nx  a22     3  45  </leader>'
        '<controlfield tag="001"> 0042 </controlfield><controlfield tag="005">20240102030405.0</controlfield>'
        '<datafield tag="010" ind1=" " ind2=" "><subfield code="a">0000 0001 2345 678X</subfield></datafield>'
        '<datafield tag="100" ind1=" " ind2=" "><subfield code="a">20240102aukry50      ca0</subfield></datafield>'
        '<datafield tag="200" ind1=" " ind2="1"><subfield code="a">Шевченко</subfield>'
        '<subfield code="f">1814-1861</subfield><subfield code="g">Тарас Григорович</subfield></datafield>'
        '<datafield tag="700" ind1=" " ind2="1"><subfield code="a">Shevchenko</subfield>'
        '<subfield code="b">T.</subfield></datafield></record></collection>')
BIB = (f'<collection xmlns="{NS}"><record><leader>00000nam  2200000   4500</leader>'
       '<controlfield tag="001">b7</controlfield><controlfield tag="005">20241301000000.0</controlfield>'
       '<datafield tag="010" ind1=" " ind2=" "><subfield code="a">978-966-03-1234-5</subfield></datafield>'
       '<datafield tag="101" ind1="0" ind2=" "><subfield code="a">ukr</subfield></datafield>'
       '<datafield tag="200" ind1="1" ind2=" "><subfield code="c">Частина</subfield><subfield code="a">Кобзар</subfield>'
       '<subfield code="a">друга назва</subfield><subfield code="f">Тарас Шевченко</subfield></datafield>'
       '<datafield tag="210" ind1=" " ind2=" "><subfield code="a">Київ</subfield><subfield code="c">Дніпро</subfield>'
       '<subfield code="d">1985</subfield></datafield>'
       '<datafield tag="210" ind1=" " ind2=" "><subfield code="a"> Львів </subfield></datafield>'
       '<datafield tag="215" ind1=" " ind2=" "><subfield code="a">639 с.</subfield><subfield code="c">іл.</subfield>'
       '</datafield></record></collection>')


def _rows(spark, key, xml):
    t = datetime(2024, 1, 1)
    if key == "auth_id":
        df = spark.createDataFrame([(1, 3, "0042", t, False, 5, xml)], "auth_id long, server_id int, source_authid string, "
                                   "lastupdated timestamp, deleted boolean, used_count int, xmlrecord string")
    else:
        df = spark.createDataFrame([(1, 2, "b7", t, False, xml)], "bib_id long, server_id int, source_bibid string, "
                                   "lastupdated timestamp, deleted boolean, xmlrecord string")
    return X.with_parsed(df)


def test_auth_project(spark):
    r = C.auth_project(_rows(spark, "auth_id", AUTH)).collect()[0]
    assert (r.source_authid, r.authtype, r.title, r.lang, r.isni) == (
        "0042", "200", "Шевченко Тарас Григорович 1814-1861", "ukr", "0000 0001 2345 678X")
    assert r.lastupdated == datetime(2024, 1, 2, 3, 4, 5)


def test_biblio_project(spark):
    r = C.biblio_project(_rows(spark, "bib_id", BIB)).collect()[0]
    assert (r.source_bibid, r.title, r.author) == ("b7", "Кобзар Частина", "Тарас Шевченко")
    assert (r.place, r.publisher, r.date) == ("Київ Львів", "Дніпро", "1985")
    assert (r.extent, r.isbn, r.lang, r.edition, r.series) == ("639 с. іл.", "978-966-03-1234-5", "ukr", None, None)
    assert r.lastupdated is None  # month 13: no time, the row is kept
