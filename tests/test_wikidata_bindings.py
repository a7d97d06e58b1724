"""Landed SPARQL results to profile rows; the raw binding round-trips (results are made up)."""

from __future__ import annotations

import json

from shelfmark.operators import enrich as E


def _lit(value, lang=None):
    out = {"type": "literal", "value": value}
    if lang:
        out["xml:lang"] = lang
    return out


BINDINGS = [
    {"item": {"type": "uri", "value": "http://www.wikidata.org/entity/Q1"},
     "fullNameEN": _lit("Lesya Ukrainka", "en"), "fullNameUK": _lit("Леся Українка", "uk"),
     "altNamesEN": _lit("Larysa Kosach||Lesia Ukrainka|"), "birthDate": {
         "type": "literal", "value": "1871-02-25T00:00:00Z", "datatype": "http://www.w3.org/2001/XMLSchema#dateTime"},
     "sexOrGenderLabel": _lit("female", "en"), "ukWikis": _lit("https://uk.wikipedia.org/wiki/a|https://uk.wikipedia.org/wiki/b")},
    {"item": {"type": "uri", "value": "http://www.wikidata.org/entity/Q2"}, "isni": _lit("0000000123456789")},
]


def test_bindings_rows_and_raw_round_trip(spark):
    body = json.dumps({"head": {"vars": []}, "results": {"bindings": BINDINGS}})  # non-ASCII \\u-escaped
    assert "\\u" in body
    responses = spark.createDataFrame([(7, body), (8, "<html>rate limited</html>"), (9, '{"results": {}}')],
                                      "request_id long, body string")
    rows = E.wikidata_bindings(responses).orderBy("request_id", "binding_pos").collect()
    assert [(r.request_id, r.binding_pos, r.wikidata_id) for r in rows] == [(7, 1, "Q1"), (7, 2, "Q2")]
    first, second = rows
    assert first.name_uk == "Леся Українка" and first.name_ru is None
    assert first.alt_en == ["Larysa Kosach", "Lesia Ukrainka"] and first.alt_uk is None
    assert first.wiki_uk == ["https://uk.wikipedia.org/wiki/a", "https://uk.wikipedia.org/wiki/b"]
    assert first.birth_date == "1871-02-25T00:00:00Z" and first.gender == "female"
    assert second.isni == "0000000123456789" and second.name_en is None
    for row, binding in zip(rows, BINDINGS):
        assert json.loads(row.raw) == binding
