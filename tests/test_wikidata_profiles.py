"""Person profiles from a triple table, against a plain-Python reading of the same triples."""

from __future__ import annotations

import pytest

from shelfmark.operators import enrich as E

LANGS = ("en", "uk", "ru")
SINGLE = {"birth_date": "wdt:P569", "death_date": "wdt:P570", "isni": "wdt:P213", "viaf": "wdt:P214",
          "loc": "wdt:P244", "bnf": "wdt:P268", "nlr": "wdt:P3183", "gnd": "wdt:P227"}

# Made-up items and statements.
TRIPLES = [
    ("Q1", "rdfs:label", "Lesya Ukrainka", "en"), ("Q1", "rdfs:label", "Larysa Kosach", "en"),
    ("Q1", "rdfs:label", "Леся Українка", "uk"), ("Q1", "skos:altLabel", "Larysa", "en"),
    ("Q1", "skos:altLabel", "Kosach", "en"), ("Q1", "skos:altLabel", "Larysa", "en"),
    ("Q1", "wdt:P569", "1871-02-25T00:00:00Z", None), ("Q1", "wdt:P570", "1913-08-01T00:00:00Z", None),
    ("Q1", "wdt:P213", "0000 0001 2345 6789", None), ("Q1", "wdt:P214", "222", None),
    ("Q1", "wdt:P214", "111", None), ("Q1", "wdt:P103", "Q100", None), ("Q1", "wdt:P27", "Q200", None),
    ("Q1", "wdt:P27", "Q201", None), ("Q1", "wdt:P21", "Q300", None), ("Q1", "wdt:P735", "Q400", None),
    ("Q1", "wdt:P734", "Q500", None), ("Q100", "wdt:P220", "ukr", None), ("Q200", "wdt:P297", "UA", None),
    ("Q201", "wdt:P297", "RU", None), ("Q300", "rdfs:label", "female", "en"), ("Q300", "rdfs:label", "жінка", "uk"),
    ("Q400", "rdfs:label", "Larysa", "en"), ("Q400", "rdfs:label", "Лариса", "uk"),
    ("Q500", "rdfs:label", "Kosach", "en"),
    ("https://uk.wikipedia.org/wiki/L", "schema:about", "Q1", "uk"),
    ("https://en.wikipedia.org/wiki/L", "schema:about", "Q1", "en"),
    ("https://en.wikipedia.org/wiki/L", "schema:about", "Q1", "en"),
    ("Q3", "rdfs:label", "Only a name", "ru"), ("Q9", "rdfs:label", "Not pending", "en"),
]
PENDING = ["Q1", "Q2", "Q3"]


def brute_profile(item, triples):
    t = set(triples)
    own = [x for x in t if x[0] == item]

    def least(vals):
        vals = [v for v in vals if v is not None]
        return min(vals) if vals else None

    def hop(prop, pred, lang=None):
        objs = [o for s, p, o, _ in own if p == prop]
        return least([o2 for s2, p2, o2, l2 in t if s2 in objs and p2 == pred and (lang is None or l2 == lang)])

    out = {"wikidata_id": item}
    for lg in LANGS:
        out[f"name_{lg}"] = least([o for _, p, o, l in own if p == "rdfs:label" and l == lg])
    for lg in LANGS:
        out[f"alt_{lg}"] = sorted({o for _, p, o, l in own if p == "skos:altLabel" and l == lg})
    for col, prop in SINGLE.items():
        out[col] = least([o for _, p, o, _ in own if p == prop])
    out["lang_code"] = hop("wdt:P103", "wdt:P220")
    out["country_code"] = hop("wdt:P27", "wdt:P297")
    out["gender"] = hop("wdt:P21", "rdfs:label", "en")
    for lg in LANGS:
        out[f"first_{lg}"] = hop("wdt:P735", "rdfs:label", lg)
        out[f"last_{lg}"] = hop("wdt:P734", "rdfs:label", lg)
    for lg in ("uk", "en", "ru"):
        out[f"wiki_{lg}"] = sorted({s for s, p, o, l in t if p == "schema:about" and o == item and l == lg})
    return out


@pytest.mark.parametrize("salt_threshold", [100_000, 0])
def test_profiles_match_brute_force(spark, salt_threshold):
    triples = spark.createDataFrame(TRIPLES, "s string, p string, o string, lang string")
    pending = spark.createDataFrame([(i, 1) for i in PENDING], "wikidata_id string, n_isni long")
    got = {r.wikidata_id: r.asDict() for r in E.wikidata_profiles(pending, triples, salt_threshold).collect()}
    assert set(got) == set(PENDING)
    for item in PENDING:
        want = brute_profile(item, TRIPLES)
        row = got[item]
        for col, value in want.items():
            have = row[col]
            if isinstance(value, list):
                assert (have or []) == value, (item, col)
            else:
                assert have == value, (item, col)
