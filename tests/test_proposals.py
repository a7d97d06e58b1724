"""What profiles add to authorities, what a harvest changed, and a person's editions. All people and records are made up."""

from shelfmark.operators import authority_links as A
from shelfmark.operators import changes as CH
from shelfmark.operators import enrich as E
from shelfmark.sources import marcxml as X
from tests.conftest import rows_of
from tests.records import collection, record


def test_each_item_is_added_conflicting_or_equal(spark):
    forms = spark.createDataFrame(
        [(10, 1, 5, "X1", 200, "ukr", "1950-2001", ["(viaf)123", "Q7 (Wikidata)"]), (11, 1, 5, "X1", 700, "eng", "1999-", ["(viaf)123", "Q7 (Wikidata)"]),
         (20, 2, 5, "X2", 200, None, "", []), (30, 3, 5, "", 200, "ukr", "", [])],
        "id long, auth_id long, server_id int, isni string, field int, lang string, dates string, known_ids array<string>")
    facts = E.authority_facts(forms)
    assert rows_of(facts, ["auth_id", "birth_year", "death_year"]) == [(1, "1950", "2001"), (2, None, None)]
    linked = facts.selectExpr("*", "IF(auth_id = 1, 'Q7', 'Q70') AS wikidata_id")
    profiles = spark.createDataFrame([("Q7", "12", "1951-01-01T00:00:00Z", "2001-02-02T00:00:00Z", "Ivan", "Іван", "Иван"),
                                      ("Q70", None, "1960-01-01T00:00:00Z", "about 1990", None, "Олена", None)],
                                     "wikidata_id string, viaf string, birth_date string, death_date string, name_en string, name_uk string, name_ru string")
    found = E.enrichment_proposals(linked, profiles)
    assert rows_of(found, ["auth_id", "item", "status", "stored", "proposed"]) == [
        (1, "birth_year", "conflict", "1950", "1951"), (1, "name_ru", "add", None, "Иван"), (1, "viaf", "add", None, "12"),
        (2, "birth_year", "add", None, "1960"), (2, "name_uk", "add", None, "Олена"), (2, "wikidata", "add", None, "Q70")]


def test_changes_are_told_by_tag(spark):
    title, author = ("200", ("a", "T")), ("700", ("a", "Hrim"))
    old = {"same": (False, collection([title, author])), "again": (False, collection([title, author])), "edited": (False, collection([title, author, author])),
           "gone": (False, "broken"), "back": (True, collection([title])), "bad": (False, "<broken"), "twice": (False, collection([title, title]))}
    new = old | {"again": (False, record([title, author], leader="x")), "edited": (False, record([("200", ("a", "T"), ("e", "new")), author])), "gone": (True, "broken"),
                 "back": (False, collection([title])), "bad": (False, record([title])), "fresh": (False, record([title])), "twice": (False, record([title, title, ("9", ("a", " "))]))}

    def frame(rows):
        return spark.createDataFrame([("biblio", 1, k, i, d, x) for i, (k, (d, x)) in enumerate(rows.items())],
                                     "kind string, server_id int, source_id string, record_id long, deleted boolean, xmlrecord string")

    assert rows_of(CH.change_report(frame(old), frame(new)), ["source_id", "status", "changed_tags"]) == [
        ("back", "revived", []), ("bad", "changed", ["001", "200"]), ("edited", "changed", ["200", "700"]), ("fresh", "new", ["001", "200"]), ("gone", "deleted", [])]
    assert CH.change_report(frame(new), frame(new)).count() == 0


def test_a_person_is_followed_over_libraries(spark):
    servers = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "server_id int, host string")
    forms = spark.createDataFrame([(1, "07", "OLD"), (1, "07", "OLD"), (3, "9", "NEW"), (3, "7", "OTHER"), (1, "8", "")], "server_id int, source_authid string, isni string")
    isni = spark.createDataFrame([("NEW", ["OLD"]), ("NEWER", ["OLD", "OTHER"]), ("OTHER", None)], "isni string, merged_isni array<string>")
    people = A.identified_people(forms, isni, servers)
    assert rows_of(people) == [("a", "07", "NEW"), ("b", "7", "OTHER"), ("b", "9", "NEW")]
    books = [(1, 2, [("700", ("3", "07"), ("4", "070 "), ("4", " ")), ("702", ("9", "07"), ("4", "340"))]), (2, 1, [("701", ("3", "07"))]),
             (3, 3, [("700", ("3", "9"), ("4", "070"))]), (4, 3, [("710", ("3", "9")), ("700", ("3", "07"))])]
    parsed = X.with_parsed(spark.createDataFrame([(k, s, collection(f)) for k, s, f in books], "bib_id long, server_id int, xmlrecord string"))
    members = spark.createDataFrame([(1, 1), (2, 2), (3, 1), (4, 1)], "bib_id long, edition_id long")
    editions = spark.createDataFrame([(1, "One", "1985"), (2, None, None)], "edition_id long, title string, date string")
    assert rows_of(A.person_bibliography(parsed, people, members, editions, servers)) == [
        ("NEW", 1, "One", "1985", ["070", "340"], 2, 2), ("NEW", 2, None, None, [], 1, 1)]
