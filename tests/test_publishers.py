"""The register of publishers: usual names, ties, missing names and unassigned ranges. Records and ranges are made up."""

from shelfmark.operators import reports as R
from shelfmark.sources import marcxml as X
from tests.conftest import rows_of
from tests.records import collection

RANGES = [(1, 1, "978-966", "978966", 0, 1999999, 2, "0000000-1999999", "Ukraine"), (1, 2, "978-966", "978966", 2000000, 9999999, 0, "2000000-9999999", "Ukraine")]


def isbn(first_twelve):
    return first_twelve + str(-sum(int(d) * (1, 3)[i % 2] for i, d in enumerate(first_twelve)) % 10)


def test_usual_names_ties_and_missing_names(spark):
    a, b, other, unassigned = (isbn(x) for x in ("978966030001", "978966030002", "978966110001", "978966500001"))
    ten = "9660300018"  # the ten-digit form of the first
    assert ten[:9] == a[3:12] and sum((10 - i) * int(d) for i, d in enumerate(ten)) % 11 == 0
    books = [("Dnipro", a), ("Dnipro", b), ("Vesna", ten), ("Vesna", a), ("Abetka", b), (None, b), (None, other), ("Nobody", unassigned), ("Gone", a), ("Linked", None)]
    rows = [(k, 1, name == "Gone", collection([("010", ("a", number))] * (2 if number else 0) + [("010", ("z", a))] + [("210", ("c", name))] * bool(name)))
            for k, (name, number) in enumerate(books)]
    parsed = X.with_parsed(spark.createDataFrame(rows, "bib_id long, server_id int, deleted boolean, xmlrecord string"))
    ranges = spark.createDataFrame(RANGES, "group_seq int, rule_pos int, prefix string, prefix_digits string, lo int, hi int, length int, range_text string, agency string")
    assert rows_of(R.publisher_register(parsed, ranges)) == [
        ("978-966-03", "Ukraine", "Dnipro", ["Abetka", "Dnipro", "Vesna"], 2, 6), ("978-966-11", "Ukraine", None, [], 1, 1)]
