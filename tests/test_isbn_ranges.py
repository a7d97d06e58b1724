"""ISBN range message parsing and agency look-up with hyphenation (range groups made up)."""

from __future__ import annotations

from shelfmark.operators import reports as R


def _group(prefix, agency, rules):
    p = f"<Prefix>{prefix}</Prefix>" if prefix else ""
    a = f"<Agency>{agency}</Agency>" if agency else ""
    r = ("<Rules>" + "".join(f"<Rule><Range>{lo}-{hi}</Range><Length>{n}</Length></Rule>" for lo, hi, n in rules)
         + "</Rules>") if rules is not None else ""
    return f"<Group>{p}{a}{r}</Group>"


GROUPS = [
    (1, _group("978-0", "English language", [("0000000", "1999999", 2), ("2000000", "6999999", 3)])),
    (2, _group("978-617", "Ukraine", [("0000000", "4999999", 2), ("5000000", "6999999", 3)])),
    (3, _group("978-1", None, [("0000000", "0999999", 2)])),
    (4, _group("978-617", "Ukraine, later", [("0000000", "4999999", 2)])),
    (5, _group("978-9", "No rules", None)),
    (6, _group("978-9941", "Seven-digit prefix", [("0000000", "0999999", 1), ("1000000", "3999999", 2)])),
]


def test_range_rows(spark):
    groups = spark.createDataFrame(GROUPS, "group_seq int, body string")
    got = sorted((r.prefix, r.range_text, r.agency, r.group_seq, r.lo, r.hi, r.length, r.prefix_digits)
                 for r in R.isbn_ranges(groups).collect())
    assert got == sorted([
        ("978-0", "0000000-1999999", "English language", 1, 0, 1999999, 2, "9780"),
        ("978-0", "2000000-6999999", "English language", 1, 2000000, 6999999, 3, "9780"),
        ("978-617", "0000000-4999999", "Ukraine, later", 4, 0, 4999999, 2, "978617"),
        ("978-617", "5000000-6999999", "Ukraine", 2, 5000000, 6999999, 3, "978617"),
        ("978-9941", "0000000-0999999", "Seven-digit prefix", 6, 0, 999999, 1, "9789941"),
        ("978-9941", "1000000-3999999", "Seven-digit prefix", 6, 1000000, 3999999, 2, "9789941"),
    ])


def test_agency_and_hyphenation(spark):
    ranges = R.isbn_ranges(spark.createDataFrame(GROUPS, "group_seq int, body string"))
    rows = [
        (1, 1, "9780306406157", "9780306406157", "Valid"),
        (1, 2, "0306406152", "9780306406157", "Valid"),
        (2, 1, "9786175550001", "9786175550001", "Valid"),
        (3, 1, "9781234567897", "9781234567897", "Valid"),
        (4, 1, "9789941123450", "9789941123450", "Valid"),
        (5, 1, "12", "", "Incorrect length"),
    ]
    validated = spark.createDataFrame(rows, "bib_id long, ord int, canonical string, isbn13 string, validity string")
    got = {(r.bib_id, r.ord): (r.masked, r.agency, r.range_text) for r in R.isbn_agency_join(validated, ranges).collect()}
    assert got == {
        (1, 1): ("978-0-306-40615-7", "English language", "2000000-6999999"),
        (1, 2): ("0-306-40615-2", "English language", "2000000-6999999"),
        (2, 1): ("978-617-555-000-1", "Ukraine", "5000000-6999999"),
        (3, 1): ("9781234567897", "Unknown Agency", "Unknown Range"),
        (4, 1): ("978-9941-12-345-0", "Seven-digit prefix", "1000000-3999999"),
    }
