"""ISBN validation and conversion against plain-Python arithmetic."""

from __future__ import annotations

import random

from shelfmark.operators import reports as R


def py_isbn10_ok(s: str) -> bool:
    if len(s) != 10 or not s[:9].isdigit() or not (s[9].isdigit() or s[9] == "X"):
        return False
    vals = [10 if c == "X" else int(c) for c in s]
    return sum((10 - i) * v for i, v in enumerate(vals)) % 11 == 0


def py_isbn13_ok(s: str) -> bool:
    if len(s) != 13 or not s.isdigit() or not s.startswith(("978", "979")):
        return False
    return sum((1 if i % 2 == 0 else 3) * int(c) for i, c in enumerate(s)) % 10 == 0


def py_to13(s10: str) -> str:
    body = "978" + s10[:9]
    check = (10 - sum((1 if i % 2 == 0 else 3) * int(c) for i, c in enumerate(body)) % 10) % 10
    return body + str(check)


def test_validate_classes(spark):
    cands = [
        "0306406152",        # valid ISBN-10
        "0-306-40615-2",     # hyphenated
        "9780306406157",     # valid ISBN-13
        "978-0-306-40615-7",
        "080442957X",        # X check digit
        "080442957x",        # lower-case x
        "0306406153",        # wrong check digit
        "9780306406158",
        "03064061",          # cut short
        "03064O6152",        # letter O
        "",                  # empty
        " 0306406152 ",      # surrounding spaces
    ]
    df = spark.createDataFrame([(1, i + 1, c) for i, c in enumerate(cands)], "bib_id long, ord int, candidate string")
    got = {r.candidate: r for r in R.isbn_validate(df).collect()}
    for c in cands:
        canon = "".join(ch for ch in c if ch.isdigit() or ch in "Xx").upper()
        row = got[c]
        assert row.canonical == canon
        ok = (len(canon) == 10 and py_isbn10_ok(canon)) or (len(canon) == 13 and py_isbn13_ok(canon))
        assert (row.validity == "Valid") == (ok and not any(ch not in "0123456789Xx -" for ch in c)), c
        if row.validity == "Valid":
            assert row.isbn13 == (py_to13(canon) if len(canon) == 10 else canon)
        else:
            assert row.isbn13 == ""
    assert got["03064O6152"].validity == "Invalid characters"
    assert got["03064061"].validity == "Incorrect length"
    assert got["0306406153"].validity == "Invalid checksum"


def test_isbn10_to_13_random(spark):
    rng = random.Random(7)
    bodies = ["".join(rng.choice("0123456789") for _ in range(9)) for _ in range(200)]
    tens = []
    for b in bodies:
        s = sum((10 - i) * int(c) for i, c in enumerate(b))
        check = (11 - s % 11) % 11
        tens.append(b + ("X" if check == 10 else str(check)))
    df = spark.createDataFrame([(t,) for t in tens], "c string")
    out = df.select("c", R.isbn10_to_13(df.c).alias("t"), R.isbn10_valid(df.c).alias("v")).collect()
    for r in out:
        assert r.v and py_isbn10_ok(r.c)
        assert r.t == py_to13(r.c) and py_isbn13_ok(r.t)
