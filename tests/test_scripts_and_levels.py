"""Look-alike letters, phonetic keys and comparison levels on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from shelfmark.operators import linkage as L
from shelfmark.operators import names as N


def test_homoglyph_repair_and_audit(spark):
    # 'Шевчeнко' carries a Latin e; 'Ivan' is plain Latin; 'Kиїв' mixes with unambiguous Cyrillic letters.
    rows = [(1, 1, "Шевчeнко", "Тарас, (1814)"), (2, 1, "Ivan", "Franko"), (3, 1, "Kиїв", "Oлена Kiev"),
            (4, 1, "АВС", None)]
    completed = spark.createDataFrame(rows, "auth_id long, field_pos int, entryname string, given_name string")
    fixed = {r.auth_id: r for r in N.homoglyph_repair(completed).collect()}
    assert fixed[1].entryname == "Шевченко" and fixed[1].given_name == "Тарас, (1814)"
    assert fixed[2].entryname == "Ivan" and fixed[2].n_repaired == 0
    assert fixed[3].entryname == "Київ"
    # л and lower-case н have no Latin twin, so the Latin O of 'Oлена' turns Cyrillic; 'Kiev' is all Latin.
    assert fixed[3].given_name == "Олена Kiev"
    assert fixed[4].given_name is None
    again = N.homoglyph_repair(N.homoglyph_repair(completed).drop("n_repaired"))
    assert {r.auth_id: (r.entryname, r.given_name) for r in again.collect()} == {
        k: (v.entryname, v.given_name) for k, v in fixed.items()}
    audit = {(r.auth_id, r.col, r.word_ord): r for r in N.mixed_script_audit(completed).collect()}
    w = audit[(1, "entryname", 1)]
    assert (w.word, w.cyr_lookalikes, w.lat_lookalikes) == ("Шевчeнко", "ео", "e")
    assert (2, "entryname", 1) not in audit


def test_year_and_exact_levels(spark):
    pairs = spark.createDataFrame([
        ("1814", "1914", "I", "I"), ("1819", "1820", "I", "II"), ("1814", "1814", None, "I"), (None, "1900", None, None),
    ], "a string, b string, r1 string, r2 string")
    got = pairs.select(L._year_level(F.col("a"), F.col("b")).alias("y"),
                       L._exact_level(F.col("r1"), F.col("r2")).alias("r")).collect()
    assert [(g.y, g.r) for g in got] == [(1, 1), (0, 0), (2, -1), (-1, -1)]
