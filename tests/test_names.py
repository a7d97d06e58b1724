"""Name-form cleaning rules on small forms built here (names are made up or public figures)."""

from __future__ import annotations

from shelfmark.operators import names as N

SCHEMA = ("auth_id long, server_id int, field_pos int, field int, sub_a string, sub_b string, sub_c string, "
          "sub_d string, sub_f string, sub_g string, sub_8 string, isni_raw string, f100 string")


def _forms(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = dict(auth_id=i, server_id=2, field_pos=1, field=200, sub_a=None, sub_b=None, sub_c=None,
                    sub_d=None, sub_f=None, sub_g=None, sub_8=None, isni_raw=None, f100=None)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, SCHEMA)


def test_clean_names_example(spark):
    forms = _forms(spark, [{"sub_a": "Œuvre² [O'Neil], Straße"}, {"sub_a": None, "sub_g": "  Тарас \tГригорович "}])
    got = {r.auth_id: r for r in N.clean_names(forms).collect()}
    assert got[1].sub_a == "OEuvre2 ONeil StraSSe"
    assert got[2].sub_a == "" and got[2].sub_g == "Тарас Григорович"


def test_initials_and_full_name(spark):
    forms = _forms(spark, [
        {"sub_a": "Sartre", "sub_g": "Jean-Paul"},
        {"sub_a": "Sartre", "sub_g": "J.-P."},
        {"sub_a": "Франко", "sub_b": "І. Я."},
        {"sub_a": "Шевченко", "sub_g": "Шевченко, Тарас", "server_id": 7},
    ])
    got = {r.auth_id: r for r in N.complete_names(N.clean_names(forms)).collect()}
    assert got[1].initials == "J.-P." and got[1].full_name == "Sartre Jean-Paul"
    assert got[2].initials == "J.-P."
    assert got[3].given_name == "" and got[3].full_name == "Франко І. Я."
    assert got[4].given_name == "Тарас" and got[4].full_name == "Шевченко Тарас"


def test_dates_and_isni(spark):
    cases = [
        ("(1814-1861)", "1814-1861"), ("1814–1861", ""), ("1950-", "1950-"), ("1814?", "1814"),
        ("ca. 1600", "1600"), ("born 1814, died 1861", ""), (None, ""),
    ]
    isnis = [("0000 0001 2345 678X", "000000012345678X"), ("ISNI 0000000123456789", "0000000123456789"),
             ("000000012345678x", ""), ("00000001234567", ""), (None, "")]
    rows = [{"sub_f": f} for f, _ in cases] + [{"isni_raw": i} for i, _ in isnis]
    got = {r.auth_id: r for r in N.clean_dates_ids(_forms(spark, rows)).collect()}
    for i, (_, want) in enumerate(cases, start=1):
        assert got[i].dates == want, cases[i - 1]
    for j, (_, want) in enumerate(isnis, start=len(cases) + 1):
        assert got[j].isni == want, isnis[j - len(cases) - 1]


NORMALIZED = ("id long, auth_id long, server_id int, isni string, field int, lang string, entryname string, "
              "initials string, given_name string, dates string, roman string, full_name string")


def test_replace_forms_of_reprocessed_authorities(spark):
    def form(auth_id, pos, name):
        return (auth_id * N.FORM_ID_BASE + pos, auth_id, 7, "", 200, "ukr", name, "", "", "", "", name)

    stored = spark.createDataFrame([form(1, 1, "old a"), form(1, 2, "old b"), form(2, 1, "keep"), form(3, 1, "gone")],
                                   NORMALIZED)
    fresh = spark.createDataFrame([form(1, 3, "new a")], NORMALIZED)
    processed = spark.createDataFrame([(1,), (3,), (3,)], "auth_id long")
    got = sorted((r.auth_id, r.full_name) for r in N.replace_name_forms(stored, fresh, processed).collect())
    assert got == [(1, "new a"), (2, "keep")]


def test_replaced_table_ids_are_unique(spark, small_dir):
    from shelfmark.plans import authority_jobs
    out = authority_jobs.replace_name_forms(spark, small_dir)
    assert out.count() == out.select("id").distinct().count()


def test_assign_language_rules(spark):
    f100 = "20240102aukry50      ca0"  # characters 10 to 12 give 'ukr'
    rows = [
        # (auth_id, field, entryname, initials, given_name, sub_8, f100)
        (1, 200, "Шевченко", "Т. Г.", "Тарас", None, f100),            # declared from 100: ukr
        (2, 700, "Shevchenko", "T.", "Taras", None, f100),              # Latin, declared NULL for 700: eng
        (3, 200, "Smith", "J.", "John", "pol", None),                   # Latin, declared pol stays
        (4, 200, "Рiвне", "", "", "rus", None),                          # Latin i in Cyrillic word: mapped, eng
        (5, 400, "Ёлкин", "", "", "bel", None),                          # Cyrillic, declared bel: rus by Ё
        (6, 400, "Їжак", "", "", None, "short"),                          # Cyrillic, no declared: ukr by Ї
        (7, 400, "Бондар", "", "", "xx", None),                          # Cyrillic without marker letters: ''
        (8, 200, "Коваль", "", "", "rus", None),                         # declared rus kept
    ]
    completed = spark.createDataFrame(
        rows, "auth_id long, field int, entryname string, initials string, given_name string, sub_8 string, f100 string")
    got = {r.auth_id: r for r in N.assign_language(completed).collect()}
    assert {k: v.lang for k, v in got.items()} == {1: "ukr", 2: "eng", 3: "pol", 4: "eng", 5: "rus", 6: "ukr",
                                                   7: "", 8: "rus"}
    assert got[4].entryname == "Piвнe"  # only listed look-alikes (Р, е) turn Latin; в and н have no twin
    assert got[1].full_name == "Шевченко Тарас"
