"""Authorities that headings cite or should cite, against a scan of all authorities. All records are made up."""

import random

import pytest

from shelfmark.plans import authority_jobs
from tests.conftest import rows_of
from tests.records import collection

SERVERS = [(1, "a.example"), (2, "a.example"), (3, "b.example")]
BIBLIO = "bib_id long, server_id int, source_bibid string, lastupdated timestamp, deleted boolean, xmlrecord string"
AUTH = "auth_id long, server_id int, source_authid string, lastupdated timestamp, deleted boolean, used_count int, xmlrecord string"


def name(rng):
    """Surname, given name and dates; half of all names are the same, as of a very common one."""
    surname = "Kovalenko" if rng.random() < 0.5 else rng.choice(["kovalenko", "Melnyk", "Hrim", ""])
    return surname, rng.choice(["Ivan", "Iryna", "Petro", ""]), rng.choice(["1950-", "1950-2001", "1960-", "", ""])


def field(tag, who, *more):
    return (tag, *[(code, value) for code, value in zip("agf", who, strict=True) if value], *more)


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("catalogue")
    people, auth, headings, biblio = [], [], [], []
    for k in range(1, 80):
        names, server, deleted = [name(rng) for _ in range(rng.choice([1, 1, 2]))], rng.choice([1, 2, 3, 9]), rng.random() < 0.2
        auth.append((k, server, f"0{k % 60}", None, deleted, rng.choice([None, 3]), collection([field("200" if i == 0 else "400", n) for i, n in enumerate(names)])))
        people.append((k, server, f"0{k % 60}", deleted, names))
    for k in range(1, 120):
        server, deleted, fields = rng.choice([1, 2, 3, 9]), rng.random() < 0.2, [("200", ("a", "Title"))]
        for _ in range(rng.choice([1, 2, 3])):
            who, number, tag = name(rng), rng.choice([None, "07", "7", "011", "012"]), rng.choice(["700", "702", "710"])
            fields.append(field(tag, who, ("x", "-"), *([("9", number)] if number else [])))
            headings.append((k, server, len(fields), tag, who, number, deleted))
        biblio.append((k, server, str(k), None, deleted, collection(fields)))
    spark.createDataFrame(SERVERS, "server_id int, host string").write.parquet(str(folder / "library_servers.parquet"))
    spark.createDataFrame(auth, AUTH).write.parquet(str(folder / "catalog_auth.parquet"))
    spark.createDataFrame(biblio, BIBLIO).write.parquet(str(folder / "catalog_biblio.parquet"))
    return str(folder), people, headings


def fits(who, names):
    year = names[0][2][:4]
    if who[2] and year and who[2][:4] != year:
        return False
    return any(who[0] and who[1] and n[0].lower() == who[0].lower() and n[1][:1] == who[1][:1] for n in names)


def test_proposals_match_a_scan_of_all_authorities(spark, catalogue):
    folder, people, headings = catalogue
    host = dict(SERVERS)
    want = []
    for bib, server, pos, tag, who, number, deleted in headings:
        library = [p for p in people if not p[3] and server in host and host.get(p[1]) == host[server]]
        if deleted or tag == "710" or any(p[2] == number for p in library):
            continue
        found = [(p[0], p[2]) for p in library if fits(who, p[4])]
        status = ["none", "unique", "ambiguous"][min(len(found), 2)]
        want.append((bib, server, pos, tag, len(found), status, *(found[0] if len(found) == 1 else (None, None))))
    assert {row[5] for row in want} == {"none", "unique", "ambiguous"}
    assert rows_of(authority_jobs.heading_link_proposals(spark, folder)) == sorted(want, key=lambda r: r[:3])
