"""Catalogue checks over a tiny catalogue written here (records are made up)."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfmark.plans import catalog_jobs

T0 = datetime(2024, 1, 1)


def _bib(fields, leader="00000nam  2200000   4500", rid="b"):
    lead = f"<leader>{leader}</leader>" if leader is not None else ""
    return f'<collection><record>{lead}<controlfield tag="001">{rid}</controlfield>{fields}</record></collection>'


def _df(tag, subs, ind2=" "):
    inner = "".join(f'<subfield code="{c}">{v}</subfield>' for c, v in subs)
    return f'<datafield tag="{tag}" ind1=" " ind2="{ind2}">{inner}</datafield>'


@pytest.fixture
def tables(spark, tmp_path):
    biblio = [
        (1, 2, "b1", T0, False, _bib(
            _df("200", [("a", "Title")]) + _df("700", [("a", "Франко"), ("3", " 0042 ")])
            + _df("701", [("a", "Інша"), ("9", "0043")]) + _df("702", [("a", "Ще"), ("3", "042")])
            + _df("710", [("a", "Body")]) + _df("700", [("a", "Second"), ("3", "  "), ("9", "0042")]))),
        (2, 2, "b2", T0, True, _bib(_df("710", [("a", "A")]) + _df("710", [("a", "B")]), leader="0000")),
        (3, 2, "b3", T0, False, _bib("", leader=None)),
        (4, 2, "b4", T0, False, "<collection><record>"),
    ]
    auth = [
        (10, 1, "0042", T0, False, 3, "<collection/>"),
        (11, 5, "0042", T0, True, None, "<collection/>"),
        (12, 1, "0043", T0, True, None, "<collection/>"),
    ]
    spark.createDataFrame(biblio, "bib_id long, server_id int, source_bibid string, lastupdated timestamp, "
                                  "deleted boolean, xmlrecord string").write.parquet(str(tmp_path / "catalog_biblio.parquet"))
    spark.createDataFrame(auth, "auth_id long, server_id int, source_authid string, lastupdated timestamp, "
                                "deleted boolean, used_count int, xmlrecord string").write.parquet(
        str(tmp_path / "catalog_auth.parquet"))
    return str(tmp_path)


def test_authority_links(spark, tables):
    got = {r.field_pos: (r.tag, r.authno, r.n_live, r.n_deleted, r.status)
           for r in catalog_jobs.authority_link_check(spark, tables).where("bib_id = 1").collect()}
    assert got == {
        2: ("700", "0042", 1, 1, "resolved"),
        3: ("701", "0043", 0, 1, "deleted_only"),
        4: ("702", "042", 0, 0, "dangling"),
        6: ("700", "0042", 1, 1, "resolved"),
    }


def test_heading_audit(spark, tables):
    got = sorted((r.bib_id, r.issue, r.n) for r in catalog_jobs.heading_audit(spark, tables).collect())
    assert got == [(1, "repeated_700", 2), (2, "repeated_710", 2), (2, "short_leader", 1), (3, "missing_leader", 1)]
