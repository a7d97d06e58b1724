"""Parsing a record's XML costs more than all else a job does with it, so each job does it once. The records are made up."""

import pytest

from shelfmark.plans import catalog_jobs, enrich_jobs
from shelfmark.sources import marcxml
from tests.conftest import rows_of
from tests.records import collection

BIBLIO = "bib_id long, server_id int, source_bibid string, lastupdated timestamp, deleted boolean, xmlrecord string"


@pytest.fixture()
def tables(spark, tmp_path):
    title = collection([("200", ("a", "Nights"), ("f", " "), ("f", "Lee"))])
    rows = [(1, 1, "1", None, False, title), (2, 1, "2", None, True, title), (3, 1, "3", None, False, "<broken")]
    biblio = spark.createDataFrame(rows, BIBLIO)
    biblio.write.parquet(str(tmp_path / "catalog_biblio.parquet"))
    biblio.where("bib_id = 1").withColumnsRenamed({"bib_id": "auth_id", "source_bibid": "source_authid"}).selectExpr("*", "0 AS used_count").write.parquet(
        str(tmp_path / "catalog_auth.parquet"))
    return str(tmp_path)


def parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_xml(")


def test_shred_parses_each_record_once(spark, tables):
    shredded = catalog_jobs.marc_shred(spark, tables)
    assert parses(shredded) == 1
    one = [(1, "001", None, 0, None, "1"), (2, "200", " ", 1, "a", "Nights"), (2, "200", " ", 3, "f", "Lee")]
    assert rows_of(shredded.where("kind = 'biblio' AND record_id = 1"), ["field_pos", "tag", "ind1", "sub_pos", "code", "value"]) == one


def test_edition_jobs_read_parsed_records(spark, tables, monkeypatch):
    live = catalog_jobs.live_records(spark, tables)
    assert parses(live) == 0
    assert [r.bib_id for r in live.collect()] == [1]
    monkeypatch.setattr(catalog_jobs, "parsed_biblio", None)  # from here on, nothing may parse them again
    assert [(r.edition_id, r.title) for r in catalog_jobs.union_editions(spark, tables, parsed=live).collect()] == [(1, "Nights")]


def test_bibliography_parses_records_once(spark, tables, monkeypatch):
    spark.createDataFrame([(1, "library.example")], "server_id int, host string").write.parquet(f"{tables}/library_servers.parquet")
    spark.createDataFrame([], "isni string, merged_isni array<string>").write.parquet(f"{tables}/isni_records.parquet")
    parse, parsed = marcxml.with_parsed, []
    monkeypatch.setattr(marcxml, "with_parsed", lambda df: parsed.append("bib_id" in df.columns) or parse(df))
    assert enrich_jobs.person_bibliography(spark, tables).collect() == []
    assert sorted(parsed) == [False, True]
