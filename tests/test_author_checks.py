"""Author checks over made-up records: results can be written by a default session, and the first match counts."""

import pytest

from shelfmark.plans import report_jobs


def record(statement, *headings):
    fields = "".join(f'<datafield tag="{tag}" ind1=" " ind2=" "><subfield code="a">{a}</subfield><subfield code="b">{b}</subfield></datafield>'
                     for tag, a, b in headings)
    return ('<collection><record><leader>00000nam a2200000 i 4500</leader><controlfield tag="001">1</controlfield>'
            f'<datafield tag="200" ind1="1" ind2=" "><subfield code="a">T</subfield><subfield code="f">{statement}</subfield></datafield>'
            f"{fields}</record></collection>")


@pytest.mark.parametrize(("job", "tag"), [(report_jobs.author_statement_check, "700"), (report_jobs.author_match_initials, "701")])
def test_first_match_no_match_and_swapped_order(spark, tmp_path, job, tag):
    """Likeness ignores the order of names; initials must agree in order."""
    rows = [(1, record("Ivan Franko", ("700", "Franko", "Ivan"), ("701", "Ivan", "Franko"), ("702", "Ivan", "Franko"))), (2, record("Ivan Franko", ("700", "Zola", "Quentin"))),
            (3, record("Ivan Franko"))]
    spark.createDataFrame(rows, "bib_id long, xmlrecord string").selectExpr(
        "bib_id", "1 server_id", "cast(bib_id as string) source_bibid", "timestamp'2020-01-01' lastupdated", "false deleted", "xmlrecord",
    ).write.parquet(f"{tmp_path}/catalog_biblio.parquet")
    report = job(spark, str(tmp_path))
    assert {"Author", "author"} <= set(report.columns)
    report.write.parquet(f"{tmp_path}/out")
    found = {r["bib_id"]: r["MatchedField"] for r in report.select("bib_id", "MatchedField").collect()}
    assert found == {1: tag, 2: "", 3: ""}
