"""Reports built in one pass equal the same rows composed from their parts by joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import catalog as C
from shelfmark.operators import reports as R
from shelfmark.plans import catalog_jobs, report_jobs
from tests.conftest import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_isbn_report_equals_composed_parts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    parsed = catalog_jobs.parsed_biblio(spark, path)
    extracted = R.isbn_extract(parsed)
    validated = R.isbn_validate(extracted)
    agencies = R.isbn_agency_join(validated, report_jobs.isbn_ranges(spark, path))
    context = C.biblio_project(parsed).select(*C.CONTEXT_COLUMNS)
    composed = (extracted.join(validated.drop("candidate"), ["bib_id", "ord"])
                .join(agencies.drop("isbn13"), ["bib_id", "ord"], "left").join(context, "bib_id"))
    want = composed.select(
        "candidate", "datafield", F.coalesce("masked", "canonical"), "isbn13", *C.CONTEXT_COLUMNS, "validity",
        F.when(F.col("validity") == "Valid", F.col("agency")).otherwise(F.lit("Unknown")),
        F.when(F.col("validity") == "Valid", F.col("range_text")).otherwise(F.lit("Unknown")))
    got = report_jobs.isbn_report(spark, path)
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_holdings_equal_grouped_candidates(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    parsed = catalog_jobs.parsed_biblio(spark, path)
    valid = R.isbn_validate(R.isbn_extract(parsed)).where("validity = 'Valid'")
    live = parsed.where(~F.col("deleted")).select("bib_id", "server_id")
    want = valid.join(live, "bib_id").groupBy("isbn13").agg(
        F.countDistinct("bib_id"), F.countDistinct("server_id"), F.count(F.lit(1)), F.min("bib_id"))
    assert rows_of(report_jobs.isbn_cross_server_holdings(spark, path)) == rows_of(want)


def test_include_deleted_option(spark, small_dir):
    all_rows = report_jobs.isbn_report(spark, small_dir)
    live_rows = report_jobs.isbn_report(spark, small_dir, include_deleted=False)
    live_ids = {r.bib_id for r in spark.read.parquet(f"{small_dir}/catalog_biblio.parquet")
                .where("NOT deleted").select("bib_id").collect()}
    assert rows_of(live_rows) == rows_of(all_rows.where(F.col("bib_id").isin(*live_ids)))
    assert live_rows.count() < all_rows.count()
