"""Bibliographic report jobs: ISBN quality, headings and author checks.

Reports export as UTF-8 CSV with a header when an output path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import catalog as C
from shelfmark.operators import reports as R
from shelfmark.plans.catalog_jobs import parsed_biblio
from shelfmark.session import case_sensitive
from shelfmark.sources import tables as T
from shelfmark.sources.export import report_export


def isbn_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.isbn_extract(parsed_biblio(spark, data_dir))


def isbn_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.isbn_validate(R.isbn_extract(parsed_biblio(spark, data_dir)))


def isbn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.isbn_ranges(T.read_table(spark, data_dir, T.ISBN_RANGE_GROUPS))


def isbn_agency_join(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = R.isbn_validate(R.isbn_extract(parsed_biblio(spark, data_dir)))
    return R.isbn_agency_join(validated, isbn_ranges(spark, data_dir))


def isbn_report(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                include_deleted: bool = True) -> DataFrame:
    parsed = parsed_biblio(spark, data_dir, include_deleted)
    report = R.isbn_report(parsed, isbn_ranges(spark, data_dir), C.context_columns(F.col("rec")))
    if csv_path:
        report_export(report, csv_path)
    return report


def isbn_cross_server_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.isbn_cross_server_holdings(parsed_biblio(spark, data_dir))


def statement_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.statement_authors(parsed_biblio(spark, data_dir))


def access_points(spark: SparkSession, data_dir: str, corporate: bool = False) -> DataFrame:
    return R.access_points(parsed_biblio(spark, data_dir), corporate)


def author_statement_check(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                           include_deleted: bool = True) -> DataFrame:
    parsed = parsed_biblio(case_sensitive(spark), data_dir, include_deleted)
    report = R.author_statement_check(parsed, C.context_columns(F.col("rec")))
    if csv_path:
        report_export(report, csv_path)
    return report


def author_match_initials(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                          include_deleted: bool = True) -> DataFrame:
    parsed = parsed_biblio(case_sensitive(spark), data_dir, include_deleted)
    report = R.author_match_initials(parsed, C.context_columns(F.col("rec")))
    if csv_path:
        report_export(report, csv_path)
    return report


def publisher_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers by ISBN registrant number, with all variants of their names."""
    return R.publisher_register(parsed_biblio(spark, data_dir), isbn_ranges(spark, data_dir))
