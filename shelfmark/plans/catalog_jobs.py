"""Catalogue jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a data team schedules. Every job reads the whole
tables it names and returns a DataFrame; writing is left to the caller or to
the optional output arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.operators import catalog as C
from shelfmark.operators import editions as E
from shelfmark.operators import maintain as MT
from shelfmark.operators.authority_links import headings
from shelfmark.operators.joins import salted_join
from shelfmark.session import scratch_path, written
from shelfmark.sources import marcxml as X
from shelfmark.sources import tables as T
from shelfmark.sources.export import report_export
from shelfmark.sources.stored import StoredTable


# The same result stated in plain SQL over the same tables; the tests run it with DuckDB.
HIGH_WATER_MARKS_SQL = """
SELECT 'biblio' AS kind, server_id, max(lastupdated) AS mark, count(*) AS n_records
FROM catalog_biblio GROUP BY server_id
UNION ALL
SELECT 'auth' AS kind, server_id, max(lastupdated) AS mark, count(*) AS n_records
FROM catalog_auth GROUP BY server_id
"""


def _live_only(df: DataFrame, include_deleted: bool) -> DataFrame:
    """Soft-deleted records stay in by default; the filter is pushed to the scan when asked for."""
    return df if include_deleted else df.where(~F.col("deleted"))


def parsed_biblio(spark: SparkSession, data_dir: str, include_deleted: bool = True) -> DataFrame:
    return X.with_parsed(_live_only(T.read_table(spark, data_dir, T.BIBLIO), include_deleted))


def parsed_auth(spark: SparkSession, data_dir: str, include_deleted: bool = True) -> DataFrame:
    return X.with_parsed(_live_only(T.read_table(spark, data_dir, T.AUTH), include_deleted))


def marc_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (kind, record_id, field_pos, …, code, value) table of both catalogue tables."""
    recs = X.stored_records(T.read_table(spark, data_dir, T.BIBLIO), T.read_table(spark, data_dir, T.AUTH))
    return X.marc_shred(X.with_parsed(recs))


def record_quarantine(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Rejected payloads of both catalogue tables with their reason; written to ``rejects_path`` when given."""
    recs = X.stored_records(T.read_table(spark, data_dir, T.BIBLIO), T.read_table(spark, data_dir, T.AUTH))
    _, rejects = X.record_quarantine(recs)
    if rejects_path:
        T.write_table(rejects, rejects_path)
    return rejects


def biblio_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.biblio_project(parsed_biblio(spark, data_dir))


def auth_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.auth_project(parsed_auth(spark, data_dir))


def heading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.heading_audit(parsed_biblio(spark, data_dir))


def author_heading_report(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                          include_deleted: bool = True) -> DataFrame:
    """Heading report per bibliographic record; also written as CSV when ``csv_path`` is given."""
    report = C.heading_report(parsed_biblio(spark, data_dir, include_deleted))
    if csv_path:
        report_export(report, csv_path)
    return report


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lastupdated per (kind, server_id): the resume point of incremental harvesting."""
    recs = X.stored_records(T.read_table(spark, data_dir, T.BIBLIO), T.read_table(spark, data_dir, T.AUTH))
    return MT.high_water_marks(recs)


def catalog_server_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (kind, server): stored, live, deleted and unusable records, oldest and newest update."""
    recs = X.stored_records(T.read_table(spark, data_dir, T.BIBLIO), T.read_table(spark, data_dir, T.AUTH))
    parsed = X.parse_once(recs, M.parse_collection(F.col("xmlrecord")), "_p")
    tagged = parsed.withColumn("_reason", X.payload_state(F.col("xmlrecord"), F.col("_p")))
    summary = tagged.groupBy("kind", "server_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(~F.col("deleted"), 1).otherwise(0)).cast("long").alias("n_live"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("long").alias("n_deleted"),
        F.sum(F.when(F.col("_reason").isNotNull(), 1).otherwise(0)).cast("long").alias("n_unusable"),
        F.min("lastupdated").alias("first_update"), F.max("lastupdated").alias("last_update"))
    # library_servers is a fixed, small dimension table (one row per endpoint).
    servers = T.read_table(spark, data_dir, T.SERVERS).select("server_id", F.col("name").alias("server_name"))
    return summary.join(F.broadcast(servers), "server_id", "left").select(
        "kind", "server_id", "server_name", "n_records", "n_live", "n_deleted", "n_unusable",
        "first_update", "last_update")


def authority_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do authority numbers ($3, else $9) in 700-702/710 headings point to stored, live authorities?"""
    links = headings(parsed_biblio(spark, data_dir)).where(F.col("authno").isNotNull()).drop("field")
    # One row per source_authid: a pre-aggregated, key-unique right side.
    auth = T.read_table(spark, data_dir, T.AUTH).groupBy(F.col("source_authid").alias("authno")).agg(
        F.sum(F.when(~F.col("deleted"), 1).otherwise(0)).cast("long").alias("n_live"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("long").alias("n_deleted"))
    # A much-cited authority is a hot key on the links side: salted left join.
    out = salted_join(links, auth, "authno", F.col("bib_id"), how="left").fillna(0, ["n_live", "n_deleted"])
    return out.select(
        "bib_id", "server_id", "field_pos", "tag", "authno", "n_live", "n_deleted",
        F.when(F.col("n_live") > 0, F.lit("resolved")).when(F.col("n_deleted") > 0, F.lit("deleted_only"))
        .otherwise(F.lit("dangling")).alias("status"))


TABLE_COLUMNS = ("bib_id", "server_id", "source_bibid", "lastupdated", "xmlrecord")


def table_io(spark: SparkSession, data_dir: str, table_path: str | None = None, columns: tuple[str, ...] = TABLE_COLUMNS,
             where: str | Column = "NOT deleted", limit: int | None = None) -> DataFrame:
    """Scan a stored table by columns, condition and limit.

    Where ``table_path`` holds no stored table yet, catalog_biblio is stored there
    (by default, in a new folder of the checkpoint folder): its rows are appended
    in bulk, and then replaced by the same rows sorted by server, so that later
    scans for one server can skip most of the files.
    """
    table = StoredTable(spark, table_path or scratch_path(spark, f"biblio-{uuid.uuid4().hex}"))
    if not table.exists():
        table.append(T.read_table(spark, data_dir, T.BIBLIO))
        table.replace(table.read().repartitionByRange("server_id", "bib_id").sortWithinPartitions("server_id", "bib_id"))
    return table.scan(list(columns), where, limit)


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bib_id, server_id, deleted, rec) of the live bibliographic records, written once so that their XML is parsed once."""
    parsed = parsed_biblio(spark, data_dir, include_deleted=False)
    return written(parsed.where(F.col("rec").isNotNull()).select("bib_id", "server_id", "deleted", "rec"), "live-records")


def union_editions(spark: SparkSession, data_dir: str, members_path: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """One row per edition that live records of any library describe, with its holdings.

    The map from bib_id to edition_id is kept as a stored table in
    ``members_path``, or in a new folder of the checkpoint folder. ``parsed``
    takes the place of ``live_records``.
    """
    parsed = live_records(spark, data_dir) if parsed is None else parsed
    # All three are read several times.
    records = written(E.edition_records(parsed).select("bib_id", "server_id", "title", "author", "publisher", "date", "surname"), "editions")
    isbns = written(E.edition_isbns(parsed), "edition-isbns")
    members = StoredTable(spark, members_path or scratch_path(spark, f"edition-members-{uuid.uuid4().hex}"))
    members.replace(E.edition_members(records, written(E.shared_keys(records, isbns), "edition-keys")))
    return E.merged_editions(records, isbns, members.read())
