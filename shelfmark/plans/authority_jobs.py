"""Authority normalisation jobs over catalog_auth.

The chain is narrow: a record's name forms depend only on that record, so
each job is a single scan-and-project stage until an aggregate is asked for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import authority_links as A
from shelfmark.operators import authority_upkeep as U
from shelfmark.operators import names as N
from shelfmark.session import scratch_path, written
from shelfmark.sources import marcxml as X
from shelfmark.sources import tables as T
from shelfmark.sources.stored import StoredTable

REPROCESS_SERVER = 7


def name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.name_forms(X.with_parsed(T.read_table(spark, data_dir, T.AUTH)))


def clean_names(spark: SparkSession, data_dir: str, fold: bool = False) -> DataFrame:
    return N.clean_names(name_forms(spark, data_dir), fold=fold).select(*N.FORM_COLUMNS)


def complete_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.complete_names(N.clean_names(name_forms(spark, data_dir))).select(
        "auth_id", "server_id", "field_pos", "field", "entryname", "given_name", "initials", "full_name")


def clean_dates_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.clean_dates_ids(name_forms(spark, data_dir))


def assign_language(spark: SparkSession, data_dir: str) -> DataFrame:
    completed = N.complete_names(N.clean_names(name_forms(spark, data_dir)))
    return N.assign_language(completed).select(
        "auth_id", "field_pos", "lang", "entryname", "initials", "given_name", "full_name")


def normalized_forms(spark: SparkSession, data_dir: str, fold: bool = False,
                     auth: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The normalised name-form table; ``carry`` adds record columns such as source_authid."""
    auth = T.read_table(spark, data_dir, T.AUTH) if auth is None else auth
    return N.normalize_forms(N.name_forms(X.with_parsed(auth), carry=carry), fold=fold, carry=carry)


def normalize_authorities(spark: SparkSession, data_dir: str, stored_path: str | None = None, include_deleted: bool = True) -> DataFrame:
    """Normalise every personal authority and replace the stored forms of each processed authority.

    ``stored_path`` names the stored name-form table. The forms of every
    processed authority are replaced there, even by none; forms of others stay.
    """
    auth = T.read_table(spark, data_dir, T.AUTH)
    if not include_deleted:
        auth = auth.where(~F.col("deleted"))
    fresh = normalized_forms(spark, data_dir, auth=auth)
    if not stored_path:
        return fresh
    table = StoredTable(spark, stored_path)
    table.replace(N.replace_name_forms(table.read(), fresh, auth.select("auth_id")) if table.exists() else fresh)
    return table.read()


def replace_name_forms(spark: SparkSession, data_dir: str, server_id: int = REPROCESS_SERVER) -> DataFrame:
    """Stored forms (all authorities) with the forms of one server's authorities re-made with folding on."""
    auth = T.read_table(spark, data_dir, T.AUTH)
    stored = normalized_forms(spark, data_dir, auth=auth)
    reprocessed = auth.where(F.col("server_id") == server_id)
    fresh = N.normalize_forms(N.name_forms(X.with_parsed(reprocessed)), fold=True)
    return N.replace_name_forms(stored, fresh, reprocessed.select("auth_id"))


def mixed_script_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    completed = N.complete_names(N.clean_names(name_forms(spark, data_dir)))
    return N.mixed_script_audit(completed)


def homoglyph_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    completed = N.complete_names(N.clean_names(name_forms(spark, data_dir)))
    return N.homoglyph_repair(completed)


def approx_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per server, HyperLogLog++ estimate of distinct full names (bounded memory, one pass)."""
    forms = normalized_forms(spark, data_dir)
    return forms.groupBy("server_id").agg(
        F.approx_count_distinct("full_name", rsd).alias("est_distinct"), F.count(F.lit(1)).alias("n_forms"))


def heading_link_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """An authority record for each personal heading of a live record that cites none that works."""
    auth = T.read_table(spark, data_dir, T.AUTH)
    forms = normalized_forms(spark, data_dir, auth=auth.where(~F.col("deleted")), carry=("source_authid",))
    return A.heading_link_proposals(X.with_parsed(T.read_table(spark, data_dir, T.BIBLIO)), auth, forms, T.read_table(spark, data_dir, T.SERVERS))


def open_table(spark: SparkSession, data_dir: str, name: str, path: str | None) -> tuple[StoredTable, DataFrame]:
    """A stored table and its rows; while it holds none, those of the catalogue table ``name``.

    Without ``path`` the table is a new folder of the checkpoint folder.
    """
    table = StoredTable(spark, path or scratch_path(spark, f"{name}-{uuid.uuid4().hex}"))
    return table, table.read() if table.exists() else T.read_table(spark, data_dir, name)


def authority_usage_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Recount how many live records of its library cite each authority, and store the counts.

    ``table_path`` names the stored authority table whose ``used_count`` is
    replaced in place; it is made from catalog_auth where there is none.
    """
    table, auth = open_table(spark, data_dir, T.AUTH, table_path)
    counts = written(A.usage_counts(X.with_parsed(T.read_table(spark, data_dir, T.BIBLIO)), auth, T.read_table(spark, data_dir, T.SERVERS)), "usage")
    table.replace(A.with_usage(auth, counts))
    return counts


def heading_refresh(spark: SparkSession, data_dir: str, biblio_path: str | None = None) -> DataFrame:
    """Personal headings that differ from the accepted name of the authority they cite.

    Those with status 'refresh' are corrected in the stored bibliographic table in
    ``biblio_path``, which is made from catalog_biblio where there is none.
    """
    table, biblio = open_table(spark, data_dir, T.BIBLIO, biblio_path)
    found = written(U.outdated_headings(
        X.with_parsed(biblio), X.with_parsed(T.read_table(spark, data_dir, T.AUTH)), T.read_table(spark, data_dir, T.SERVERS)), "headings")
    table.replace(U.with_fields(biblio, found.where(F.col("status") == "refresh")))
    return found.drop("field")
