"""Identifier enrichment jobs: ISNI registry responses and the Wikidata graph."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import marc as M
from shelfmark.operators import authority_links as A
from shelfmark.operators import enrich as E
from shelfmark.operators import names as N
from shelfmark.operators.joins import salted_join
from shelfmark.plans.authority_jobs import normalized_forms
from shelfmark.plans.catalog_jobs import live_records, union_editions
from shelfmark.session import scratch_path, written
from shelfmark.sources import marcxml as X
from shelfmark.sources import tables as T
from shelfmark.sources.stored import StoredTable

# The same result stated in plain SQL over the same tables; the tests run it with DuckDB.
WIKIDATA_ISNI_LINKING_SQL = """
WITH p213 AS (
  SELECT DISTINCT upper(regexp_replace(o, '\\s', '', 'g')) AS key, s AS item,
         CAST(regexp_extract(s, 'Q([0-9]+)', 1) AS BIGINT) AS qn
  FROM wikidata_triples WHERE p = 'wdt:P213'),
best AS (SELECT key, arg_min(item, qn) AS item, min(qn) AS qn FROM p213 GROUP BY key),
need AS (SELECT * FROM isni_records WHERE wikidata IS NULL OR wikidata = ''),
direct AS (SELECT n.isni, b.item FROM need n JOIN best b ON b.key = n.isni),
merged AS (
  SELECT n.isni, arg_min(b.item, b.qn) AS item
  FROM need n, unnest(n.merged_isni) AS m(key) JOIN best b ON b.key = m.key GROUP BY n.isni)
SELECT r.isni,
  CASE WHEN r.wikidata IS NOT NULL AND r.wikidata <> '' THEN r.wikidata
       WHEN d.item IS NOT NULL THEN d.item WHEN m.item IS NOT NULL THEN m.item ELSE r.wikidata END AS wikidata,
  CASE WHEN r.wikidata IS NOT NULL AND r.wikidata <> '' THEN 'kept'
       WHEN d.item IS NOT NULL THEN 'direct' WHEN m.item IS NOT NULL THEN 'merged' ELSE 'missing' END AS status
FROM isni_records r LEFT JOIN direct d ON d.isni = r.isni LEFT JOIN merged m ON m.isni = r.isni
"""

WIKIDATA_PENDING_SQL = """
WITH linked AS (""" + WIKIDATA_ISNI_LINKING_SQL + """)
SELECT wikidata AS wikidata_id, count(*) AS n_isni FROM linked
WHERE wikidata IS NOT NULL AND wikidata <> '' GROUP BY wikidata
"""


def isni_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.isni_pending(normalized_forms(spark, data_dir), T.read_table(spark, data_dir, T.ISNI))


def lookup_batches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    return E.lookup_batches(isni_pending(spark, data_dir), size)


def isni_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.isni_extract(T.read_table(spark, data_dir, T.ISNI_RESPONSES))


def isni_to_marc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.isni_to_marc(isni_extract(spark, data_dir))


def isni_enrichment(spark: SparkSession, data_dir: str, manifest_path: str | None = None,
                    output_path: str | None = None) -> DataFrame:
    """Pending ISNIs → their landed responses → records, upserted into the stored ISNI table."""
    pending = isni_pending(spark, data_dir)
    if manifest_path:
        T.write_table(E.lookup_batches(pending), manifest_path)
    responses = T.read_table(spark, data_dir, T.ISNI_RESPONSES)
    extracted = E.isni_extract(responses, carry=("fetched_at",)).join(pending.select("isni"), "isni", "left_semi")
    result = E.isni_upsert(T.read_table(spark, data_dir, T.ISNI), extracted)
    if output_path:
        T.write_table(result, output_path)
    return result


def wikidata_isni_linking(spark: SparkSession, data_dir: str, output_path: str | None = None,
                          missing_path: str | None = None) -> DataFrame:
    """Wikidata ids for stored ISNIs; optionally writes the updated ISNI table and the misses."""
    isni = T.read_table(spark, data_dir, T.ISNI)
    linked = E.wikidata_isni_linking(isni, T.read_table(spark, data_dir, T.TRIPLES))
    if output_path:
        updated = isni.drop("wikidata").join(linked.select("isni", "wikidata"), "isni")
        T.write_table(updated, output_path)
    if missing_path:
        T.write_table(linked.where(F.col("status") == "missing").select("isni"), missing_path)
    return linked


def wikidata_lookup_batches(spark: SparkSession, data_dir: str, size: int = 10, merged_size: int = 20) -> DataFrame:
    """Manifest for the Wikidata service: ISNIs the triple dump could not link, in SPARQL batches.

    kind 'isni' batches (of ``size``) ask for the unlinked ISNIs themselves;
    kind 'merged' batches (of ``merged_size``) ask for their superseded ISNIs,
    whose hits are written back to the row that lists them.
    """
    linked = wikidata_isni_linking(spark, data_dir)
    missing = linked.where(F.col("status") == "missing").select("isni")
    superseded = (T.read_table(spark, data_dir, T.ISNI).join(missing, "isni", "left_semi")
                  .select(F.explode("merged_isni").alias("m")).select(F.trim("m").alias("isni"))
                  .where(F.col("isni") != "").distinct())
    direct = E.lookup_batches(missing, size, "sparql").withColumn("kind", F.lit("isni"))
    merged = E.lookup_batches(superseded, merged_size, "sparql").withColumn("kind", F.lit("merged"))
    return direct.unionByName(merged).select("kind", "batch_id", "ids", "n", "clause")


def wikidata_pending(spark: SparkSession, data_dir: str, profiles_path: str | None = None) -> DataFrame:
    stored = spark.read.parquet(profiles_path) if profiles_path else None
    return E.wikidata_pending(wikidata_isni_linking(spark, data_dir), stored)


def wikidata_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.wikidata_profiles(wikidata_pending(spark, data_dir), T.read_table(spark, data_dir, T.TRIPLES))


def wikidata_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.wikidata_bindings(T.read_table(spark, data_dir, T.SPARQL_RESPONSES))


def wikidata_to_marc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.wikidata_to_marc(wikidata_profiles(spark, data_dir))


def wikidata_profile_enrichment(spark: SparkSession, data_dir: str, profiles_path: str | None = None,
                                output_path: str | None = None) -> DataFrame:
    """Profiles and authority records for linked ids not yet stored; upserted when paths are given."""
    stored = spark.read.parquet(profiles_path) if profiles_path else None
    pending = E.wikidata_pending(wikidata_isni_linking(spark, data_dir), stored)
    fresh = E.profile_records(E.wikidata_profiles(pending, T.read_table(spark, data_dir, T.TRIPLES)))
    if output_path:
        result = fresh if stored is None else stored.join(fresh.select("wikidata_id"), "wikidata_id",
                                                          "left_anti").unionByName(fresh)
        T.write_table(result, output_path)
    return fresh


def authority_enrichment_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cataloguers can add to live authorities, or must check, by the profile that the ISNI leads to."""
    live = X.with_parsed(T.read_table(spark, data_dir, T.AUTH).where(~F.col("deleted")))
    ids = F.flatten(F.transform(M.fields_with_tag(F.col("rec"), "035"), lambda f: M.values_of_code(f, "a")))
    forms = N.normalize_forms(N.name_forms(live.withColumn("known_ids", ids), carry=("known_ids",)), carry=("known_ids",))
    linked = wikidata_isni_linking(spark, data_dir).where(F.col("wikidata") != "").select("isni", F.col("wikidata").alias("wikidata_id"))
    facts = written(E.authority_facts(forms).join(linked, "isni"), "authority-facts")
    return E.enrichment_proposals(facts, E.wikidata_profiles(facts, T.read_table(spark, data_dir, T.TRIPLES)))


def person_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editions that all libraries hold of each person with an ISNI, with the person's roles."""
    servers, isni = T.read_table(spark, data_dir, T.SERVERS), T.read_table(spark, data_dir, T.ISNI)
    auth = T.read_table(spark, data_dir, T.AUTH).where(~F.col("deleted"))
    people = A.identified_people(normalized_forms(spark, data_dir, auth=auth, carry=("source_authid",)), isni, servers)
    biblio = live_records(spark, data_dir)
    members = scratch_path(spark, f"edition-members-{uuid.uuid4().hex}")
    editions = union_editions(spark, data_dir, members, biblio)
    return A.person_bibliography(biblio, people, StoredTable(spark, members).read(), editions, servers)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: personal authorities, those with a valid ISNI, stored, and linked to Wikidata."""
    names = normalized_forms(spark, data_dir)
    isni = T.read_table(spark, data_dir, T.ISNI)
    known = isni.select("isni").unionByName(isni.select(F.explode("merged_isni").alias("isni"))).distinct() \
        .withColumn("_stored", F.lit(True))
    linked = E.wikidata_isni_linking(isni, T.read_table(spark, data_dir, T.TRIPLES)).where(
        F.col("wikidata").isNotNull() & (F.col("wikidata") != "")).select("isni").distinct() \
        .withColumn("_wd", F.lit(True))
    # An authority's forms share the record's ISNI, so one row per authority carries it.
    per_auth = names.groupBy("server_id", "auth_id").agg(F.max(F.when(F.col("isni") != "", F.col("isni"))).alias("isni"))
    # Most authorities have no ISNI (a NULL key) and one ISNI may be shared widely: salted left joins.
    flags = salted_join(salted_join(per_auth, known, "isni", F.col("auth_id"), how="left"),
                        linked, "isni", F.col("auth_id"), how="left")
    # Rows are distinct authorities here, so plain counts replace distinct counts (no row expansion).
    return flags.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("n_auth"),
        F.count(F.col("isni")).alias("n_isni"),
        F.count(F.col("_stored")).alias("n_stored"),
        F.count(F.col("_wd")).alias("n_wikidata"))
