"""Duplicate-person detection jobs over catalog_auth (and library_servers).

The node table (linkage features with block keys and term frequencies) is
checkpointed once per job where it feeds several branches, so the XML is not
parsed again for each branch and a lost executor recomputes from the
checkpoint rather than from the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import authority_upkeep as U
from shelfmark.operators import linkage as L
from shelfmark.operators import pair_scan as P
from shelfmark.plans.authority_jobs import normalized_forms, open_table
from shelfmark.session import ensure_checkpoint_dir, written
from shelfmark.sources import marcxml as X
from shelfmark.sources import tables as T
from shelfmark.sources.export import worklist_export
from shelfmark.sources.stored import StoredTable

RECORD_COLUMNS = ("source_authid", "used_count")


def features(spark: SparkSession, data_dir: str, checkpoint: bool = False, auth: DataFrame | None = None) -> DataFrame:
    """Linkage features; source_authid and used_count ride along from each form's own record.

    ``auth`` takes the place of catalog_auth.

    With ``checkpoint`` the node table is written to the shared checkpoint
    folder, which cuts the long cleaning expressions out of later plans.
    """
    feats = L.linkage_features(normalized_forms(spark, data_dir, auth=auth, carry=RECORD_COLUMNS)).select(*L.FEATURE_COLUMNS)
    if checkpoint:
        ensure_checkpoint_dir(spark)
        feats = feats.checkpoint()
    return feats


def keyed_nodes(spark: SparkSession, data_dir: str, auth: DataFrame | None = None) -> DataFrame:
    """Checkpointed features with block keys and each form's own term frequencies."""
    feats = features(spark, data_dir, checkpoint=True, auth=auth)
    tf = L.term_frequencies(feats)
    return L.phonetic_blocks(L.with_term_frequencies(feats, tf)).checkpoint()


def linkage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def phonetic_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.phonetic_blocks(features(spark, data_dir)).select("id", "surname_key", "given_key")


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.block_size_profile(L.phonetic_blocks(features(spark, data_dir, checkpoint=True)))


def approx_heavy_blocks(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    return L.approx_heavy_blocks(L.phonetic_blocks(features(spark, data_dir, checkpoint=True)), phi)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.candidate_pairs(L.phonetic_blocks(features(spark, data_dir, checkpoint=True)).checkpoint())


def comparison_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = L.phonetic_blocks(features(spark, data_dir, checkpoint=True)).checkpoint()
    return L.comparison_vectors(P.compared_pairs(keyed))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.term_frequencies(features(spark, data_dir, checkpoint=True))


def estimate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.estimate_prior(features(spark, data_dir, checkpoint=True))


def estimate_u(spark: SparkSession, data_dir: str, max_pairs: int = L.MAX_U_PAIRS) -> DataFrame:
    return L.estimate_u(features(spark, data_dir, checkpoint=True), max_pairs)


class LinkageRun:
    """One training-and-scoring run over the checkpointed nodes.

    Pairs are compared once to count their patterns, from which the parameters
    are learned, and again where matches are asked for; they are never stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_u_pairs: int = L.MAX_U_PAIRS, auth: DataFrame | None = None):
        self.spark = spark
        self.nodes_ckpt = keyed_nodes(spark, data_dir, auth)
        self.forms = P.alike_forms(self.nodes_ckpt).checkpoint()
        self.patterns = P.pattern_groups(self.forms).checkpoint()
        self.prior = L.estimate_prior(self.nodes_ckpt).collect()[0]["prior"]
        self.u = L.estimate_u(self.nodes_ckpt, max_u_pairs)
        self.m_u = L.estimate_m(self.patterns, self.u, self.prior)

    def parameters(self) -> DataFrame:
        return L.parameter_table(self.prior, self.m_u)

    def scored(self, threshold: float = L.MATCH_THRESHOLD) -> DataFrame:
        likely = P.likely_pairs(self.forms, self.bar(threshold))
        return L.score_pairs(L.with_weights(likely, self.m_u, self.prior), threshold)

    def clusters(self, threshold: float = L.MATCH_THRESHOLD) -> DataFrame:
        return L.clusters_of(self.nodes_ckpt, P.match_links(self.forms, self.bar(threshold)))

    def bar(self, threshold: float) -> P.Bar:
        return P.Bar([r.asDict() for r in self.m_u.collect()], self.prior, threshold)


def estimate_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """(field, level, m, u) learned by EM over the candidate pairs."""
    return LinkageRun(spark, data_dir).m_u


def score_pairs(spark: SparkSession, data_dir: str, threshold: float = L.MATCH_THRESHOLD,
                params_path: str | None = None) -> DataFrame:
    """Scored pairs; with ``params_path`` the parameters used (prior, m and u) are written beside them."""
    run = LinkageRun(spark, data_dir)
    if params_path:
        T.write_table(run.parameters(), params_path)
    return run.scored(threshold)


def match_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LinkageRun(spark, data_dir)
    return L.match_pattern_profile(L.with_weights(run.patterns, run.m_u, run.prior))


def cluster_matches(spark: SparkSession, data_dir: str, threshold: float = L.MATCH_THRESHOLD,
                    output_path: str | None = None) -> DataFrame:
    """Cluster labels per form; with ``output_path`` the stored (auth_id, cluster_id) table there is replaced."""
    clusters = LinkageRun(spark, data_dir).clusters(threshold)
    if output_path:
        clusters = clusters.checkpoint()
        StoredTable(spark, output_path).replace(clusters.select("auth_id", "cluster_id").distinct())
    return clusters


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return L.cluster_profile(LinkageRun(spark, data_dir).clusters(), k)


def select_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    run = LinkageRun(spark, data_dir)
    return L.select_survivors(run.clusters(), run.nodes_ckpt)


def merge_worklist(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    run = LinkageRun(spark, data_dir)
    links = L.merge_worklist(L.select_survivors(run.clusters(), run.nodes_ckpt),
                             T.read_table(spark, data_dir, T.SERVERS))
    if output_path:
        worklist_export(links, output_path)
    return links


def deduplicate_authorities(spark: SparkSession, data_dir: str, clusters_path: str | None = None,
                            worklist_path: str | None = None, params_path: str | None = None) -> DataFrame:
    """Train, score, cluster, choose survivors and write per-server merge worklists.

    Returns the merge links; the (auth_id, cluster_id) table, the parameters
    and the worklist files are written when paths are given.
    """
    run = LinkageRun(spark, data_dir)
    clusters = run.clusters().checkpoint()
    if clusters_path:
        StoredTable(spark, clusters_path).replace(clusters.select("auth_id", "cluster_id").distinct())
    if params_path:
        T.write_table(run.parameters(), params_path)
    links = L.merge_worklist(L.select_survivors(clusters, run.nodes_ckpt), T.read_table(spark, data_dir, T.SERVERS))
    if worklist_path:
        worklist_export(links, worklist_path)
    return links


def carry_out_merges(survivors: DataFrame, biblio_table: StoredTable, biblio: DataFrame, auth_table: StoredTable, auth: DataFrame, servers: DataFrame) -> DataFrame:
    """Relink headings to the surviving authorities and soft-delete the merged ones in both stored tables; the relinked headings."""
    merged = written(U.followed_merges(survivors, auth), "merged")
    found = written(U.relinked_headings(X.with_parsed(biblio), merged, auth, servers), "relinked")
    # Headings first: a run that stops in between can be repeated, as merged authorities are still found then.
    biblio_table.replace(U.with_fields(biblio, found))
    auth_table.replace(U.without_merged(auth, merged))
    return found.drop("field")


def authority_merge(spark: SparkSession, data_dir: str, biblio_path: str | None = None, auth_path: str | None = None) -> DataFrame:
    """Merge duplicate authorities as following every merge link would; one row per relinked heading.

    Both paths name stored tables, which are made from catalog_biblio and
    catalog_auth where there are none.
    """
    biblio_table, biblio = open_table(spark, data_dir, T.BIBLIO, biblio_path)
    auth_table, auth = open_table(spark, data_dir, T.AUTH, auth_path)
    run = LinkageRun(spark, data_dir, auth=auth)
    survivors = written(L.select_survivors(run.clusters(), run.nodes_ckpt), "survivors")
    return carry_out_merges(survivors, biblio_table, biblio, auth_table, auth, T.read_table(spark, data_dir, T.SERVERS))
