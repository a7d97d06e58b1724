"""Review profiles against direct counts over small frames built here."""

from __future__ import annotations

import random
from collections import Counter

from shelfmark.operators import linkage as L


def _keyed(spark, seed=4, n=300):
    rng = random.Random(seed)
    keys = ["S530"] * 12 + ["T100", "K520", "P620", "F652", None]
    rows = [(i, rng.choice(keys), rng.randint(1, 4)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, surname_key string, server_id int")


def test_block_size_profile(spark):
    rows, keyed = _keyed(spark)
    sizes = Counter(k for _, k, _ in rows if k is not None)
    servers = {k: len({s for _, kk, s in rows if kk == k}) for k in sizes}
    ranked = sorted(sizes, key=lambda k: (-(sizes[k] * (sizes[k] - 1) // 2), k))
    got = {r.surname_key: r for r in L.block_size_profile(keyed).collect()}
    assert set(got) == set(sizes)
    for rank, k in enumerate(ranked, start=1):
        r = got[k]
        assert (r.n_forms, r.n_pairs, r.n_servers, r.rank) == (sizes[k], sizes[k] * (sizes[k] - 1) // 2, servers[k], rank)


def test_heavy_blocks_bounds(spark):
    rows, keyed = _keyed(spark)
    sizes = Counter(k for _, k, _ in rows if k is not None)
    total = sum(sizes.values())
    for phi in (0.01, 0.1, 0.5):
        got = {r.surname_key: r for r in L.approx_heavy_blocks(keyed, phi).collect()}
        for k, n in sizes.items():
            if n >= phi * total:
                assert k in got and abs(got[k].est_forms - n) <= 0.001 * total
            if n < phi * total / 2:
                assert k not in got
        for r in got.values():
            assert abs(r.share - r.est_forms / total) < 1e-12


def test_cluster_profile(spark):
    members = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10)]
    clusters = spark.createDataFrame([(i, 100 + i, c) for i, c in members], "id long, auth_id long, cluster_id long")
    got = {r.size: (r.n_clusters, r.n_forms, list(r.samples)) for r in L.cluster_profile(clusters, 3).collect()}
    assert got == {3: (1, 3, [1]), 2: (1, 2, [4]), 1: (5, 5, [6, 7, 8])}


def test_match_pattern_profile(spark):
    weighted = spark.createDataFrame([
        (5, 9, 1, 4, -1, 2, 2, 12.0), (3, 4, 1, 4, -1, 2, 2, 10.5), (3, 2, 1, 4, -1, 2, 2, 11.0),
        (1, 2, 0, 0, -1, -1, 0, -8.0),
    ], "id_l long, id_r long, lv_isni int, lv_name int, lv_roman int, lv_birth int, lv_death int, weight double")
    got = {(r.lv_isni, r.lv_name): r for r in L.match_pattern_profile(weighted).collect()}
    top = got[(1, 4)]
    assert (top.n_pairs, top.min_weight, top.max_weight, top.example_l, top.example_r) == (3, 10.5, 12.0, 3, 2)
    assert got[(0, 0)].n_pairs == 1


def test_distinct_name_estimate_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    from shelfmark.plans import authority_jobs
    path = f"{data_root}/sf0.01"
    exact = {r.server_id: (r.d, r.n) for r in authority_jobs.normalized_forms(spark, path).groupBy("server_id").agg(
        F.countDistinct("full_name").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.server_id: (r.est_distinct, r.n_forms) for r in authority_jobs.approx_distinct_names(spark, path).collect()}
    assert set(got) == set(exact)
    for server, (d, n) in exact.items():
        est, n_forms = got[server]
        assert n_forms == n
        assert abs(est - d) <= 0.05 * d


def test_u_sample_within_tolerance_of_all_pairs(spark, data_root):
    from shelfmark.plans import linkage_jobs
    feats = linkage_jobs.features(spark, f"{data_root}/sf0.01", checkpoint=True)
    n = feats.count()
    everything = n * (n - 1) // 2
    assert everything > L.MAX_U_PAIRS  # the default really samples
    exact = {(r.field, r.level): r.u for r in L.estimate_u(feats, max_pairs=everything).collect()}
    sampled = {(r.field, r.level): r.u for r in L.estimate_u(feats).collect()}
    assert set(exact) == set(sampled)
    for key, u in exact.items():
        tolerance = 0.002 if u < 0.02 else 0.1 * u
        assert abs(sampled[key] - u) <= tolerance, key
    for field in L.LEVELS:
        assert abs(sum(v for (f, _), v in sampled.items() if f == field) - 1) <= 0.001
