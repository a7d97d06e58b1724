"""Linkage building blocks against brute force on small frames built here."""

from __future__ import annotations

import itertools
import random

from shelfmark.functions.ids import dense_index
from shelfmark.operators import linkage as L
from tests.conftest import null_first, rows_of


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "id long, surname_key string, given_key string")


def _brute_pairs(rows):
    out = {}
    for (i, sk_i, gk_i), (j, sk_j, gk_j) in itertools.product(rows, rows):
        if i >= j:
            continue
        if sk_i is not None and sk_i == sk_j:
            out[(i, j)] = 1
        elif sk_i is not None and sk_i == gk_j:
            out[(i, j)] = 2
    return sorted(((i, j, r) for (i, j), r in out.items()), key=null_first)


def _random_rows(seed, n=120):
    rng = random.Random(seed)
    keys = ["S530", "T100", "K520", "P620", None]
    weights = [40, 5, 5, 5, 3]  # one hot block holds a third of the forms
    return [(i, rng.choices(keys, weights)[0], rng.choices(keys, weights)[0]) for i in range(1, n + 1)]


def test_candidate_pairs_equal_brute_force(spark):
    rows = _random_rows(1)
    got = rows_of(L.candidate_pairs(_keyed(spark, rows)))
    assert got == _brute_pairs(rows)


def test_splitting_hot_keys_keeps_the_pair_set(spark):
    rows = _random_rows(2)
    keyed = _keyed(spark, rows)
    plain = rows_of(L.pair_rows(keyed, part_rows=10_000).select("id_l", "id_r", "rule"))
    split = rows_of(L.pair_rows(keyed, part_rows=3).select("id_l", "id_r", "rule"))
    assert plain == split == _brute_pairs(rows)


def test_hot_left_key_is_split(spark):
    left = spark.range(200).selectExpr("id as id_l", "'S530' as k_l")
    right = spark.range(3).selectExpr("id as id_r", "'S530' as k_r")
    joined = L.grid_join(left, right, "k_l", "k_r", part_rows=20)
    assert rows_of(joined.select("id_l", "id_r")) == sorted(itertools.product(range(200), range(3)))
    cells = L.grid_sides(left, right, "k_l", "k_r", 20)[0].groupBy("_i", "_j").count().collect()
    assert len(cells) == 10 and max(r["count"] for r in cells) < 40


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 200), rng.randint(1, 200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(300, 420)]  # a long chain
    edges += [(1000 - i, 999 - i) for i in range(60)]  # a chain numbered downwards
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.label for r in L.connected_components(df).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    want = _union_find(nodes, [e for e in edges if e[0] != e[1]])
    assert got == want


def test_cluster_threshold_example(spark):
    feats = spark.createDataFrame([(i, 100 + i) for i in range(1, 6)], "id long, auth_id long")
    scored = spark.createDataFrame([(1, 2, 0.95), (2, 3, 0.91), (3, 4, 0.89)], "id_l long, id_r long, probability double")
    got = {r.id: r.cluster_id for r in L.cluster_matches(feats, scored).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_survivor_prefers_usage_then_lowest_id(spark):
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id long, cluster_id long")
    feats = spark.createDataFrame([
        (1, 11, 2, "0001", 200, "ukr", "A", 3),
        (2, 12, 2, "0002", 200, "ukr", "B", 9),
        (3, 13, 2, "0003", 200, "ukr", "C", 9),
    ], "id long, auth_id long, server_id int, source_authid string, field int, lang string, full_name string, "
       "used_count int")
    out = {r.id: (r.role, r.kept_authid) for r in L.select_survivors(clusters, feats).collect()}
    assert out == {1: ("merge", "0002"), 2: ("keep", "0002"), 3: ("merge", "0002")}


def test_sample_pairs_enumerates_small_populations(spark):
    feats = spark.createDataFrame([(i * 7, f"n{i}") for i in range(23)], "id long, full_name string")
    pairs = L.sample_pairs(feats, max_pairs=10_000).select("id_l", "id_r").collect()
    got = sorted(tuple(sorted((r.id_l, r.id_r))) for r in pairs)
    assert got == sorted(itertools.combinations([i * 7 for i in range(23)], 2))


def test_dense_index_is_consecutive(spark):
    df = spark.range(0, 1000, 3).repartition(5).withColumnRenamed("id", "k")
    idx = [r._idx for r in dense_index(df, ["k"]).orderBy("k").collect()]
    assert idx == list(range(len(idx)))


def test_prior_counts_rule_pairs_once(spark):
    rows = [(i, f"name{i}", "ukr", None) for i in range(100)]
    rows[0] = (0, "A", "ukr", "Y")
    rows[1] = (1, "A", "ukr", "Y")          # same name and same ISNI: one pair, not two
    for i in (2, 3, 4):
        rows[i] = (i, "B", "ukr", None)     # three pairs
    for i in (5, 6, 7, 8):
        rows[i] = (i, f"n{i}", "rus", "X")  # six pairs through the ISNI
    rows[9] = (9, "C", None, None)
    rows[10] = (10, "C", None, None)        # no language: no pair
    feats = spark.createDataFrame(rows, "id long, entryname string, lang string, isni string")
    r = L.estimate_prior(feats).collect()[0]
    assert (r.n_forms, r.n_rule_pairs) == (100, 10)
    assert abs(r.prior - 20 / 4950) < 1e-15
