"""Probabilistic record linkage of personal name forms (Fellegi-Sunter).

The flow is features → phonetic blocks → candidate pairs → comparison
levels → parameters (prior, u, m) → scores → connected components →
survivors → merge worklist.

Scale notes:

* Pairs are built by equi-joins on block keys, never by an OR condition
  (which plans as a nested loop). Heavy blocks are cut on both sides and
  their parts meet pair by pair, so one hot key is spread over many tasks
  while the pair set stays exact.
* Everything a pair needs (both sides' features and term frequencies) is
  carried through the blocking join, so there is no second join of pairs
  back to nodes.
* Training and clustering need no row for each pair: ``pair_scan`` compares whole
  blocks and keeps only pattern counts and links.
* Counts that only need group sizes (prior, block profile) are computed from
  ``n(n-1)/2`` per group, without building pairs.
* Only pattern counts (at most 3·6·3·4·4 rows) and convergence flags reach the
  driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfmark.functions.ids import dense_index
from shelfmark.functions.phonetic import block_key
from shelfmark.functions.similarity import name_similarity
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import salted_join

FEATURE_COLUMNS = ["id", "auth_id", "server_id", "source_authid", "field", "lang", "entryname", "given",
                   "full_name", "isni", "roman", "birth_year", "death_year", "used_count"]

# Comparison fields and their non-null levels, best first.
LEVELS = {
    "isni": [1, 0],
    "name": [4, 3, 2, 1, 0],
    "roman": [1, 0],
    "birth": [2, 1, 0],
    "death": [2, 1, 0],
}
LEVEL_COLUMNS = {f: f"lv_{f}" for f in LEVELS}
NAME_JW_HIGH = 0.92
NAME_JW_LOW = 0.88
MATCH_THRESHOLD = 0.9
DEFAULT_RECALL = 0.5
MAX_U_PAIRS = 1_000_000
# A level never seen among sampled pairs gets this u, so no log-ratio is infinite.
U_FLOOR = 1e-6
M_FLOOR = 1e-6
EM_TOLERANCE = 1e-9  # relative gain in log-likelihood below which EM has settled
PRIOR_FLOOR = 1e-9  # for data without any pair that agrees on a rule


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def linkage_features(names: DataFrame, auth: DataFrame | None = None) -> DataFrame:
    """Usage count, birth and death year, given name or initials, blank ids as NULL.

    ``names`` is the normalised name-form table. When it already carries
    ``source_authid`` and ``used_count`` (forms derived in the same job from
    catalog_auth), no join is needed; otherwise they are joined from ``auth``
    by ``auth_id``.
    """
    if not {"source_authid", "used_count"} <= set(names.columns):
        names = names.join(auth.select("auth_id", "source_authid", "used_count"), "auth_id", "left")
    return names.select(
        "id", "auth_id", "server_id", "source_authid", "field", "lang",
        _blank_to_null(F.col("entryname")).alias("entryname"),
        F.when(F.col("given_name") != "", F.col("given_name"))
        .when(F.col("initials") != "", F.col("initials")).alias("given"),
        "full_name",
        _blank_to_null(F.col("isni")).alias("isni"),
        _blank_to_null(F.col("roman")).alias("roman"),
        F.nullif(F.regexp_extract("dates", r"([0-9]{4})", 1), F.lit("")).alias("birth_year"),
        F.nullif(F.regexp_extract("dates", r"-([0-9]{4})", 1), F.lit("")).alias("death_year"),
        "used_count",
    )


def phonetic_blocks(features: DataFrame) -> DataFrame:
    """Adds surname_key and given_key (Soundex; Cyrillic transliterated by lang first)."""
    return features.withColumns({
        "surname_key": block_key(F.col("entryname"), F.col("lang")),
        "given_key": block_key(F.col("given"), F.col("lang")),
    })


def block_size_profile(keyed: DataFrame) -> DataFrame:
    """Per surname key: forms, implied pairs, servers and rank by pairs."""
    sizes = keyed.where(F.col("surname_key").isNotNull()).groupBy("surname_key").agg(
        F.count(F.lit(1)).alias("n_forms"), F.countDistinct("server_id").alias("n_servers"))
    sizes = sizes.withColumn("n_pairs", (F.col("n_forms") * (F.col("n_forms") - 1) / 2).cast("long"))
    # One row per key, and keys are an initial letter plus three Soundex digits, so the key
    # table is bounded (letters x 1000) whatever the data size: a global rank over it is safe.
    w = Window.orderBy(F.col("n_pairs").desc(), F.col("surname_key"))
    return sizes.select("surname_key", "n_forms", "n_pairs", "n_servers",
                        F.row_number().over(w).cast("int").alias("rank"))


def approx_heavy_blocks(keyed: DataFrame, phi: float = 0.01) -> DataFrame:
    """Keys holding at least ``phi`` of all keyed forms, from one aggregation pass.

    Partial (map-side) aggregation makes the key counts a single bounded pass;
    counts are exact, which satisfies the one-sided error bound.
    """
    keyed = keyed.where(F.col("surname_key").isNotNull())
    counts = keyed.groupBy("surname_key").agg(F.count(F.lit(1)).alias("est_forms"))
    n_total = keyed.count()  # one number reaches the driver
    return (counts.where(F.col("est_forms") >= F.lit(phi * n_total))
            .select("surname_key", "est_forms", (F.col("est_forms") / F.lit(max(n_total, 1))).alias("share")))


# ---------------------------------------------------------------- pairs

PAIR_SIDE_COLUMNS = ["id", "entryname", "given", "full_name", "isni", "roman", "birth_year", "death_year",
                     "surname_key", "given_key", "tf_full_name", "tf_roman"]


def _side(df: DataFrame, suffix: str, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in cols])


def grid_sides(left: DataFrame, right: DataFrame, lkey: str, rkey: str, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of ``grid_join`` with the row and column (_i, _j; _ir, _jr) of their cells.

    A key with more than ``part_rows`` rows on either side has its left rows
    cut into ``ceil(n_left / part_rows)`` parts and its right rows likewise.
    Each row belongs to one part of its own side and is copied to every part
    of the other, so two rows meet exactly once and no cell has much over
    ``part_rows`` rows a side. At most ``2 * rows / part_rows`` keys are hot,
    which bounds the broadcast.
    """
    def counts(df: DataFrame, key: str, n: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias(n))

    def parts(n: str) -> Column:
        return F.ceil(F.col(n) / part_rows).cast("int")

    hot = F.broadcast(counts(left, lkey, "_nl").join(counts(right, rkey, "_nr"), "_k").where(
        F.greatest("_nl", "_nr") > part_rows).select("_k", parts("_nl").alias("_pl"), parts("_nr").alias("_pr")))

    def dealt(df: DataFrame, key: str, row: str, own: str, other: str, cell: tuple[str, str]) -> DataFrame:
        part = F.pmod(F.xxhash64(row), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        return df.join(hot, F.col(key) == F.col("_k"), "left").select(
            *df.columns, part.alias(cell[0]), F.explode(copies).alias(cell[1]))

    a = dealt(left, lkey, "id_l", "_pl", "_pr", ("_i", "_j"))
    b = dealt(right, rkey, "id_r", "_pr", "_pl", ("_jr", "_ir"))
    return a, b


def grid_join(left: DataFrame, right: DataFrame, lkey: str, rkey: str, part_rows: int = 5000) -> DataFrame:
    """Equi-join ``left.lkey = right.rkey`` with the pairs of a hot key dealt out over a grid of tasks."""
    a, b = grid_sides(left, right, lkey, rkey, part_rows)
    return a.join(b, (F.col(lkey) == F.col(rkey)) & (F.col("_i") == F.col("_ir")) & (F.col("_j") == F.col("_jr"))).drop(
        "_i", "_j", "_ir", "_jr")


def pair_rows(keyed: DataFrame, part_rows: int = 5000) -> DataFrame:
    """Candidate pairs with both sides' features, one row per pair with id_l < id_r.

    Rule 1: equal surname keys. Rule 2: left surname key equals right given
    key and rule 1 does not hold. Each rule is its own equi-join.
    """
    cols = [c for c in PAIR_SIDE_COLUMNS if c in keyed.columns]
    base = keyed.where(F.col("surname_key").isNotNull() | F.col("given_key").isNotNull())
    left = _side(base.where(F.col("surname_key").isNotNull()), "_l", cols)
    right1 = _side(base.where(F.col("surname_key").isNotNull()), "_r", cols)
    rule1 = (grid_join(left, right1, "surname_key_l", "surname_key_r", part_rows)
             .where(F.col("id_l") < F.col("id_r")).withColumn("rule", F.lit(1)))
    right2 = _side(base.where(F.col("given_key").isNotNull()), "_r", cols)
    rule2 = (grid_join(left, right2, "surname_key_l", "given_key_r", part_rows)
             .where((F.col("id_l") < F.col("id_r"))
                    & (F.col("surname_key_r").isNull() | (F.col("surname_key_r") != F.col("surname_key_l"))))
             .withColumn("rule", F.lit(2)))
    return rule1.unionByName(rule2)


def candidate_pairs(keyed: DataFrame) -> DataFrame:
    return pair_rows(keyed).select("id_l", "id_r", F.col("rule").cast("int"))


def _year_level(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() | b.isNull(), F.lit(-1))
            .when(a == b, F.lit(2))
            .when(F.levenshtein(a, b) <= 1, F.lit(1))
            .otherwise(F.lit(0)))


def _exact_level(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), F.lit(-1)).when(a == b, F.lit(1)).otherwise(F.lit(0))


def with_levels(pairs: DataFrame, unit: str = "bytes") -> DataFrame:
    """Adds lv_isni, lv_name, lv_roman, lv_birth, lv_death to pair rows.

    Jaro-Winkler is only evaluated for pairs that reach the similarity levels:
    Spark runs a Python UDF on every row even under ``when``, so the inputs of
    pairs that do not need a score are masked to NULL, which the UDF passes
    straight through. One UDF scores both names; the given names only where
    the surnames reach the lower threshold, since both must.
    """
    e_l, e_r, g_l, g_r = (F.col(c) for c in ("entryname_l", "entryname_r", "given_l", "given_r"))
    needs_jw = (F.col("full_name_l").isNotNull() & F.col("full_name_r").isNotNull()
                & (F.col("full_name_l") != F.col("full_name_r"))
                & ~((e_l == g_r) & (g_l == e_r)).eqNullSafe(True)
                & e_l.isNotNull() & e_r.isNotNull() & g_l.isNotNull() & g_r.isNotNull())
    sim = name_similarity(F.when(needs_jw, e_l), F.when(needs_jw, e_r), g_l, g_r, NAME_JW_LOW, unit)
    jw = pairs.withColumn("_jw", sim).withColumn("_jw_e", F.col("_jw.surname")) \
        .withColumn("_jw_g", F.col("_jw.given")).drop("_jw")
    name = (F.when(F.col("full_name_l").isNull() | F.col("full_name_r").isNull(), F.lit(-1))
            .when(F.col("full_name_l") == F.col("full_name_r"), F.lit(4))
            .when(((e_l == g_r) & (g_l == e_r)).eqNullSafe(True), F.lit(3))
            .when((F.col("_jw_e") >= NAME_JW_HIGH) & (F.col("_jw_g") >= NAME_JW_HIGH), F.lit(2))
            .when((F.col("_jw_e") >= NAME_JW_LOW) & (F.col("_jw_g") >= NAME_JW_LOW), F.lit(1))
            .otherwise(F.lit(0)))
    return jw.withColumns({
        "lv_isni": _exact_level(F.col("isni_l"), F.col("isni_r")),
        "lv_name": name,
        "lv_roman": _exact_level(F.col("roman_l"), F.col("roman_r")),
        "lv_birth": _year_level(F.col("birth_year_l"), F.col("birth_year_r")),
        "lv_death": _year_level(F.col("death_year_l"), F.col("death_year_r")),
    }).drop("_jw_e", "_jw_g")


def narrow(pairs_with_levels: DataFrame) -> DataFrame:
    """What scoring needs of a pair: ids, levels and the left form's term frequencies."""
    return pairs_with_levels.select("id_l", "id_r", *LEVEL_COLUMNS.values(), "tf_full_name_l", "tf_roman_l")


def comparison_vectors(pairs_with_levels: DataFrame) -> DataFrame:
    return pairs_with_levels.select("id_l", "id_r", *[F.col(c).cast("int") for c in LEVEL_COLUMNS.values()])


# ---------------------------------------------------------------- parameters

def term_frequencies(features: DataFrame, cols: Sequence[str] = ("full_name", "roman")) -> DataFrame:
    """(col, value, n, freq) for each non-NULL value of the given columns."""
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).alias("value")) for c in cols])).alias("s")).select("s.*")
    stacked = stacked.where(F.col("value").isNotNull())
    counts = stacked.groupBy("col", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = stacked.groupBy("col").agg(F.count(F.lit(1)).alias("_total"))  # one row per column name
    return counts.join(F.broadcast(totals), "col").select(
        "col", "value", "n", (F.col("n") / F.col("_total")).alias("freq"))


def with_term_frequencies(features: DataFrame, tf: DataFrame) -> DataFrame:
    """Attach each form's own full_name and roman frequencies (node-side, before pairing)."""
    fn = tf.where(F.col("col") == "full_name").select(F.col("value").alias("full_name"), F.col("freq").alias("tf_full_name"))
    rn = tf.where(F.col("col") == "roman").select(F.col("value").alias("roman"), F.col("freq").alias("tf_roman"))
    # A very common name is a hot key and most forms have no numeral (a NULL key): salted left joins.
    with_fn = salted_join(features, fn, "full_name", F.col("id"), how="left")
    return salted_join(with_fn, rn, "roman", F.col("id"), how="left")


def estimate_prior(features: DataFrame, recall: float = DEFAULT_RECALL) -> DataFrame:
    """Prior match rate from rule pairs, counted by group sizes (no pairs built).

    |A ∪ B| = |A| + |B| - |A ∩ B| with A = same (entryname, lang), B = same isni.
    """
    def pairs_by(tag: str, keys: Sequence[str]) -> DataFrame:
        grouped = features.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys))).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"))
        return grouped.select(F.lit(tag).alias("term"), (F.col("_n") * (F.col("_n") - 1) / 2).cast("long").alias("v"))

    # One job: the three group-size aggregations and the form count, each map-side
    # combined, meet as at most four rows; only those totals reach the driver.
    terms = (pairs_by("a", ["entryname", "lang"]).unionByName(pairs_by("b", ["isni"]))
             .unionByName(pairs_by("ab", ["entryname", "lang", "isni"]))
             .unionByName(features.select(F.lit("n").alias("term"), F.lit(1).cast("long").alias("v"))))
    totals = {r["term"]: r["v"] for r in terms.groupBy("term").agg(F.sum("v").alias("v")).collect()}
    n_forms = totals.get("n", 0)
    rule_pairs = totals.get("a", 0) + totals.get("b", 0) - totals.get("ab", 0)
    all_pairs = n_forms * (n_forms - 1) / 2
    prior = (rule_pairs / recall) / all_pairs if all_pairs > 0 else None
    return features.sparkSession.createDataFrame(
        [(n_forms, rule_pairs, prior)], "n_forms bigint, n_rule_pairs bigint, prior double")


def _unpivot_levels(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in LEVEL_COLUMNS.values()],
                     F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("level"))
                                         for f, c in LEVEL_COLUMNS.items()])).alias("_fl")).select(
        *[c for c in df.columns if c not in LEVEL_COLUMNS.values()], "_fl.field", "_fl.level")


def indexed_nodes(features: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Nodes with a dense 0-based ``_idx`` (by id) and the node count."""
    idx = dense_index(features.select(*cols), ["id"])
    return idx, idx.count()


def sample_pairs(features: DataFrame, max_pairs: int = MAX_U_PAIRS, seed: int = 42) -> DataFrame:
    """Random unordered pairs of distinct forms, both sides' features attached.

    With at most ``max_pairs`` pairs in the population all are enumerated
    (each linear index decodes to one (i, j), i < j); otherwise ``max_pairs``
    index pairs are drawn uniformly. Sides are attached by equi-joins on the
    dense index, never by a cross join.
    """
    spark = features.sparkSession
    cols = [c for c in PAIR_SIDE_COLUMNS if c in features.columns]
    idx, n = indexed_nodes(features, cols)
    total = n * (n - 1) // 2
    if total == 0:
        ij = spark.createDataFrame([], "i bigint, j bigint")
    elif total <= max_pairs:
        k = spark.range(total).select(F.col("id").alias("k"))
        # Row i holds pairs (i, i+1..n-1); decode k by the triangular offset.
        nn = F.lit(float(n))
        i = F.floor((2 * nn - 1 - F.sqrt((2 * nn - 1) * (2 * nn - 1) - 8 * F.col("k"))) / 2).cast("long")
        ij = k.withColumn("i", i)
        start = F.col("i") * (2 * n - F.col("i") - 1) / 2
        ij = ij.withColumn("i", F.when(start > F.col("k"), F.col("i") - 1).otherwise(F.col("i")))
        start = (F.col("i") * (2 * n - F.col("i") - 1) / 2).cast("long")
        ij = ij.withColumn("i", F.when(F.col("k") >= start + (n - 1 - F.col("i")), F.col("i") + 1).otherwise(F.col("i")))
        start = (F.col("i") * (2 * n - F.col("i") - 1) / 2).cast("long")
        ij = ij.withColumn("j", F.col("k") - start + F.col("i") + 1).select("i", "j")
    else:
        draws = spark.range(max_pairs).select(
            F.floor(F.rand(seed) * n).cast("long").alias("i"),
            F.floor(F.rand(seed + 1) * (n - 1)).cast("long").alias("j0"))
        ij = draws.select("i", F.when(F.col("j0") >= F.col("i"), F.col("j0") + 1).otherwise(F.col("j0")).alias("j"))
    left = idx.select(F.col("_idx").alias("i"), *[F.col(c).alias(f"{c}_l") for c in cols])
    right = idx.select(F.col("_idx").alias("j"), *[F.col(c).alias(f"{c}_r") for c in cols])
    return ij.join(left, "i").join(right, "j").drop("i", "j")


def _equal_pairs(features: DataFrame, col: str) -> tuple[int, int]:
    """(forms with a value, unordered pairs of such forms with equal values), from value counts."""
    r = (features.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))
         .agg(F.sum("c").alias("m"), F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("eq")).collect()[0])
    return int(r["m"] or 0), int(r["eq"] or 0)


def _one_digit_apart_pairs(features: DataFrame, col: str, width: int = 4) -> int:
    """Unordered pairs of forms whose ``width``-digit values differ in exactly one position.

    For equal-length strings that is Levenshtein distance 1. Each value is
    offered under ``width`` keys with one position masked; two different
    values share exactly one key when they differ in one position, so an
    equi-join on the key finds every such value pair once (no cross join).
    Years have a bounded domain, so the value table stays small.
    """
    counts = features.where(F.col(col).rlike(f"^[0-9]{{{width}}}$")).groupBy(F.col(col).alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    masks = [F.concat(F.substring("v", 1, i), F.lit("*"), F.substring("v", i + 2, width)) for i in range(width)]
    keyed = counts.select("v", "c", F.explode(F.array(*masks)).alias("k"))
    a = keyed.select("k", F.col("v").alias("v1"), F.col("c").alias("c1"))
    b = keyed.select("k", F.col("v").alias("v2"), F.col("c").alias("c2"))
    r = a.join(b, "k").where(F.col("v1") < F.col("v2")).agg(F.sum(F.col("c1") * F.col("c2")).alias("n")).collect()[0]
    return int(r["n"] or 0)


def _swapped_pairs(features: DataFrame) -> int:
    """Unordered pairs of forms with different full names whose surname and given name are each other's."""
    named = features.where("full_name is not null and entryname is not null and given is not null").groupBy(
        "full_name", "entryname", "given").agg(F.count(F.lit(1)).alias("c"))
    a, b = named.alias("a"), named.alias("b")
    met = a.join(b, (F.col("a.entryname") == F.col("b.given")) & (F.col("a.given") == F.col("b.entryname")))
    r = met.where(F.col("a.full_name") < F.col("b.full_name")).agg(F.sum(F.col("a.c") * F.col("b.c")).alias("n")).first()
    return int(r["n"] or 0)


def exact_u(features: DataFrame) -> dict[tuple[str, int], float]:
    """Exact u of the exact-match fields (isni, roman), the year fields and equal or swapped names, from value counts.

    A uniform sample of pairs sees few pairs where both sides carry a rare
    field (a regnal numeral, say), so these shares are counted instead.
    """
    out = {}
    for field, col in (("isni", "isni"), ("roman", "roman")):
        m, eq = _equal_pairs(features, col)
        total = m * (m - 1) // 2
        if total:
            out[(field, 1)] = eq / total
            out[(field, 0)] = 1 - eq / total
    for field, col in (("birth", "birth_year"), ("death", "death_year")):
        m, eq = _equal_pairs(features, col)
        total = m * (m - 1) // 2
        if total:
            near = _one_digit_apart_pairs(features, col)
            out[(field, 2)] = eq / total
            out[(field, 1)] = near / total
            out[(field, 0)] = 1 - (eq + near) / total
    m, eq = _equal_pairs(features, "full_name")
    if total := m * (m - 1) // 2:
        out[("name", 4)] = eq / total
        out[("name", 3)] = _swapped_pairs(features) / total
    return out


def estimate_u(features: DataFrame, max_pairs: int = MAX_U_PAIRS, seed: int = 42) -> DataFrame:
    """u per (field, level): level shares among pairs whose level is not NULL (-1).

    Only how the pairs of neither equal nor swapped names divide into levels of
    similarity is estimated, from a random sample of at most ``max_pairs``
    pairs; all else is counted exactly (``exact_u``). A level with no pairs
    gets ``U_FLOOR``.
    """
    spark = features.sparkSession
    shares = exact_u(features)
    sampled = with_levels(sample_pairs(features.select(
        *[c for c in PAIR_SIDE_COLUMNS if c in features.columns]), max_pairs, seed))
    level = F.col(LEVEL_COLUMNS["name"])
    counts = {r["level"]: r["n"] for r in sampled.where(level.between(0, 2)).groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    rest = 1 - shares.get(("name", 4), 0) - shares.get(("name", 3), 0)
    for lv in (0, 1, 2):
        shares[("name", lv)] = rest * counts.get(lv, 0) / max(sum(counts.values()), 1)
    rows = [(f, lv, float(max(shares.get((f, lv), U_FLOOR), U_FLOOR))) for f, levels in LEVELS.items() for lv in levels]
    return spark.createDataFrame(rows, "field string, level int, u double")


def _number_of_pairs(pairs: DataFrame) -> Column:
    """Pairs in a group of rows, each of which is one pair or, with ``n_pairs``, several that are alike."""
    return (F.sum("n_pairs") if "n_pairs" in pairs.columns else F.count(F.lit(1))).alias("n_pairs")


def pattern_counts(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(*LEVEL_COLUMNS.values()).agg(_number_of_pairs(vectors))


def estimate_m(vectors: DataFrame, u: DataFrame, prior: float) -> DataFrame:
    """m per (field, level) by expectation maximisation over agreement-pattern counts.

    The pairs are reduced to pattern counts in one distributed aggregation;
    EM then iterates on those counts (bounded by the number of patterns).
    u is held fixed; the match rate among candidates is re-estimated.
    """
    spark = vectors.sparkSession
    patterns = [r.asDict() for r in pattern_counts(vectors).collect()]
    u_map = {(r["field"], r["level"]): r["u"] for r in u.collect()}
    m_map = {}
    for f, levels in LEVELS.items():
        k = len(levels)
        # Start with more weight on agreeing levels.
        raw = [2.0 ** (k - 1 - i) for i in range(k)]
        s = sum(raw)
        for lv, v in zip(levels, raw):
            m_map[(f, lv)] = v / s
    lam = min(max(prior if prior else 0.001, 1e-9), 0.5)
    last = -math.inf
    while True:
        num = {key: 0.0 for key in m_map}
        den = {f: 0.0 for f in LEVELS}
        total_p, total_n, loglik = 0.0, 0.0, 0.0
        for p in patterns:
            pm, pu = lam, 1.0 - lam
            for f, col in LEVEL_COLUMNS.items():
                lv = p[col]
                if lv is None or lv < 0:
                    continue
                pm *= m_map[(f, lv)]
                pu *= u_map[(f, lv)]
            prob = pm / (pm + pu) if pm + pu > 0 else 0.0
            cnt = p["n_pairs"]
            loglik += cnt * math.log(pm + pu) if pm + pu > 0 else 0.0
            total_p += prob * cnt
            total_n += cnt
            for f, col in LEVEL_COLUMNS.items():
                lv = p[col]
                if lv is None or lv < 0:
                    continue
                num[(f, lv)] += prob * cnt
                den[f] += prob * cnt
        if loglik - last <= EM_TOLERANCE * abs(loglik):
            break
        last = loglik
        for key in m_map:
            f = key[0]
            m_map[key] = max(num[key] / den[f], M_FLOOR) if den[f] > 0 else m_map[key]
        for f, levels in LEVELS.items():
            s = sum(m_map[(f, lv)] for lv in levels)
            for lv in levels:
                m_map[(f, lv)] /= s
        if total_n > 0:
            lam = min(max(total_p / total_n, 1e-9), 1 - 1e-9)
    rows = [(f, lv, float(m_map[(f, lv)]), float(u_map[(f, lv)])) for f, levels in LEVELS.items() for lv in levels]
    return spark.createDataFrame(rows, "field string, level int, m double, u double")


def parameter_table(prior: float, m_u: DataFrame) -> DataFrame:
    """The parameters a scoring run used: the prior and (m, u) per field and level."""
    spark = m_u.sparkSession
    prior_row = spark.createDataFrame([("prior", -1, float(prior or 0.0), None)], "field string, level int, m double, u double")
    return prior_row.unionByName(m_u)


def _weights_columns(m_u_rows: list[dict], prior: float) -> dict[str, Column]:
    """Per-field log2(m/u) terms as CASE expressions over the level columns."""
    terms = {}
    by_field: dict[str, dict[int, tuple[float, float]]] = {}
    for r in m_u_rows:
        by_field.setdefault(r["field"], {})[r["level"]] = (r["m"], r["u"])
    for f, col in LEVEL_COLUMNS.items():
        expr = F.when(F.col(col) < 0, F.lit(0.0))
        for lv, (m, u) in by_field[f].items():
            if f == "name" and lv == 4:
                tf = F.coalesce(F.col("tf_full_name_l"), F.lit(u))
                expr = expr.when(F.col(col) == lv, F.log2(F.lit(m) / tf))
            elif f == "roman" and lv == 1:
                tf = F.coalesce(F.col("tf_roman_l"), F.lit(u))
                expr = expr.when(F.col(col) == lv, F.log2(F.lit(m) / tf))
            else:
                expr = expr.when(F.col(col) == lv, F.lit(math.log2(m / u)))
        terms[f"w_{f}"] = expr.otherwise(F.lit(0.0))
    return terms


def with_weights(pairs: DataFrame, m_u: DataFrame, prior: float) -> DataFrame:
    """Adds per-field terms, weight and probability to pairs with levels."""
    rows = [r.asDict() for r in m_u.collect()]  # at most a few dozen rows
    terms = _weights_columns(rows, prior)
    prior = min(max(prior or 0.0, PRIOR_FLOOR), 1 - PRIOR_FLOOR)
    base = math.log2(prior / (1 - prior))
    out = pairs.withColumns(terms)
    weight = F.lit(base) + sum((F.col(c) for c in terms), F.lit(0.0))
    out = out.withColumn("weight", weight)
    return out.withColumn("probability", F.pow(F.lit(2.0), F.col("weight")) / (1 + F.pow(F.lit(2.0), F.col("weight"))))


def score_pairs(weighted: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    return weighted.where(F.col("probability") >= threshold).select(
        "id_l", "id_r", "weight", "probability", "w_isni", "w_name", "w_roman", "w_birth", "w_death")


def match_pattern_profile(weighted: DataFrame) -> DataFrame:
    """Pair count, weight range and lowest example pair per agreement pattern."""
    return weighted.groupBy(*LEVEL_COLUMNS.values()).agg(
        _number_of_pairs(weighted), F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"),
        F.min(F.struct("id_l", "id_r")).alias("_ex"),
    ).select(*[F.col(c).cast("int") for c in LEVEL_COLUMNS.values()], "n_pairs", "min_weight", "max_weight",
             F.col("_ex.id_l").alias("example_l"), F.col("_ex.id_r").alias("example_r"))


# ---------------------------------------------------------------- clusters

def cluster_matches(features: DataFrame, scored: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """(id, auth_id, cluster_id) for every form; singletons are their own cluster."""
    return clusters_of(features, scored.where(F.col("probability") >= threshold).select(F.col("id_l").alias("a"), F.col("id_r").alias("b")))


def clusters_of(features: DataFrame, links: DataFrame) -> DataFrame:
    """``cluster_matches`` for links (a, b) between forms."""
    labels = connected_components(links)
    return features.select("id", "auth_id").join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "auth_id", F.coalesce(F.col("label"), F.col("id")).alias("cluster_id"))


def cluster_profile(clusters: DataFrame, k: int = 3) -> DataFrame:
    """Cluster-size distribution with the k lowest cluster ids per size.

    The top-k filter on row_number lets Spark insert a per-partition group
    limit before the shuffle, so even the singleton size (the largest group)
    moves at most k rows per map task.
    """
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    per_size = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_clusters"))
    w = Window.partitionBy("size").orderBy("cluster_id")
    top = sizes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    samples = top.groupBy("size").agg(F.array_sort(F.collect_list("cluster_id")).alias("samples"))
    return per_size.join(samples, "size").select(
        F.col("size").cast("long"), "n_clusters", (F.col("size") * F.col("n_clusters")).alias("n_forms"), "samples")


def select_survivors(clusters: DataFrame, features: DataFrame, salt_threshold: int = 100_000) -> DataFrame:
    """Keep/merge roles per (server, cluster, language) group of records.

    Aggregations (with map-side partial aggregation) pick one form per record
    and the survivor per group, so a very large cluster does not pile up in
    one window partition.
    """
    forms = (clusters.select("id", "cluster_id")
             .join(features.where(F.col("field").isin(200, 400) & F.col("lang").isNotNull())
                   .select("id", "auth_id", "server_id", "source_authid", "field", "lang", "full_name", "used_count"),
                   "id"))
    per_record = forms.groupBy("server_id", "cluster_id", "lang", "source_authid").agg(
        F.min(F.struct("field", "id", "auth_id", "full_name", "used_count")).alias("f")).select(
        "server_id", "cluster_id", "lang", "source_authid", "f.*")
    group_keys = ["server_id", "cluster_id", "lang"]
    score = F.struct(F.coalesce(F.col("used_count"), F.lit(0)).alias("uc"), (-F.col("id")).alias("neg_id"))
    groups = per_record.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.col("source_authid"), score).alias("kept_authid"))
    # A giant cluster makes one hot group: the join salts it (one row per group on the small side).
    gk = F.struct(*group_keys).alias("_gk")
    kept = salted_join(per_record.select("*", gk), groups.where(F.col("_n") >= 2).select(gk, "_n", "kept_authid"),
                       "_gk", F.col("source_authid"), salt_threshold).drop("_gk")
    return kept.select(
        "server_id", "cluster_id", "lang", "id", "auth_id", "source_authid", "full_name",
        F.when(F.col("source_authid") == F.col("kept_authid"), F.lit("keep")).otherwise(F.lit("merge")).alias("role"),
        "kept_authid")


MERGE_URL = "https://%s/cgi-bin/koha/authorities/merge.pl?authid=%s&authid=%s"


def merge_worklist(survivors: DataFrame, servers: DataFrame, salt_threshold: int = 100_000) -> DataFrame:
    """One merge link per duplicate record on servers with a staff domain.

    Each group has one survivor, so the survivor names are one row per group;
    a giant group's merge rows are salted against it.
    """
    keys = ["server_id", "cluster_id", "lang"]
    gk = F.struct(*keys).alias("_gk")
    kept_names = survivors.where(F.col("role") == "keep").select(gk, F.col("full_name").alias("kept_name"))
    domains = servers.where(F.col("staffdomain").isNotNull() & (F.col("staffdomain") != "")).select(
        "server_id", "staffdomain")
    merges = salted_join(survivors.where(F.col("role") == "merge").select("*", gk), kept_names, "_gk",
                         F.col("source_authid"), salt_threshold).drop("_gk")
    # The server table is a fixed, small dimension (one row per harvest endpoint).
    return merges.join(F.broadcast(domains), "server_id").select(
        "server_id",
        F.format_string(MERGE_URL, F.col("staffdomain"), F.col("kept_authid"), F.col("source_authid")).alias("url"),
        "cluster_id", "kept_name", F.col("full_name").alias("other_name"),
    ).distinct()
