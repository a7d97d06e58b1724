"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, key: str, spread: Column, threshold: int = 100_000,
                max_salt: int = 512, how: str = "inner") -> DataFrame:
    """Equi-join of ``big`` and ``small`` on ``key`` (inner or left), with hot keys of ``big`` split over tasks.

    Keys with more than ``threshold`` rows in ``big`` get ``ceil(count / threshold)``
    salt buckets (at most ``max_salt``): their ``big`` rows pick a bucket by
    hashing ``spread``, and their ``small`` rows are copied into every bucket,
    so each pair of rows still meets exactly once. The hot-key table holds at
    most ``rows / threshold`` keys, which bounds its broadcast.

    In a left join, rows of ``big`` with a NULL key cannot match; they skip
    the join (a NULL key would hash them all to one task) and come back with
    NULL columns from ``small``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    nulls = big.where(F.col(key).isNull()) if how == "left" else None
    big = big.where(F.col(key).isNotNull())
    per_bucket = max(threshold, 1)
    counts = big.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") > threshold).select(
        "_k", F.least(F.ceil(F.col("_n") / per_bucket), F.lit(max_salt)).cast("int").alias("_s")))
    b = big.join(hot, F.col(key) == F.col("_k"), "left").withColumn(
        "_salt", F.when(F.col("_s").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread), F.col("_s"))))
    s = small.join(hot, F.col(key) == F.col("_k"), "left").withColumn(
        "_salt", F.explode(F.when(F.col("_s").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_s") - 1))))
    b = b.drop("_k", "_s")
    s = s.drop("_k", "_s").withColumnRenamed(key, "_key_s").withColumnRenamed("_salt", "_salt_s")
    joined = b.join(s, (F.col(key) == F.col("_key_s")) & (F.col("_salt") == F.col("_salt_s")), how)
    joined = joined.drop("_key_s", "_salt", "_salt_s")
    if nulls is not None:
        joined = joined.unionByName(nulls, allowMissingColumns=True)
    return joined


def look_up(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once; NULL where it has none.

    A table that was just grouped by the key would meet the rows where it lies,
    and a hot key's rows would stay in one task. Dealing it out anew leaves a plain
    shuffle on both sides, which adaptive execution can split.
    """
    other = next(c for c in table.columns if c not in on)
    return rows.join(table.repartition(other, *on), on, "left")
