"""Dense, deterministic row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, order_by: Sequence[str] | None = None, name: str = "_idx") -> DataFrame:
    """Add a 0-based index column, consecutive across the whole frame.

    With ``order_by`` (a total order, e.g. a unique key) the index follows
    that order, so it is the same on every run; the sort is a distributed
    range sort. Per-partition counts (one row per partition) give each
    partition's offset. The numbered frame is checkpointed so a recomputation
    after executor loss cannot renumber rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    base = df.orderBy(*order_by) if order_by else df
    tagged = base.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()) \
        .checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return tagged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid").withColumn(
        name, F.col("_off") + F.col("_mid") - F.col("_m0")).drop("_pid", "_mid", "_off", "_m0")
