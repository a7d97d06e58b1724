"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Bound by size what a Python worker gets at a time.

    Texts differ in length by orders of magnitude, so a bound by rows, the
    default, does not bound a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast what a function over texts needs; its batches are bounded."""
    bound_batches(spark)
    return spark.sparkContext.broadcast(value)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column (in either case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct keys, those with the smallest hashes: the same sample however rows are dealt out."""
    return (df.where(F.col(key).isNotNull()).select(key).distinct()
            .orderBy(F.xxhash64(key), key).limit(size))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, size: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(text, label) of at most ``size`` documents of either class.

    Rows without a label are left out; a key with several labels counts as 1
    if any of them is. The chosen keys, at most ``2 * size``, are broadcast, so
    texts are not shuffled.
    """
    known = labels.where(F.col(target).isin(0, 1)).groupBy(key).agg(F.max(target).alias("label"))
    chosen = None
    for value in (0, 1):
        part = first_by_hash(known.where(F.col("label") == value), key, size).withColumn("label", F.lit(value))
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = chosen.select(F.col(key).alias("_key"), "label")
    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_key")).select(F.col("_text").alias("text"), "label")


def pack_deltas(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by their differences; best for sorted ones."""
    return zstandard.compress(np.diff(numbers, prepend=numbers.dtype.type(0)).tobytes(), 1)


def unpack_deltas(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)
