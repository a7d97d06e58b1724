"""The salted join returns exactly the plain join, with a hot key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join
from tests.conftest import rows_of


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(5)
    big = spark.createDataFrame([(i, "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])) for i in range(400)],
                                "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), ("b", 4), ("z", 5)], "k string, v int")
    plain = big.join(small, "k").select("id", "k", "v")
    left = big.join(small, "k", "left").select("id", "k", "v")
    for threshold in (0, 10, 10_000):
        salted = salted_join(big, small, "k", F.col("id"), threshold).select("id", "k", "v")
        assert rows_of(salted) == rows_of(plain)
        salted_left = salted_join(big, small, "k", F.col("id"), threshold, how="left").select("id", "k", "v")
        assert rows_of(salted_left) == rows_of(left)
