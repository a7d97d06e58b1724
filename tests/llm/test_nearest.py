import numpy as np
from pyspark.sql import functions as F

from shelfmark.llm import nearest
from tests.conftest import rows_of

COLUMNS = "vec_id long, embedding array<float>, score string"


def cosines(vectors, at):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ unit[at]


def test_nearest_rows_are_found_with_their_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 40))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 40)) * 0.7).astype(np.float32)
    vectors[2000:] = vectors[7]  # a third of all rows are copies
    vectors[2500:] += rng.normal(size=(500, 40)).astype(np.float32) * 0.1
    rows = spark.createDataFrame([(i, v.tolist(), "taken name") for i, v in enumerate(vectors)], COLUMNS).repartition(6)
    found = {}
    for query, rank, neighbour, score in rows_of(nearest.nearest(rows, F.col("vec_id") % 20 == 0, part_rows=200)):
        found.setdefault(query, []).append((neighbour, score))
        assert len(found[query]) == rank
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, neighbours in found.items():
        near = cosines(vectors.astype(float), query)
        ids, scores = zip(*neighbours, strict=True)
        assert np.allclose(scores, near[list(ids)], atol=1e-12) and list(neighbours) == sorted(neighbours, key=lambda x: (-x[1], x[0]))
        near[query] = -2
        hits += (np.sort(near)[::-1][:5] <= np.array(scores) + 1e-12).sum()
    assert hits / (5 * len(found)) >= 0.9


def test_rows_that_cannot_be_compared_take_no_part(spark):
    rows = [(0, [1.0, 0.0], None), (1, [2.0, 0.0], None), (1, [2.0, 0.0], None), (2, [0.0, 1.0], None), (3, None, None), (4, [0.0, 0.0], None),
            (5, [float("nan"), 1.0], None), (6, [1.0, None], None), (7, [1.0], None), (None, [1.0, 0.0], None), (8, [float("inf"), 0.0], None), (9, [], None)]
    found = rows_of(nearest.nearest(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 2 == 0))
    assert found == [(0, 1, 1, 1.0), (0, 2, 1, 1.0), (0, 3, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 1, 0.0)]
    assert nearest.nearest(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
    assert nearest.nearest(spark.createDataFrame(rows[:1], COLUMNS), F.lit(True)).count() == 0
