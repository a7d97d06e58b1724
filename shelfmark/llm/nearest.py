"""Nearest neighbours by cosine, from an index of lists and an adaptive scan of dimensions.

Centres fitted on a bounded sample cut the vectors into lists; every vector is
in the list of its nearest centre. A query looks only into the lists whose
centres are nearest to it. How many, is measured on the sample: as many as found
the wanted share of true neighbours there.

Inside a list, vectors are turned by a random rotation and kept in blocks of
columns. After each block, a vector's distance so far tells how far it is likely
to be over all columns. Vectors that are very unlikely to be among the nearest
are abandoned, so most are compared in few columns only. The nearest of those
that remain are scored on their original values in double precision.

A crowded list is cut into parts of bounded size, and queries visit each part.

Edge cases: vectors that are NULL, all zero, or hold a NULL or non-finite
component take no part, nor do rows without a key or of another length than most
(of equally many, the longest). Rows with a query's own key are not its
neighbours. Repeated rows are neighbours each, but a repeated query is asked once, with its smallest vector. Ties go to the smaller key. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfmark.llm.frames import share

MAX_LISTS = 1024
SAMPLE_ROWS = 32  # rows of the sample for each list
SAMPLE_VALUES = 1 << 22  # components of the whole sample, at most
RECALL = 0.97  # share of true neighbours that the probed lists held in the sample
FITTING_ROUNDS = 10
PART_ROWS = 100_000  # vectors that one task holds at a time
BLOCK_COLUMNS = 16
DOUBT = 2.1  # a vector is abandoned once it would have to be so many standard errors nearer than it looks


class Index(NamedTuple):
    centres: np.ndarray  # unit vectors, one a row
    rotation: np.ndarray
    probes: int


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors as doubles, each divided by a power of two, so that squares neither overflow nor vanish."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = scaled(vectors)
    return vectors / lengths(vectors)[:, None]


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of the rows that take part."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = rows.where(F.col(key).isNotNull() & sound)
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (usual["n"] if usual else 0))


def fit(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, recall: float = RECALL) -> Index | None:
    """Centres, rotation and number of lists to probe, from the rows with the smallest key hashes; None without rows."""
    total, width = rows.agg(F.count(F.lit(1)), F.max(F.size(vector))).first()
    if not total:
        return None
    lists = min(MAX_LISTS, max(1, round(total ** 0.5)))
    size = min(lists * SAMPLE_ROWS, max(1, SAMPLE_VALUES // width))
    sample = unit(matrix(rows.orderBy(F.xxhash64(key), key).limit(size).select(vector).toArrow()[vector]))
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(FITTING_ROUNDS):
        home = (sample @ centres.T).argmax(1)
        order = np.argsort(home, kind="stable")
        found, starts = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[found] = np.where(length > 0, sums / np.where(length > 0, length, 1), centres[found])
    return Index(centres, np.linalg.qr(rng.normal(size=(width, width)))[0], probes_needed(sample, centres, k, recall))


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest lists hold the given share of the sample's own neighbours."""
    asked = sample[:1000]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(k, len(sample) - 1)
    if not k:
        return len(centres)
    homes = (sample @ centres.T).argmax(1)[np.argpartition(-near, k - 1, axis=1)[:, :k]]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(place, homes, 1), recall, method="higher")) + 1


class Part:
    """The vectors of one part of a list, ready for searches."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.keys, self.rotation = keys, rotation
        self.vectors = scaled(vectors)
        self.lengths = lengths(self.vectors)
        turned = self.vectors / self.lengths[:, None] @ rotation
        self.blocks = [np.ascontiguousarray(turned[:, at:at + BLOCK_COLUMNS]) for at in range(0, turned.shape[1], BLOCK_COLUMNS)]

    def distances(self, query: np.ndarray, block: int, rows: np.ndarray | slice) -> np.ndarray:
        apart = self.blocks[block][rows] - query[block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, key: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and cosines of the ``k`` nearest vectors, nearest first."""
        vector = scaled(vector[None])[0]
        length = lengths(vector[None])[0]
        query = vector / length @ self.rotation
        sofar = self.distances(query, 0, slice(None))
        rows = np.flatnonzero(self.keys != key)
        sofar = sofar[rows]
        if len(rows) > k:
            # The full distance of the k that look nearest bounds that of the k nearest.
            likely = rows[np.argpartition(sofar, k - 1)[:k]]
            limit = sum(self.distances(query, b, likely) for b in range(len(self.blocks))).max()
            for block in range(1, len(self.blocks)):
                seen = block * BLOCK_COLUMNS
                near = sofar <= limit * seen / len(query) * (1 + DOUBT / seen ** 0.5) ** 2 + 1e-12
                rows = rows[near]
                sofar = sofar[near] + self.distances(query, block, rows)
            rows = rows[sofar <= limit + 1e-9]
        cosines = (self.vectors[rows] * vector).sum(1) / (self.lengths[rows] * length)
        best = np.lexsort((self.keys[rows], -cosines))[:k]
        return self.keys[rows[best]], cosines[best]


def nearest(rows: DataFrame, asks: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            part_rows: int = PART_ROWS, recall: float = RECALL) -> DataFrame:
    """(query, rank, neighbour, score): the ``k`` nearest rows of each row for which ``asks`` is true."""
    rows = usable(rows, key, vector).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    index = fit(rows, "key", "vector", k, recall)
    if index is None:
        return rows.sparkSession.createDataFrame([], "query long, rank int, neighbour long, score double")
    shared = share(rows.sparkSession, index)

    @F.arrow_udf(IntegerType())
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array((unit(matrix(vectors)) @ shared.value.centres.T).argmax(1).astype(np.int32)) if len(vectors) else pa.array([], pa.int32())

    @F.arrow_udf(ArrayType(IntegerType()))
    def probed(vectors: pa.Array) -> pa.Array:
        found = np.argsort(-(unit(matrix(vectors)) @ shared.value.centres.T), axis=1)[:, :shared.value.probes] if len(vectors) else np.empty((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.astype(np.int32).ravel())

    placed = rows.select("key", "vector", home("vector").alias("list"))
    # Only lists over part_rows have an entry, and there are at most MAX_LISTS lists.
    crowded = F.broadcast(placed.groupBy("list").count().where(F.col("count") > part_rows).select(
        "list", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    held = placed.join(crowded, "list", "left").select("list", F.pmod(F.xxhash64("key"), parts).cast("int").alias("part"), F.lit(False).alias("asks"), "key", "vector")
    asked = rows.where("asks").groupBy("key").agg(F.min("vector").alias("vector"))
    asked = asked.select("key", "vector", F.explode(probed("vector")).alias("list")).join(crowded, "list", "left").select(
        "list", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("asks"), "key", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, part = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)])
            keys, vectors = batch.column(3).to_numpy(), matrix(batch.column(4))
            edges = np.flatnonzero(np.concatenate([[True], (cells[1:] != cells[:-1]).any(1), [True]]))
            found = []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                cell, asks = tuple(cells[start, :2]), cells[start, 2]
                if not asks:
                    held = [*held, (keys[start:end], vectors[start:end])] if cell == here else [(keys[start:end], vectors[start:end])]
                    here, part = cell, None
                elif cell == here:
                    part = part or Part(*map(np.concatenate, zip(*held, strict=True)), shared.value.rotation)
                    for at in range(start, end):
                        found.append((keys[at], *part.nearest(keys[at], vectors[at], k)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _, _ in found], [len(n) for _, n, _ in found]).astype(np.int64)),
                pa.array(np.concatenate([np.empty(0, np.int64), *[n for _, n, _ in found]])),
                pa.array(np.concatenate([np.empty(0), *[s for _, _, s in found]]))], ["query", "neighbour", "score"])

    # Within a part, its vectors come before the queries.
    found = held.unionByName(asked).repartition("list", "part").sortWithinPartitions("list", "part", "asks").mapInArrow(
        search, "query long, neighbour long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "neighbour", "score")
