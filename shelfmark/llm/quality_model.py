"""Text quality learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: no negative example is used. With the class
prior p, the risk on unseen negatives equals the risk of calling unlabelled
text good, less p times that of calling the positives good. This part is kept
from going below zero (the non-negative estimator), which would mean that the
model has started to memorise. The model is logistic over a text's make-up:
shares of kinds of characters, repeated words, word length and size. It is fitted
by Newton's method on sums over all documents; each step is one pass over their
make-up, a few numbers a document.

Edge cases: NULL and empty texts have a make-up of zeros and get its score;
without trusted positives or unlabelled text every text scores the prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelfmark.llm.frames import bound_batches
from shelfmark.session import WrittenTables

STEPS = 20  # passes at most; about eight are used
RIDGE = 1e-3
CLOSE_ENOUGH = 1e-6
WINDOW_BYTES = 1 << 22

KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'-", b"!?", b"|",
         b"#*$%&<>", bytes(range(128, 256)))
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _k, _chars in enumerate(KINDS):
    KIND_OF[list(_chars)] = _k


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    bias: float
    centre: tuple[float, ...]
    scale: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        z = (features - np.array(self.centre)) / np.array(self.scale) @ np.array(self.weights) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def make_up(text: str) -> list[float]:
    """Features of a whole text; long texts are read in windows."""
    data = text.encode()
    counts, words, repeated, letters, last = np.zeros(len(KINDS) + 1), 0, 0, 0, b""
    for k in range(0, len(data), WINDOW_BYTES):
        part = data[k:k + WINDOW_BYTES]
        counts += np.bincount(KIND_OF[np.frombuffer(part, np.uint8)], minlength=len(counts))
        found = part.split()
        if found:
            words += len(found)
            repeated += sum(map(eq, found, found[1:])) + (found[0] == last)
            letters += sum(map(len, found))
            last = found[-1]
    shares = np.log(0.002 + counts / max(len(data), 1))
    return [*shares.tolist(), np.log(0.01 + repeated / max(words, 1)), np.log1p(letters / max(words, 1)), np.log1p(words)]


@F.arrow_udf(ArrayType(DoubleType()))
def make_up_of(texts: pa.Array) -> pa.Array:
    return pa.array([make_up(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


WIDTH = len(make_up(""))


def train(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, prior: float, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on all documents whose keys are in ``trusted`` or ``unlabelled``; only sums over them reach the driver."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("own"), make_up_of(F.col(text)).alias("x"))
    for keys, name in ((trusted, "good"), (unlabelled, "unknown")):
        rows = rows.join(keys.select(F.col(key).alias("own")).distinct().withColumn(name, F.lit(1.0)), "own", "left")
    rows = rows.where("good = 1 OR unknown = 1").select("x", F.coalesce("good", F.lit(0.0)).alias("good"), F.coalesce("unknown", F.lit(0.0)).alias("unknown"))
    tables = WrittenTables(docs.sparkSession, "make-up")
    made_up = tables.write(rows)
    model = fit(lambda of, size: summed(made_up, of, size), prior)
    tables.drop_all()
    return model


def summed(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sums over all rows of the ``size`` numbers that ``of`` gives for make-up, trusted and unlabelled marks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            total += of(x, batch.column(1).to_numpy(), batch.column(2).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["k", "value"])

    found = rows.mapInArrow(add, "k int, value double").groupBy("k").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(size)
    for row in found:
        total[row.k] = row.value
    return total


def fit(total: Callable[[Callable[..., np.ndarray], int], np.ndarray], prior: float) -> QualityModel:
    """Minimise the unbiased risk with the logistic loss, as long as its part on negatives is not below zero.

    ``total`` sums a function of (make-up, trusted, unlabelled) over all documents.
    """
    counts = total(lambda x, good, unknown: np.concatenate([[good.sum(), unknown.sum()], good @ x, unknown @ x, unknown @ x**2]), 2 + 3 * WIDTH)
    n_good, n_unknown = counts[:2]
    if not n_good or not n_unknown:
        odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return QualityModel((0.0,) * WIDTH, float(odds), (0.0,) * WIDTH, (1.0,) * WIDTH)
    sum_good, sum_unknown, squares = counts[2:].reshape(3, WIDTH)
    centre = sum_unknown / n_unknown
    scale = np.sqrt(np.maximum(squares / n_unknown - centre**2, 0)) + 1e-3
    mean_good = np.append((sum_good / n_good - centre) / scale, 1)
    ridge = np.append(np.full(WIDTH, RIDGE), 1e-9)

    def risk(w: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Risk, its part on negatives, gradient and curvature."""
        def parts(x: np.ndarray, good: np.ndarray, unknown: np.ndarray) -> np.ndarray:
            x = np.column_stack([(x - centre) / scale, np.ones(len(x))])
            z = x @ w
            loss, chance = np.logaddexp(0, z), 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            curve = x.T * (unknown * chance * (1 - chance)) @ x
            return np.concatenate([[good @ loss, unknown @ loss], (unknown * chance) @ x, curve.ravel()])

        sums = total(parts, 2 + len(w) + len(w)**2)
        called_good, slope = sums[1] / n_unknown, sums[2:2 + len(w)] / n_unknown
        return (called_good - prior * mean_good @ w + ridge @ w**2 / 2, called_good - prior * sums[0] / n_good,
                slope - prior * mean_good + ridge * w, sums[2 + len(w):].reshape(len(w), -1) / n_unknown + np.diag(ridge))

    w = np.zeros(WIDTH + 1)
    now, at_edge = risk(w), False
    step = -np.linalg.solve(now[3], now[2])
    for _ in range(STEPS):
        after = risk(w + step)
        if after[1] < 0 or after[0] > now[0]:
            at_edge |= after[1] < 0
            step = step / 2
            continue
        w, now = w + step, after
        step = -np.linalg.solve(now[3], now[2])
        if at_edge or -now[2] @ step < CLOSE_ENOUGH:
            break
    return QualityModel(tuple(w[:-1].tolist()), float(w[-1]), tuple(centre.tolist()), tuple(scale.tolist()))


def scorer(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function: text to the chance that it is good."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([make_up(t.as_py() or "") for t in texts], float).reshape(-1, WIDTH)
            yield pa.array(model.score(rows), pa.float64())

    return score
