"""Find passwords, keys and other secrets in texts.

Fixed rules find assignments to names like ``password``, access key ids and
long hexadecimal strings. Two character Markov models add secrets without a
telling name or form: one of random strings, one of ordinary words and
identifiers. A string is a secret if its log-likelihood ratio between the two is
high. The rules label the samples: the values they find are random strings, all
other text is ordinary. Both models are counts of character pairs over the whole
corpus, so they are exact and of fixed size.

Edge cases: NULL and empty texts hold no secret; without any rule match the
model of random strings is uniform.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.frames import bound_batches, share

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")  # every assignment holds one
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST_VALUE = 8

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1  # 0 stands for every other byte
CODE_OF = np.zeros(256, np.uint8)
CODE_OF[list(ALPHABET)] = np.arange(1, SIZE)
LEAST_BITS = 12.0  # odds of 2**12 to 1 for a random string
LEAST_BITS_PER_CHAR = 0.5  # so that a long name is not taken for a secret for a few rare pairs
UNSEEN = 0.02  # share of ordinary pairs that any letters may form: names in other languages, abbreviations
WINDOW_CHARS = 1 << 22
MASK = "[secret]"


def rule_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all rule matches, in order."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def pair_counts(text: str) -> np.ndarray:
    codes = CODE_OF[np.frombuffer(text.encode(), np.uint8)].astype(np.int32)
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratio of each character pair, random string to ordinary text."""

    bits: np.ndarray

    def score(self, text: str) -> float:
        codes = CODE_OF[np.frombuffer(text.encode(), np.uint8)]
        return float(self.bits[codes[:-1], codes[1:]].sum())

    def is_random(self, text: str) -> bool:
        return self.score(text) >= max(LEAST_BITS, LEAST_BITS_PER_CHAR * len(text))


def train(docs: DataFrame, text: str = "text") -> SecretModel:
    """Count character pairs inside and outside the rules' values, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            values = "\n".join(v for t in texts for *_, v in rule_spans(t))
            totals[1] += pair_counts(values)
            for t in texts:
                for k in range(0, len(t), WINDOW_CHARS):
                    totals[0] += pair_counts(t[k:k + WINDOW_CHARS + 1])
        totals[0] -= np.minimum(totals[0], totals[1])
        kind, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(totals[kind, pair])], ["kind", "pair", "n"])

    bound_batches(docs.sparkSession)
    rows = docs.select(text).mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n"))
    totals = np.zeros((2, SIZE * SIZE))
    for row in rows.collect():  # at most two counts a pair
        totals[row.kind, row.pair] = row.n
    return model_of(totals[1], totals[0])


def model_of(random: np.ndarray, ordinary: np.ndarray) -> SecretModel:
    """Conditional log2 ratios from pair counts, each model mixed with a uniform one.

    Pairs at which names and paths are put together say nothing: those with a
    separator, and a capital after a small letter. Capitals are as ordinary as the
    same small letters. Repeated and consecutive characters are no sign of chance.
    """
    chances = []
    for counts, uniform in ((random, 0.5), (ordinary, UNSEEN)):
        inner = counts.reshape(SIZE, SIZE)[1:, 1:] + 0.01
        chances.append(np.log2((1 - uniform) * inner / inner.sum(1, keepdims=True) + uniform / (SIZE - 1)))
    bits = np.zeros((SIZE, SIZE))
    bits[1:, 1:] = chances[0] - chances[1]
    capital, small, separator = slice(1, 27), slice(27, 53), slice(63, SIZE)
    bits[separator] = bits[:, separator] = bits[small, capital] = 0
    bits[capital, capital] = np.minimum(bits[capital, capital], bits[small, small])
    at = np.arange(1, SIZE)
    for first, second in ((at, at), (at[:-1], at[1:]), (at[1:], at[:-1])):
        bits[first, second] = np.minimum(bits[first, second], 0)
    return SecretModel(bits)


def find_secrets(text: str, model: SecretModel) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets; the model judges only what no rule has found."""
    found = [x[:3] for x in rule_spans(text)]
    ruled = iter([*found, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(ruled)
    added = []
    for match in CANDIDATE.finditer(text):
        while end <= match.start():
            start, _, end = next(ruled)
        if start >= match.end() and model.is_random(match[0]):
            added.append((match.start(), 3, match.end()))
    return sorted(found + added)


def scanner(spark: SparkSession, model: SecretModel) -> Callable[[Column | str], Column]:
    """A column function: text to its secrets as (kind, start, end) in characters, ends exclusive."""
    shared = share(spark, model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "", shared.value)]
                         for t in texts], kind)

    return scan


def masker(spark: SparkSession, model: SecretModel) -> Callable[[Column | str], Column]:
    """A column function: text with every secret replaced by ``MASK``; NULL stays NULL."""
    shared = share(spark, model)

    def masked(text: str) -> str:
        parts, at = [], 0
        for start, _, end in find_secrets(text, shared.value):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return mask
