"""Toxic documents and the sentences that make them so, learnt from document labels alone.

Multiple-instance learning: a sentence's score is a logistic function of its
words' weights, and a document is toxic unless every sentence is harmless
(noisy-or of the sentence scores). Maximising the likelihood of the document
labels therefore finds the words, and so the sentences, that carry the label.
A word counts by its whole form and by its first letters, which generalises to
unseen inflections.

Edge cases: NULL, empty and wordless texts score 0 and have no offending
sentence; without labels of both classes every text scores 0.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.frames import labelled_sample, share

SAMPLE_PER_CLASS = 3_000  # documents of either label that the weights are fitted on
LONGEST_SAMPLE = 20_000  # characters; longer texts are scored, but the weights are not fitted on them
LEAST_DOCUMENTS = 8  # sample documents a feature must occur in
STEM_BYTES = 4
DOUBT = -3.0  # log odds below which a sentence is clearly harmless
STEPS = 80
PENALTY = 5e-4
MAX_WORDS = 100_000  # words whose weight a worker remembers

SENTENCE = re.compile(r"[^.!?\n]+")
#: Lower-case letters, digits and bytes of non-ASCII letters stay; all else parts words.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def words_of(sentence: str) -> set[bytes]:
    """The distinct words: repeating a word makes a sentence no worse."""
    return set(sentence.lower().encode().translate(WORD_BYTES).split())


def features_of(word: bytes) -> tuple[bytes, bytes]:
    return word, word[:STEM_BYTES] + b"~"


def worded(text: str) -> list[set[bytes]]:
    """The words of every sentence that has some."""
    return [words for words in map(words_of, SENTENCE.findall(text)) if words]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]


class WordWeights(dict):
    """Word to weight, filled on demand from the features' weights."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = sum(self.weights.get(x, 0.0) for x in features_of(word))
        return value


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", per_class: int = SAMPLE_PER_CLASS,
          key: str = "doc_id", text: str = "text", longest: int = LONGEST_SAMPLE) -> ToxicityModel:
    """Fit sentence weights on at most ``per_class`` documents of either label, none longer than ``longest``.

    Both bounds together bound what the driver holds.
    """
    rows = labelled_sample(docs.where(F.length(text) <= longest), labels, target, per_class, key, text).collect()
    return fit([(r.text or "", r.label) for r in rows])


def fit(docs: list[tuple[str, int]]) -> ToxicityModel:
    """Maximum likelihood by Adam over all (text, label) at once."""
    docs = [(text, label) for text, label in docs if worded(text)]
    if len({label for _, label in docs}) < 2:
        return ToxicityModel(-math.inf, {})
    spread = Counter(x for text, _ in docs for x in {f for words in worded(text) for w in words for f in features_of(w)})
    index = {x: k for k, x in enumerate(sorted(x for x, n in spread.items() if n >= LEAST_DOCUMENTS))}
    del spread
    rows, columns, sizes = array("i"), array("i"), []
    count = 0
    for text, _ in docs:
        sentences = worded(text)
        for words in sentences:
            known = [index[f] for w in words for f in features_of(w) if f in index]
            columns.extend(known)
            rows.extend([count] * len(known))
            count += 1
        sizes.append(len(sentences))
    row, column, sizes = np.array(rows), np.array(columns), np.array(sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    label = np.array([y for _, y in docs], float)
    w, mean = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    square = np.zeros(len(index) + 1)
    w[-1] = -5.0
    for step in range(1, STEPS + 1):
        z = np.clip(w[-1] + np.bincount(row, w[column], sizes.sum()), -30, 30)
        harm = np.add.reduceat(np.logaddexp(0, z), starts)  # minus the log chance that all sentences are harmless
        slope = np.where(label == 1, -1 / np.expm1(np.clip(harm, 1e-3, 30)), 1.0) / len(docs)
        per_sentence = np.repeat(slope, sizes) / (1 + np.exp(-z))
        gradient = np.append(np.bincount(column, per_sentence[row], len(index)), per_sentence.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.2 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        w -= rate * mean / (1 - 0.9**step)
        # Features that do not pay their way go to zero, so that ordinary words stay without weight.
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - PENALTY * rate[:-1], 0)
    return ToxicityModel(float(w[-1]), {x: float(w[k]) for x, k in index.items() if w[k]})


def score_text(text: str, bias: float, weight: Callable[[bytes], float]) -> tuple[float, list[dict]]:
    """The document's score, and start, end and score of each sentence that is more likely toxic than not.

    Of the sentences that are clearly harmless only the worst counts: a very
    long text has thousands, whose small chances would add up.
    """
    harm, harmless, found = 0.0, -math.inf, []
    for match in SENTENCE.finditer(text):
        if words := words_of(match[0]):
            z = bias + sum(map(weight, words))
            if z < DOUBT:
                harmless = max(harmless, z)
                continue
            harm += math.log1p(math.exp(z)) if z < 30 else z
            if z >= 0:
                found.append({"start": match.start(), "end": match.end(), "score": 1 / (1 + math.exp(-z))})
    return -math.expm1(-harm - math.log1p(math.exp(harmless))), found


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: text to (score, sentences), offsets in characters, ends exclusive."""
    shared = share(spark, model)
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

    @F.arrow_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bias, weight = shared.value.bias, WordWeights(shared.value.weights).__getitem__
        for texts in batches:
            rows = (score_text(text.as_py() or "", bias, weight) for text in texts)
            yield pa.array([{"score": s, "sentences": found} for s, found in rows], kind)

    return score
