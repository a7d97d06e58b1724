import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfmark.llm import collocations
from tests.conftest import rows_of

COLUMNS = "doc_id long, lang string, text string, phrase string"
LOWER = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}


def expected(rows, at_least, best):
    """The same by counting every phrase in memory."""
    seen, size, result = Counter(), Counter(), []
    for _, lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            size[lang or "und"] += len(words)
            seen.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in seen.items() if len(key[1]) > 1 and n >= at_least}
    for (lang, words), a in frequent.items():
        inside = [n for (other, longer), n in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if all(100 * n < 80 * a for n in inside):
            score, k = min((2_000_000 * a // (seen[lang, words[:k]] + seen[lang, words[k:]]), k) for k in range(1, len(words)))
            result.append((lang, -score, -a, " ".join(words), seen[lang, words[:k]], seen[lang, words[k:]]))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= best:
            yield lang, ranks[lang], phrase, -a, left, right, size[lang], -score


def test_phrases_match_a_count_of_every_phrase(spark):
    rng = random.Random(1)
    words = ["new", "York", "city", "of", "the", "river", "Ünder", "b.c", "x;y", "tea,", "\tand", "no\nbreak"]
    rows = [(i % 50, rng.choice(["en", "de", None]), " ".join(rng.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1, 1], k=rng.randint(0, 60))), "taken name")
            for i in range(300)] + [(1, "en", None, None), (None, "en", "", None), (2, "en", "New York city " * 500, None)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    assert rows_of(collocations.collocations(docs, best=25)) == sorted(expected(rows, 30, 25))


def test_counts_do_not_depend_on_how_words_fall_into_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 4)
    monkeypatch.setattr(collocations, "FILLED", 3)
    rng = np.random.default_rng(1)
    a, b = (rng.geometric(0.1, 2000) for _ in range(2))
    pairs, counts, place = collocations.count_pairs(a, b)
    assert (pairs[place] == a << 32 | b).all()
    assert dict(zip(pairs.tolist(), counts.tolist(), strict=True)) == Counter((a << 32 | b).tolist())


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(F.lit(9_000_000_000_000_000_001).alias("a"), F.lit(9_000_000_000_000_000_003).alias("l"))
    score = row.withColumns({"whole": collocations.exact("a") * collocations.SCALE, "parts": collocations.exact("a") + collocations.exact("l")})
    assert score.selectExpr("whole div parts").first()[0] == 2_000_000 * 9_000_000_000_000_000_001 // 18_000_000_000_000_000_004


def test_a_table_without_texts_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
