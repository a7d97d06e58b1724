"""Held-out accuracy of the toxicity and quality models on made-up texts."""

import random

from shelfmark.llm import quality_model, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ra", "se", "no", "vi") for c in ("", "n", "s", "ta")]
INSULTS = ["grobble", "snarkoid"]  # made up


def sentence(size=9):
    return " ".join(random.choices(WORDS, k=size)).capitalize()


def toxic_rows(count):
    rows = []
    for k in range(count):
        parts = [sentence() for _ in range(6)]
        if k % 3 == 0:
            parts[k % 6] += " " + random.choice(INSULTS) + " you"
        rows.append((k, ". ".join(parts), int(k % 3 == 0)))
    return rows


def test_toxicity_and_offending_sentence(spark):
    random.seed(4)
    rows = toxic_rows(600) + [(1000, None, 0), (1001, "", 1), (1002, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train(docs.drop("toxic"), labels.where("doc_id < 400 or doc_id >= 1000"))
    out = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.scorer(spark, model)("text").alias("s")).collect()}
    held = [r for r in rows if 400 <= r[0] < 600]
    assert sum((out[k].score >= 0.5) == bool(y) for k, _, y in held) >= 0.97 * len(held)
    for k, text, y in held:
        if y and out[k].sentences:
            assert any(word in text[s.start:s.end] for s in out[k].sentences for word in INSULTS)
    assert out[1000].score == out[1001].score == 0
    nothing = toxicity.train(docs, labels.limit(0))
    assert docs.select(toxicity.scorer(spark, nothing)("text")["score"].alias("s")).where("s <> 0").count() == 0


def test_quality_from_positives_and_unlabelled(spark):
    random.seed(5)
    junk = ["!! ".join(x.upper() for x in random.choices(WORDS, k=30)) for _ in range(100)] + ["ka " * 60] * 100
    rows = [(k, ". ".join(sentence() for _ in range(8)), 1) for k in range(600)] + [(1000 + k, t, 0) for k, t in enumerate(junk)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id int, text string, quality int").withColumn("x", quality_model.F.lit(1))
    model = quality_model.train(docs, docs.where("quality = 1 and doc_id < 300"), docs, 0.75)
    out = {r.doc_id: r.s for r in docs.select("doc_id", quality_model.scorer(model)("text").alias("s")).collect()}
    assert sum((out[k] >= 0.7) == bool(y) for k, _, y in rows if k >= 300) >= 0.97 * (len(rows) - 300)
    assert 0 <= out[5000] == out[5001] <= 1
    nothing = quality_model.train(docs, docs.limit(0), docs, 0.75)
    assert abs(nothing.score(quality_model.np.zeros((1, 14)))[0] - 0.75) < 1e-6


def test_long_texts_are_read_in_windows(monkeypatch):
    text = "One two two THREE 4.\n" * 50
    whole = quality_model.make_up(text)
    monkeypatch.setattr(quality_model, "WINDOW_BYTES", 21)
    assert quality_model.make_up(text) == whole
