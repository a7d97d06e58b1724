"""Quality measures and shared lines against plain counting."""

import random
import re

from shelfmark.llm import quality_rules as q


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for k in range(len(words) - 7):
        at.setdefault(tuple(words[k:k + 8]), []).append(k)
    repeated = {k + d for starts in at.values() if len(starts) > 1 for k in starts for d in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark):
    random.seed(3)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a " * 30, "é\xa0😀 x\x0by\n\n#$%\n#$%"]
    texts += ["".join(random.choice(["a", "b", "longer"]) + random.choice([" ", " ", "\n", "  "]) for _ in range(random.randint(5, 60)))
              for _ in range(150)]
    texts.append(" ".join(f"w{k % 900}" for k in range(20_000)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = rows.select("doc_id", q.text_measures(q.F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in out} == {k: plain(t) for k, t in enumerate(texts)}


def test_odd_rows(spark):
    shared = " ".join(f"menu{k}" for k in range(30))
    own = " ".join(f"text{k}" for k in range(40))
    rows = [(k, f"{shared}\nonly {k}", "a", 0) for k in range(5)]
    rows += [(10, f" {shared.upper()} \n{own} ten", "a", 0), (11, shared, "b", 0), (12, None, None, 0), (None, own, None, 0), (13, "too short", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, line int")
    out = {r.doc_id: (r.base_failed, r.kept) for r in q.judge(docs, most=3).collect()}
    lost = dict.fromkeys(range(1, 5), (False, False))
    assert out == lost | {0: (False, True), 10: (False, True), 11: (False, True), 12: (True, False), None: (False, True), 13: (True, False)}
    assert q.judge(docs.limit(0)).count() == 0


def test_depleted_documents(spark):
    shared = " ".join(f"menu{k}" for k in range(30))
    docs = spark.createDataFrame([(k, f"{shared}\nonly{k}", "a") for k in range(6)], "doc_id int, text string, source string")
    assert {r.doc_id for r in q.judge(docs, most=5).collect() if r.kept} == {0}
    assert q.judge(docs, most=6).where("kept").count() == 6


def test_shared_lines_are_removed(spark):
    own = ["\n\n".join(" ".join(f"doc{k}line{i}word{j}" for j in range(15)) for i in range(3)) for k in range(6)]
    rows = [(k, f"Home  Menu\n{own[k]}\nhome menu ", "a", k) for k in range(5)]
    rows += [(7, f"home menu\n{own[5]}", "b", 0), (8, None, "a", 0), (9, "home menu", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lost int")
    out = q.clean(docs, most=3)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {k: own[k] for k in range(1, 5)} | {0: rows[0][1], 7: rows[5][1]}
    assert q.clean(docs.limit(0)).count() == 0


def test_every_occurrence_of_a_shared_line_is_lost_once_a_row(spark):
    often = ["\n".join(f"Read more here\nown{k}x{i} text{k}x{i}" for i in range(10)) for k in range(5)]
    menu = "home news about contact"
    copied = menu + "\n" + " ".join(f"copy{j}" for j in range(36))
    rows = [(k, text, "a") for k, text in enumerate(often)] + [(k, f"{menu}\n" + " ".join(f"d{k}w{j}" for j in range(36)), "b") for k in range(10, 15)]
    rows += [(20, copied, "b")] * 6
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    out = {(r.doc_id, r.n_words, r.n_lost, r.kept) for r in q.judge(docs, most=3).collect()}
    assert out == {(0, 50, 0, True), (10, 40, 0, True), (20, 40, 4, True)} | {(k, 50, 30, False) for k in range(1, 5)} | {
        (k, 40, 4, True) for k in range(11, 15)}
    assert sorted(r.doc_id for r in q.clean(docs, most=3).collect()) == [0, *range(10, 15), *[20] * 6]
