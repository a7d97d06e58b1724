"""Secret rules and the character models. All credentials here are made up."""

import random
import string

from shelfmark.llm import secret_scan as s

KEY = "AKIA" + "Z9" * 8
HEX = "0123456789abcdef" * 2
WORDS = "the of entionable thinking overstandingness counterrevolutionaries".split()


def test_rules():
    text = f"é password = 'hunter2hunter2' {KEY} x{HEX}0 TOKEN:short api-key=12345678 token: token: abcdefgh AKIASHORT ſecret=12345678"
    found = [(s.KINDS[k], text[a:b]) for a, k, b, _ in s.rule_spans(text)]
    assert found == [("assign", "password = 'hunter2hunter2"), ("access", KEY), ("hex", HEX + "0")]
    assert s.rule_spans(f"secret={HEX}") == [(0, 0, 39, HEX), (7, 2, 39, HEX)]


def random_key(size=40):
    return "".join(random.choices(string.ascii_letters + string.digits, k=size))


def test_model_finds_unnamed_secrets(spark):
    random.seed(2)
    rows = [(k, " ".join(random.choices(WORDS, k=50)) + f" token={random_key()}", 1) for k in range(200)] + [(500, None, 1), (501, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans int")
    model = s.train(docs)
    hidden = random_key()
    text = f"counterrevolutionaries said {hidden} and overstandingness"
    tests = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    out = {r.id: r for r in tests.select("id", s.scanner(spark, model)("text").alias("found"), s.masker(spark, model)("text").alias("clean")).collect()}
    assert [(x.kind, text[x.start:x.end]) for x in out[1].found] == [("random", hidden)]
    assert (out[1].clean, out[2].clean, out[3].clean) == (text.replace(hidden, s.MASK), None, "")
    assert out[2].found == out[3].found == []
    assert s.train(docs.limit(0)).score("abc") == 0


def test_names_and_paths_are_no_secrets(spark, small_dir):
    """Trained on real prose; the names and keys are made up for the test."""
    random.seed(3)
    model = s.train(spark.read.parquet(f"{small_dir}/documents.parquet"))
    names = """https/example/category/electronics-and-computers HttpServletRequestWrapperFactoryBean abcdefghijklmnopqrstuvwxyz
        ABCDEFGHIJKLMNOPQRSTUVWXYZ AbstractSingletonProxyFactoryBean src/main/java/com/example/Application report-2024-01-15-final_version
        IMG_20240115_123456 MAX_CONNECTION_POOL_SIZE kubernetes-cluster-production-eu-west-1 123456789012345678 ====================""".split()
    assert [name for name in names if s.find_secrets(name, model)] == []
    for size in (20, 40):
        found = sum(bool(s.find_secrets(random_key(size), model)) for _ in range(500))
        assert found >= 0.97 * 500
