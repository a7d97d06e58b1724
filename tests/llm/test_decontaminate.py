"""Benchmark passages against a plain search for every window."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import decontaminate as d

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def plain(items, words, window):
    hit, found = set(), set()
    for key, item in items:
        size = min(window, len(item))
        for s in range(len(item) - size + 1 if size else 0):
            for k in range(len(words) - size + 1):
                if words[k:k + size] == item[s:s + size]:
                    hit |= set(range(k, k + size))
                    found.add(key)
    return hit, found


@settings(max_examples=600, deadline=None)
@given(st.lists(WORDS, max_size=5), st.lists(st.sampled_from([b"a", b"b", b"c", b"x"]), max_size=30), st.integers(1, 5))
def test_automaton_equals_search(items, words, window):
    keyed = [(str(k), item) for k, item in enumerate(items)]
    runs, found = d.ItemAutomaton([(k, item, True) for k, item in keyed], window).find(words)
    assert ({k for a, b in runs for k in range(a, b)}, found) == plain(keyed, words, window)


ITEMS = [(1, "One two three four five six seven eight nine ten eleven."), (2, "Short item"), (None, "no id here"), (4, None), (5, "..."),
         (1, "One two three four five six seven eight nine ten eleven.")]
TEXTS = ["Start. ONE two, three four five six seven eight nine ten eleven! End of a text with many more words of its own in it.",
         "a short-item is here among other words", "clean text", "", None, "no id here", "clean text"]


@pytest.mark.parametrize("block_words", [3, 200_000])
def test_find_and_remove(spark, block_words):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "'x' found", "1 digest")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    rows = d.find_items(docs, items, found="hits", block_words=block_words).withColumn("n", d.hit_words(d.F.col("hits")))
    assert [(r.n, r.hits["items"]) for r in rows.orderBy("doc_id").collect()] == [
        (11, ["1"]), (2, ["2"]), (0, []), (0, []), (0, []), (3, []), (0, [])]
    left = d.remove_items(docs, items, block_words=block_words)
    assert left.columns == docs.columns
    assert [r.text for r in left.orderBy("doc_id").collect()] == [
        "Start. ! End of a text with many more words of its own in it.", "a  is here among other words", "clean text", "", None, "clean text"]
    assert d.find_items(docs, items.limit(0)).where("size(found.spans) > 0").count() == 0


@pytest.mark.parametrize("block_words", [15, 200_000])
def test_removal_does_not_depend_on_blocks(spark, block_words):
    def run(name, first, last):
        return " ".join(f"{name}{k}" for k in range(first, last + 1))

    items = [(1, run("w", 1, 15)), (2, run("w", 8, 22)), (3, run("x", 1, 15)), (4, run("y", 1, 15)), (5, run("z", 1, 12))]
    texts = [
        f"{run('own', 1, 30)} {run('w', 1, 22)} end",  # items overlap
        f"{run('x', 1, 15)} {run('own', 1, 20)} {run('y', 1, 15)}",  # 60% in all, 30% each
        f"{run('own', 1, 40)} {run('x', 1, 15)}, {run('y', 1, 15)} end",  # hits touch
        f"{run('own', 1, 30)} {run('z', 1, 6)} {run('x', 1, 15)} {run('z', 7, 12)}"]  # what is left would be an item
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id int, text string")
    left = d.remove_items(docs, spark.createDataFrame(items, "item_id int, text string"), block_words=block_words)
    assert {r.doc_id: r.text for r in left.collect()} == {
        0: f"{run('own', 1, 30)}  end", 2: f"{run('own', 1, 40)}  end",
        3: f"{run('own', 1, 30)} {run('z', 1, 6)}  {run('z', 7, 12)}", 4: f"{run('own', 1, 30)}  end"}
