"""Verdicts by rule and through aliases."""

from shelfmark.llm import url_filter as u

RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("com", "/", "block")]


def test_rules_and_aliases(spark):
    pages = [
        (1, "http://a.ORG/p?q#f", None, "allow"), (2, "https://w.bad.org/xy", None, "block"), (3, "http://notbad.org/x", None, "allow"),
        (4, "http://a.net/1", '<link href="http://b.com/1" rel="canonical">', "block"),
        (5, "http://a.net/2", None, "block"), (6, "http://a.net/3", None, "allow"), (7, None, None, "allow"), (8, "no address", None, "allow"),
        (9, "http://a.net/4", '<META http-equiv="refresh" content="0; url=http://w.com/">', "allow"), (9, "http://a.net/4", None, "allow"),
        (10, "http://org", None, "allow"), (11, "http://w.com/", None, "block")]
    df = spark.createDataFrame([p[:3] for p in pages], "page_id int, url string, html string").selectExpr("*", "1 rule", "2 verdict", "3 label")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    redirects = spark.createDataFrame([("http://a.net/2", "http://a.net/1"), (None, "http://b.com/1"), ("http://a.net/4", "http://a.org/ok")], "a string, b string")
    out = u.judge(df, rules, redirects.unionByName(u.declared_links(df))).collect()
    assert sorted((r.page_id, r.verdict) for r in out) == sorted((p[0], p[3]) for p in pages)
    by_id = {r.page_id: r for r in out}
    assert tuple(by_id[1]) == (1, "a.org", "/p", "org/", "allow")
    assert by_id[2].rule == "bad.org/x"
    assert tuple(by_id[7])[1:4] == tuple(by_id[8])[1:4] == ("", "", None)
    assert u.judge(df.limit(0), rules, redirects.limit(0)).count() == 0


def test_relative_targets(spark):
    base = "http://h.org/a/b?q=1#f"
    cases = {"/x/1": "http://h.org/x/1", "c": "http://h.org/a/c", "../c?z#y": "http://h.org/c?z#y", "./": "http://h.org/a/", "../../..": "http://h.org/",
             "//o.org/c": "http://o.org/c", "?p=2": "http://h.org/a/b?p=2", "#top": "http://h.org/a/b?q=1#top", "https://o.org/../x": "https://o.org/../x",
             "about:blank": None}
    rows = [(base, target, to) for target, to in cases.items()] + [("http://h.org", "c", "http://h.org/c"), ("no address", "/c", None), (None, "/c", None)]
    df = spark.createDataFrame(rows, "base string, target string, expected string")
    assert [r.got for r in df.select(u.resolve(u.F.col("base"), u.F.col("target")).alias("got")).collect()] == [r[2] for r in rows]


def test_relative_links_join_pages_of_one_host_only(spark):
    home, moved = '<link rel="canonical" href="/">', '<link rel="canonical" href="/a/1">'
    pages = spark.createDataFrame([
        (1, "http://bad.com/p", home, "block"), (2, "http://a.net/p", home, "allow"), (3, "http://b.net/old", moved, "block"),
        (4, "http://b.net/a/1", None, "block"), (5, "http://c.net/x", '<base href="http://b.net/a/">\n<link rel="canonical" href="1">', "block")],
        "page_id int, url string, html string, expected string")
    rules = spark.createDataFrame([("com", "/", "block"), ("b.net", "/a/", "block")], "host string, path string, verdict string")
    out = {r.page_id: r.verdict for r in u.judge(pages, rules, u.declared_links(pages)).collect()}
    assert out == {r.page_id: r.expected for r in pages.collect()}
