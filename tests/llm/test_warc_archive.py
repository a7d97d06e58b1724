"""The archive restores every record and stores equal payloads once."""

import hashlib
import re

from shelfmark.llm import warc_archive as w


def test_archive_round_trip(spark, tmp_path):
    long, small = "é" * 500, "s" * 999
    rows = [(1, "http://a/1", long), (5, "http://a/5", long), (3, "http://a\r\nX: 3", long), (5, "http://a/5", long), (7, None, None), (8, "u", ""),
            (9, "u", small), (10, "u", small), (None, "u", long), (11, "u", "t" * 1000)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 digest", "2 payload")
    w.write_archive(pages, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    back = w.read_archive(spark, f"{tmp_path}/archive").withColumn("type", w.header_field("WARC-Type")).withColumn(
        "to", w.header_field("WARC-Refers-To")).withColumn("bytes", w.warc_bytes()).collect()
    assert sorted((r.page_id or 0, bytes(r.payload).decode()) for r in back) == sorted((k or 0, t or "") for k, _, t in rows)
    assert {r.page_id for r in back if r.type == "revisit"} == {None, 1, 3}
    assert {r.to for r in back} == {None, "<urn:page:5>"}
    for r in back:
        assert hashlib.sha1(r.payload).hexdigest() in r.header
        own = b"" if r.type == "revisit" else bytes(r.payload)
        assert bytes(r.bytes) == r.header.encode() + own + b"\r\n\r\n"
        assert f"Content-Length: {len(own)}\r\n" in r.header
    w.write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert w.read_archive(spark, f"{tmp_path}/empty").count() == 0


def test_required_header_fields(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/1", "p" * 1000), (2, "http://a/2", "p" * 1000)], "page_id int, url string, html string")
    w.write_archive(pages, f"{tmp_path}/archive")
    rows = w.read_archive(spark, f"{tmp_path}/archive").select("page_id", *(w.header_field(f"WARC-{x}").alias(x) for x in ("Date", "Profile"))).collect()
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.Date) for r in rows)
    assert {r.page_id: r.Profile for r in rows} == {1: w.SAME_PAYLOAD, 2: None}
