"""Token ids against the tiktoken library, and round trips through decoding."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
RANKS = bpe.read_ranks(PATH)
REFERENCE = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
OWN = bpe.Encoder(RANKS)


def ids(text):
    return list(memoryview(OWN.encode(text)).cast("i"))


@settings(max_examples=400, deadline=None)
@given(st.text() | st.text("abeinrst' \n,é漢😀", max_size=80) | st.text("aeh", max_size=60))
def test_ids_equal_plain_merging(text):
    assert ids(text) == REFERENCE.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" * 5000, " " * 3000 + "x", "ab" * 999, "<|endoftext|>", "it's\n\n  we'll \t", "́" * 50])
def test_runs_and_special_strings(text):
    assert ids(text) == REFERENCE.encode_ordinary(text)


def test_windows_do_not_change_pieces(monkeypatch):
    text = "Some  words, in\n\n a row 12 345 — l'été.  " * 20
    monkeypatch.setattr(bpe, "WINDOW_CHARS", 7)
    assert ids(text) == REFERENCE.encode_ordinary(text)


@given(st.binary(max_size=40), st.integers(1, 5))
def test_stream_decoding_equals_whole_decoding(data, step):
    stream = bpe.Utf8Stream()
    parts = [stream.feed(data[k:k + step]) for k in range(0, len(data), step)]
    assert "".join(parts) + stream.close() == data.decode("utf-8", "replace")


def test_columns_round_trip(spark):
    texts = ["héllo wörld 😀", "", None, "x " * 40_000, "same", "same"]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, ids string")
    encode, decode = bpe.encoder(spark, PATH), bpe.decoder(spark, PATH)
    out = rows.select("doc_id", encode("text").alias("t")).select("doc_id", "t", decode("t").alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in out] == [t or "" for t in texts]
    both = rows.select("doc_id", bpe.round_tripper(spark, PATH)("text").alias("r")).orderBy("doc_id").collect()
    assert [(r.r.ids, r.r.decoded) for r in both] == [(r.t, r.back) for r in out]
    assert out[0].t == REFERENCE.encode_ordinary(texts[0])
    assert rows.where(F.lit(False)).select(encode("text")).count() == 0
