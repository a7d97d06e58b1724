r"""Rules for text quality, within a text and across the documents of a host.

Within a text: too few words, or too many words in repeated passages. Across
documents: lines that very many documents of one host share are boilerplate;
without them, a document that has lost more than half of its words is depleted
and rejected. The first document with a line keeps it, so no text is lost
altogether.

All steps are column expressions and joins. Lines meet as 64-bit hashes, and
counts are summed in each task before they are shuffled.

Edge cases: NULL and wordless texts have no words and fail for that; a NULL
host is a host of its own; repeated rows count as documents of their own and are
judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.chat_format import let
from shelfmark.llm.frames import unused_name

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
LINE_DOCUMENTS = 50  # documents of one host that may share a line
LEAST_LEFT = 0.5  # share of the words that other lines must hold

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur more than once.

    Windows are compared by hash. Only texts in which some hash repeats sort
    their windows, to find the repeated ones next to each other; the words they
    cover follow from the distances between their starts.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.when(F.size(h) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda k: F.xxhash64(F.slice(h, k, WINDOW)))).otherwise(F.array().cast("array<bigint>")))

    def covered(found: Column) -> Column:
        dealt = F.array_sort(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        starts = let(dealt, lambda d: F.array_sort(F.transform(F.filter(d, lambda x, k: F.coalesce(
            x["h"] == F.get(d, k + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(d, k - 1)["h"], F.lit(False))), lambda x: x["k"])))
        steps = let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def normal_line(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, SPACE, " ")))


def line_words(text: Column, host: Column) -> Column:
    """(line, n) of each distinct line of a text: its hash within the host, and the words of all its occurrences.

    Equal lines are sorted next to each other, so that long texts take no quadratic work.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), normal_line), lambda x: x != "")
    dealt = F.sort_array(F.transform(lines, lambda x: F.struct(F.xxhash64(host, x).alias("line"), F.size(F.split(x, " ")).cast("long").alias("n"))))

    def summed(rows: Column) -> Column:
        firsts = F.filter(F.transform(rows, lambda x, k: F.struct(x["line"].alias("line"), x["n"].alias("n"), k.alias("k"))),
                          lambda x, k: ~x["line"].eqNullSafe(F.get(rows, k - 1)["line"]))
        return let(firsts, lambda f: F.transform(f, lambda x, k: F.struct(
            x["line"].alias("line"), (x["n"] * (F.coalesce(F.get(f, k + 1)["k"], F.size(rows)) - x["k"])).alias("n"))))

    return let(dealt, summed)


def boilerplate(docs: DataFrame, key: str, text: str, host: str, most: int) -> DataFrame:
    """(_id, _digest, n_lost, lost): words and hashes of a document's lines that more than ``most`` documents of its host share.

    Rows with equal id, text and host are one here, and lose their lines once.
    """
    lines = docs.select(F.struct(F.col(key).alias("_id"), F.xxhash64(text, host).alias("_digest")).alias("doc"),
                        F.explode(line_words(F.col(text), F.col(host))).alias("of")).select("doc", "of.line", "of.n")
    shared = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.min("doc").alias("first")).where(F.col("docs") > most)
    # Dealing the shared lines out anew leaves a plain shuffle on both sides of the join, so that a very common line can be split.
    lost = lines.join(shared.select("line", "first").repartition("first", "line"), "line").where(F.col("doc") != F.col("first"))
    return lost.groupBy("doc").agg(F.collect_set(F.struct("line", "n")).alias("lost")).select(
        "doc.*", F.aggregate("lost", F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("n_lost"), F.col("lost.line").alias("lost"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


def enough_left(n_words: Column, n_lost: Column) -> Column:
    return n_words - n_lost >= LEAST_LEFT * n_words


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most: int = LINE_DOCUMENTS) -> DataFrame:
    """(key, measures, n_lost, base_failed, kept) for every row."""
    lost = boilerplate(docs, key, text, host, most).select("_id", "_digest", "n_lost")
    measured = docs.select(F.col(key), F.xxhash64(text, host).alias("_own"), text_measures(F.col(text)).alias("m")).select(key, "_own", "m.*")
    joined = measured.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))).join(
        lost, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")), "left")
    n_lost = F.coalesce("n_lost", F.lit(0))
    return joined.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & enough_left(F.col("n_words"), n_lost)).alias("kept"), n_lost.alias("n_lost"))


def clean(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", most: int = LINE_DOCUMENTS) -> DataFrame:
    """The rows that ``judge`` keeps, without the lines that many documents of their host share."""
    measures, columns = unused_name(docs, "measures"), docs.columns
    names = [unused_name(docs, name) for name in ("lost_id", "lost_digest", "n_lost", "lost")]
    lost_id, lost_digest, n_lost, lost = map(F.col, names)
    rows = docs.join(boilerplate(docs, key, text, host, most).toDF(*names),
                     F.col(key).eqNullSafe(lost_id) & (F.xxhash64(text, host) == lost_digest), "left")
    found = F.col(measures)
    kept = rows.withColumn(measures, text_measures(F.col(text))).where(
        ~base_failed(found["n_words"], found["n_repeat_words"]) & enough_left(found["n_words"], F.coalesce(n_lost, F.lit(0))))
    own = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(lost, F.xxhash64(F.col(host), normal_line(x))))
    return kept.withColumn(text, F.when(lost.isNull(), F.col(text)).otherwise(F.array_join(own, "\n"))).select(*columns)
