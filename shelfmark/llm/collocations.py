"""Phrases of a language whose words stand together more often than their parts would suggest.

Frequent words get ids by rank, so that frequent pairs lie in few tiles of the
table of all pairs. In a well-filled tile, pairs are counted by direct address;
those of sparse tiles are sorted and counted by run. Frequent pairs are ranked in
turn and stand for their place in the text, and the next count of neighbouring
pairs gives phrases one word longer. A phrase is only counted where both phrases
that are one word shorter are frequent, which loses none.

Texts are held as chunks of word numbers, each chunk with its own list of words.
Only these lists meet the ranks of the whole corpus, in joins, so neither a
vocabulary nor a table of pairs has to fit into a task. A chunk lists a pair once,
however common it is, and pairs are totalled in buckets whose number grows with
the corpus.

Words are compared with A-Z in lower case. Phrases don't reach over punctuation,
line ends or the end of a text.

Edge cases: NULL and empty texts have no words; a NULL language is ``und``;
repeated documents count each; a table without frequent phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.ids import dense_index
from shelfmark.llm.frames import bound_batches, pack_deltas, unpack_deltas
from shelfmark.session import WrittenTables

LONGEST = 4  # words of a phrase
AT_LEAST = 30  # occurrences of a phrase
BEST = 2000  # phrases of a language
SCALE = 2_000_000
COVERED = 80  # per cent of a phrase's occurrences inside one longer phrase from which it is left out
UNKNOWN = "und"
BREAKS = b",;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(BREAKS))
CHUNK_WORDS = 1 << 21
WINDOW_BYTES = 1 << 22
TILE = 512  # ids on either side of a tile
FILLED = TILE * TILE // 16  # pairs from which a tile is counted by direct address
BUCKET_WORDS = 1 << 21  # words of the corpus for each bucket of pairs
LOW = 0xFFFFFFFF


class Numbers(dict):
    """Numbers for words, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int32).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def numbered(data: bytes, numbers: Numbers) -> Iterator[np.ndarray]:
    """The words' numbers, 0 for a break; in windows, so that a long text needs little memory."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + WINDOW_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].replace(b".", b" . ").split()
        yield np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        start = end


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, counts, place): the different pairs ``a << 32 | b``, how often each occurs, and which one each input is."""
    tiles, tile, filled = np.unique(a // TILE << 32 | b // TILE, return_inverse=True, return_counts=True)
    place, pairs, counts, known = np.empty(len(a), np.int64), [], [], 0

    def add(at: np.ndarray, found: np.ndarray, n: np.ndarray, which: np.ndarray) -> None:
        nonlocal known
        place[at] = known + which
        pairs.append(found)
        counts.append(n)
        known += len(found)

    dense = np.flatnonzero(filled >= FILLED)
    for k in dense:
        at = np.flatnonzero(tile == k)
        cells = a[at] % TILE * TILE + b[at] % TILE
        n = np.bincount(cells, minlength=TILE * TILE)
        found = np.flatnonzero(n)
        first = (tiles[k] >> 32) * TILE + found // TILE << 32
        add(at, first | (tiles[k] & LOW) * TILE + found % TILE, n[found], (np.cumsum(n > 0) - 1)[cells])
    at = np.flatnonzero(filled[tile] < FILLED)
    found, which, n = np.unique(a[at] << 32 | b[at], return_inverse=True, return_counts=True)
    add(at, found, n, which)
    return np.concatenate(pairs), np.concatenate(counts), place


def words_of(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """Chunks (lang, n_words, places, words, counts): ``places`` numbers the words of texts, 0 for a break."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        size = 0

        def chunks() -> pa.RecordBatch:
            rows = []
            for name, (numbers, parts) in held.items():
                places = np.concatenate(parts)
                counts = np.bincount(places, minlength=len(numbers))
                rows.append((name, int(counts[1:].sum()), pack(places), pa.array(list(numbers), pa.binary()).cast(pa.string())[1:].to_pylist(), counts[1:]))
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows, strict=True), (pa.string(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())), strict=True)],
                ["lang", "n_words", "places", "words", "counts"])

        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for name, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                texts.setdefault(name, []).append(text.encode())
            for name, parts in texts.items():
                numbers, places = held.setdefault(name, (Numbers({b".": 0}), []))
                for part in numbered(b".".join(parts).translate(PLAIN) + b".", numbers):
                    places.append(part)
                    size += len(part)
            if size >= CHUNK_WORDS:
                yield chunks()
                held, size = {}, 0
        if held:
            yield chunks()

    bound_batches(docs.sparkSession)
    return docs.where(F.col(text) != "").select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)), text).mapInArrow(
        read, "lang string, n_words long, places binary, words array<string>, counts array<long>")


def bucket_of(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return ((pairs >> 32) * 31 + (pairs & LOW)) % buckets


def neighbours(chunk: int, places: np.ndarray, id_of: np.ndarray, buckets: int) -> pa.Table:
    """The next chunk: pairs of neighbours in place of words, or of phrases that share all but one word.

    Its pairs are numbered bucket by bucket.
    """
    found = id_of[places]
    at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
    if not len(at):
        return PAIR_CHUNK.empty_table()
    pairs, counts, place = count_pairs(found[at], found[at + 1])
    order = np.lexsort((pairs, bucket_of(pairs, buckets)))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(1, len(order) + 1)
    after = np.zeros(len(places), np.int64)
    after[at] = number[place]
    after = after[(after > 0) | np.concatenate([[False], after[:-1] > 0])]  # one break between runs is enough
    return pa.table([[chunk], [pack(after)], [pack_deltas(pairs[order])], [pack(counts[order])]], schema=PAIR_CHUNK)


def ranked(frequent: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, n, id), the most frequent first."""
    return dense_index(frequent, [F.desc("n"), *keys], "id")


def word_pairs(chunks: DataFrame, frequent: DataFrame, symbols: DataFrame, buckets: int) -> DataFrame:
    """Chunks of pairs of frequent words."""

    def follow(chunk: pa.Table, ids: pa.Table) -> pa.Table:
        places = unpack(chunk["places"][0].as_py())
        id_of = np.full(places.max() + 1, -1, np.int64)
        id_of[ids["place"].to_numpy()] = ids["id"].to_numpy()
        return neighbours(chunk["chunk"][0].as_py(), places, id_of, buckets)

    # The frequent words are few beside all that the chunks list, so these needn't be sorted.
    ids = symbols.join(frequent.select("lang", "word", "id").hint("shuffle_hash"), ["lang", "word"]).select(F.col("chunk").alias("of"), "place", "id")
    return chunks.select("chunk", "places").groupBy("chunk").cogroup(ids.groupBy("of")).applyInArrow(follow, PAIR_COLUMNS)


def runs_of(chunks: DataFrame, buckets: int) -> DataFrame:
    """(bucket, chunk, pairs, counts): each chunk's pairs, cut by bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, counts in zip(*batch.to_pydict().values(), strict=True):
                pairs, counts = unpack_deltas(pairs), unpack(counts)
                found, starts = np.unique(bucket_of(pairs, buckets), return_index=True)
                parts = [slice(a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([chunk] * len(found)), pa.array([pack_deltas(pairs[x]) for x in parts]),
                                                  pa.array([pack(counts[x]) for x in parts])], ["bucket", "chunk", "pairs", "counts"])

    return chunks.select("chunk", "pairs", "counts").mapInArrow(deal, "bucket long, chunk long, pairs binary, counts binary")


def frequent_pairs(runs: DataFrame, at_least: int) -> DataFrame:
    """(pair, n) of the pairs that all chunks together hold often enough."""

    def total(bucket: pa.Table) -> pa.Table:
        pairs = np.concatenate([unpack_deltas(x) for x in bucket["pairs"].to_pylist()])
        counts = np.concatenate([unpack(x) for x in bucket["counts"].to_pylist()])
        order = np.argsort(pairs)
        pairs, starts = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
        return pa.table([pairs[counts >= at_least], counts[counts >= at_least]], ["pair", "n"])

    return runs.select("bucket", "pairs", "counts").groupBy("bucket").applyInArrow(total, "pair long, n long")


def longer_pairs(chunks: DataFrame, runs: DataFrame, frequent: DataFrame, buckets: int) -> DataFrame:
    """Chunks of pairs of frequent pairs."""

    def look_up(bucket: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, ids = known["pair"].to_numpy(), known["id"].to_numpy()

        def ids_of(asked: np.ndarray) -> np.ndarray:
            at = np.searchsorted(pairs, asked)
            return np.where(np.append(pairs, -1)[at] == asked, np.append(ids, -1)[at], -1)

        return pa.table([bucket["chunk"], bucket["bucket"], pa.array([pack(ids_of(unpack_deltas(x))) for x in bucket["pairs"].to_pylist()], pa.binary())],
                        ["of", "bucket", "ids"])

    def follow(chunk: pa.Table, ids: pa.Table) -> pa.Table:
        id_of = np.concatenate([[-1], *map(unpack, ids.sort_by("bucket")["ids"].to_pylist())]).astype(np.int64)
        return neighbours(chunk["chunk"][0].as_py(), unpack(chunk["places"][0].as_py()), id_of, buckets)

    home = (F.shiftright("pair", 32) * 31 + F.col("pair").bitwiseAND(LOW)) % buckets
    ids = runs.select("bucket", "chunk", "pairs").groupBy("bucket").cogroup(frequent.select(home.alias("home"), "pair", "id").groupBy("home")).applyInArrow(
        look_up, "of long, bucket long, ids binary")
    return chunks.select("chunk", "places").groupBy("chunk").cogroup(ids.groupBy("of")).applyInArrow(follow, PAIR_COLUMNS)


PAIR_CHUNK = pa.schema([("chunk", pa.int64()), ("places", pa.binary()), ("pairs", pa.binary()), ("counts", pa.binary())])
PAIR_COLUMNS = "chunk long, places binary, pairs binary, counts binary"


def phrase_counts(chunks: DataFrame, tables: WrittenTables, longest: int, at_least: int) -> DataFrame:
    """(lang, words, n) of every frequent word and phrase."""
    buckets = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS
    symbols = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select(
        "chunk", (F.col("place") + 1).alias("place"), "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    frequent = ranked(symbols.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least), ["lang", "word"])
    phrases = tables.write(frequent.select("id", "lang", F.array("word").alias("words"), "n"))
    found, runs = phrases, None
    levels = WrittenTables(chunks.sparkSession, "phrase-chunks")
    for _ in range(longest - 1):
        chunks = levels.write(longer_pairs(chunks, runs, frequent, buckets) if runs else word_pairs(chunks, frequent, symbols, buckets))
        levels.drop_all_but_last()
        runs = runs_of(chunks, buckets)
        frequent = ranked(frequent_pairs(runs, at_least), ["pair"])
        last = phrases.select(F.col("id").alias("b"), F.element_at("words", -1).alias("last"))
        pairs = frequent.select("id", "n", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(LOW).alias("b"))
        phrases = tables.write(pairs.join(phrases.select(F.col("id").alias("a"), "lang", "words"), "a").join(last, "b").select(
            "id", "lang", F.concat("words", F.array("last")).alias("words"), "n"))
        found = found.unionByName(phrases)
    return found.select("lang", "words", "n")


def exact(count: str) -> Column:
    """A count whose products don't overflow."""
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = LONGEST, at_least: int = AT_LEAST,
                 best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    bind least, ``n`` all words of the language. The score is ``SCALE * a / (l + r)``,
    rounded down. Phrases that mostly occur inside one longer phrase are left out.
    """
    tables = WrittenTables(docs.sparkSession, "collocations")
    chunks = tables.write(words_of(docs, lang, text).withColumn("chunk", F.monotonically_increasing_id()))
    sizes = tables.write(chunks.groupBy("lang").agg(F.sum("n_words").alias("n")))  # a row for each language
    counts = phrase_counts(chunks, tables, longest, at_least)
    long = counts.where(F.size("words") > 1)
    part = counts.select("lang", "words", "n")
    cuts = long.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", 1, F.col("k")).alias("left"), F.expr("slice(words, k + 1, size(words) - k)").alias("right"))
    scored = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]).withColumns(
        {"whole": exact("a") * SCALE, "parts": exact("l") + exact("r")})
    weakest = scored.groupBy("lang", "words").agg(F.min(F.struct(F.expr("whole div parts").alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = long.where(F.size("words") > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "n", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), at -> slice(words, at, size))")).alias("words"))
    longer = inner.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    alone = weakest.select("lang", "words", "cut.*").join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * COVERED))
    phrases = alone.select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return phrases.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
