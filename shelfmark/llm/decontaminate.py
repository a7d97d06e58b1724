"""Find and remove passages of benchmark items in training texts.

The items' normalised words form a generalised suffix automaton. A text's words
are streamed through it: the automaton's state always stands for the longest
run of item words that ends at the current word. Where the run holds a whole
window (``WINDOW`` consecutive words of an item, or a shorter item in full),
the window's words are hit and its items noted.

The items are a query set of their own and are held in blocks of bounded size:
each block is one automaton, broadcast and streamed against all texts. More
blocks mean more passes, not more memory.

Edge cases: NULL, empty and wordless texts have no words and no hits; items
without words are never found; items with a NULL id are found but not listed;
repeated rows are judged each on its own and alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmark.llm.frames import share, unused_name

WINDOW = 10
BLOCK_WORDS = 200_000  # item words in one automaton, some 100 MB in a worker
MAX_SHARE = 0.5  # texts with a larger share of hit words are dropped whole

#: ASCII letters are lower-cased; digits, letters and all non-ASCII characters make words.
WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<struct<start:int,end:int,first:int,last:int>>, items array<string>"
FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "first", "last")]))),
    ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items."""

    def __init__(self, items: list[tuple[str | None, list[bytes], bool]], window: int = WINDOW):
        """``items``: id, words, and whether the words are a whole item rather than a part of a long one."""
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.codes: dict[bytes, int] = {}
        ends = [self.insert([self.codes.setdefault(w, len(self.codes)) for w in words]) for _, words, _ in items]
        self.items: list[set[str] | None] = [None] * len(self.moves)  # of the windows that a state stands for
        self.short = [False] * len(self.moves)  # whether a state's longest run is a whole short item
        for (item, words, whole), end in zip(items, ends, strict=True):
            if whole and 0 < len(words) < window:
                self.short[end] = True
                self.note(end, item)
            state = size = 0
            for word in words:
                state, size = self.step(state, size, self.codes[word])
                if size >= window:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    size = min(size, self.length[state])
                    self.note(state, item)
        # The least run length at which a state reports something.
        self.report = [1 << 30] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            above = self.link[state]
            if self.short[above] or self.report[above] == 0:
                self.report[state] = 0
            elif self.length[state] >= window:
                self.report[state] = window
            elif self.short[state]:
                self.report[state] = self.length[state]

    def note(self, state: int, item: str | None) -> None:
        if self.items[state] is None:
            self.items[state] = set()
        if item is not None:
            self.items[state].add(item)

    def insert(self, codes: list[int]) -> int:
        """Add one item; returns the state of the whole item."""
        moves, link, length = self.moves, self.link, self.length
        last = 0
        for code in codes:
            at, new = last, None
            if code not in moves[last]:
                new = len(moves)
                moves.append({})
                length.append(length[last] + 1)
                link.append(0)
                while at >= 0 and code not in moves[at]:
                    moves[at][code] = new
                    at = link[at]
            if at >= 0:
                to = moves[at][code]
                if length[to] > length[at] + 1:
                    copy = len(moves)
                    moves.append(dict(moves[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = copy
                    while at >= 0 and moves[at].get(code) == to:
                        moves[at][code] = copy
                        at = link[at]
                    to = copy
                if new is None:
                    last = to
                    continue
                link[new] = to
            last = new
        return last

    def step(self, state: int, size: int, code: int) -> tuple[int, int]:
        """The state and length of the longest run after one more word."""
        while code not in self.moves[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            size = self.length[state]
        return self.moves[state][code], size + 1

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit words as [first, last + 1] runs, and the items found."""
        moves, report, step = self.moves, self.report, self.step
        runs: list[list[int]] = []
        items: set[str] = set()
        state = size = 0
        for k, code in enumerate(map(self.codes.get, words)):
            if code is None:
                state = size = 0
                continue
            to = moves[state].get(code)
            if to is None:
                state, size = step(state, size, code)
            else:
                state, size = to, size + 1
            if size >= report[state] and (width := self.collect(state, size, items)):
                first = k + 1 - width
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append([first, k + 1])
        return runs, items

    def collect(self, state: int, size: int, items: set[str]) -> int:
        """Add the items of all windows that end here; returns the longest window's length."""
        width = 0
        while state > 0:
            above = self.link[state]
            whole = self.short[state] and size >= self.length[state]
            if whole or self.length[above] < self.window <= min(size, self.length[state]):
                width = max(width, self.length[state] if whole else self.window)
                items |= self.items[state] or set()
            state, size = above, self.length[above]
        return width


def item_blocks(items: DataFrame, key: str, text: str, window: int, block_words: int) -> Iterator[list]:
    """Items row by row, grouped into blocks; parts of a long item overlap by a window less one word."""
    block, size = [], 0
    for row in items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).toLocalIterator():
        words = words_of(row.text)
        for start in range(0, max(len(words) - window + 1, min(len(words), 1)), block_words):
            part = words[start:start + block_words + window - 1]
            if block and size + len(part) > block_words:
                yield block
                block, size = [], 0
            block.append((row.key, part, len(part) == len(words)))
            size += len(part)
    yield block


def finder(spark: SparkSession, block: list, window: int = WINDOW) -> Callable[[Column | str], Column]:
    """A column function: text to its number of words, hit spans (characters and words) and found items."""
    shared = share(spark, ItemAutomaton(block, window))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value
        for texts in batches:
            out = []
            for text in map(pa.StringScalar.as_py, texts):
                words = words_of(text)
                runs, items = automaton.find(words)
                spans = []
                if runs:
                    ends = [m.span() for m in WORD.finditer(text)]
                    spans = [{"start": ends[a][0], "end": ends[b - 1][1], "first": a, "last": b} for a, b in runs]
                out.append({"n_words": len(words), "spans": spans, "items": sorted(items)})
            yield pa.array(out, FOUND_TYPE)

    return find


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               found: str = "found", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``found``: (n_words, spans, items) over all items.

    With one block of items this is a single pass without a shuffle. Further
    blocks each find their own hits, which are few; these are put together per
    text (by its 256-bit digest) and joined back.
    """
    spark = docs.sparkSession
    finds = [finder(spark, block, window) for block in item_blocks(items, item_key, item_text, window, block_words)]
    first = docs.withColumn(found, finds[0](F.col(text)))
    if len(finds) == 1:
        return first
    hits = None
    for find in finds[1:]:
        part = docs.select(F.sha2(text, 256).alias("digest"), find(F.col(text)).alias("more")).where("size(more.spans) > 0")
        hits = part if hits is None else hits.unionByName(part)
    hits = hits.select("digest", "more.spans", "more.items").distinct().groupBy("digest").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    digest, spans, more = (unused_name(first, x) for x in ("digest", "more_spans", "more_items"))
    joined = first.withColumn(digest, F.sha2(text, 256)).join(hits.toDF(digest, spans, more), digest, "left")
    both = F.struct(
        F.col(found)["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.concat(F.col(found)["spans"], F.coalesce(spans, F.array())))).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(F.col(found)["items"], F.coalesce(more, F.array())))).alias("items"))
    return joined.withColumn(found, both).select(*docs.columns, found)


def hit_words(found: Column) -> Column:
    """The number of words inside spans, which are sorted and may overlap."""
    total = F.aggregate(
        found["spans"], F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["last"] - F.greatest(s["first"], a["upto"]), F.lit(0))).alias("n"),
                              F.greatest(a["upto"], s["last"]).alias("upto")))
    return total["n"].cast("long")


def cut(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` less runs of its words, which are sorted; runs that overlap or touch go as one."""
    ends, parts, at, upto = [m.span() for m in WORD.finditer(text)], [], 0, -1
    for a, b in runs:
        if a > upto:
            parts.append(text[at:ends[a][0]])
        if b > upto:
            at, upto = ends[b - 1][1], b
    return "".join([*parts, text[at:]])


def remover(spark: SparkSession, block: list, window: int, max_share: float) -> Callable[[Column | str], Column]:
    """A column function: text to (kept, text), the text less its hits; not kept if they are over ``max_share`` of its words."""
    shared = share(spark, ItemAutomaton(block, window))

    def left(text: str | None) -> dict:
        words = words_of(text)
        runs, _ = shared.value.find(words)
        if sum(b - a for a, b in runs) > max_share * len(words):
            return {"kept": False, "text": None}
        return {"kept": True, "text": cut(text, runs) if runs else text}

    @F.arrow_udf("kept boolean, text string")
    def remove(texts: pa.Array) -> pa.Array:
        return pa.array(map(left, map(pa.StringScalar.as_py, texts)), pa.struct([("kept", pa.bool_()), ("text", pa.string())]))

    return remove


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts less their spans; NULL stays NULL."""
    rows = zip(map(pa.StringScalar.as_py, texts), map(pa.ListScalar.as_py, spans), strict=True)
    return pa.array([cut(text, [(s["first"], s["last"]) for s in found]) if found else text for text, found in rows], pa.string())


def remove_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                 max_share: float = MAX_SHARE, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the passages found, and without texts that consist of them by more than ``max_share``.

    One block of items is found and cut in a single step. Several blocks are
    all searched in the original texts, and their hits are judged and cut
    together, so the result does not depend on how items fall into blocks.
    """
    blocks = item_blocks(items, item_key, item_text, window, block_words)
    block = next(blocks)
    if next(blocks, None) is None:
        left = unused_name(docs, "left")
        return docs.withColumn(left, remover(docs.sparkSession, block, window, max_share)(text)).where(F.col(left)["kept"]).withColumn(
            text, F.col(left)["text"]).select(*docs.columns)
    found = unused_name(docs, "found")
    marked = find_items(docs, items, text, item_key, item_text, found, window, block_words)
    kept = marked.where(hit_words(F.col(found)) <= F.col(found)["n_words"] * max_share)
    return kept.withColumn(text, without_spans(text, F.col(found)["spans"])).select(*docs.columns)
