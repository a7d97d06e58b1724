"""How the tokens of two tokenizers line up, and which of their tokens mean the same text.

Byte offsets at which tokens of both sides end cut a text into groups. Every
token of one side is linked with every token of the other side in its group. A
pair of token ids counts as many documents as hold it linked; an id of the first
side is best rendered by the ids with which it has its highest count.

Counting works outside memory. Documents are aligned in blocks, and a block's
pairs, each with its number of documents, are dealt out by the first id's last
digits as sorted zstd runs. A task spills the runs of its ids to a local file and
merges them with a heap. Runs are sorted by the first id, then the second, so an
id's highest count is known when the merge leaves it. Then the counts go back to
the blocks, run by run. However common a pair is, a block sends it once.

The first tokenizer is byte-level BPE by a rank file and reads a space before the
text; the second is a SentencePiece model, which adds that space itself. Special
tokens are plain text.

Edge cases: a text that is NULL or empty, or that either side's tokens don't give
back byte by byte, has no tokens and only zeros. Repeated documents count each.
"""

from __future__ import annotations

import base64
import heapq
import os
import tempfile
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfmark.llm.frames import pack_deltas as pack
from shelfmark.llm.frames import share
from shelfmark.llm.frames import unpack_deltas as unpack
from shelfmark.session import written

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_RECORDS = 1 << 21  # pairs of documents that are held and sent together
PARTS = 1024  # by the first id's remainder
FRAME_RECORDS = 1 << 12  # records of a run that are decoded at a time
FAN_IN = 512  # runs that are merged at a time
CROWDED = 4096  # links of a group from which its repeated ids are counted first


class Tokenizers:
    def __init__(self, ranks: bytes, pieces: bytes):
        self.first_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks={t: k for k, t in self.first_bytes.items()}, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.second.vocab_size()
        self.second_bytes = [bytes([int(self.second.id_to_piece(k)[1:-1], 16)]) if self.second.is_byte(k)
                             else self.second.id_to_piece(k).replace("▁", " ").encode() for k in range(size)]
        self.sizes = max(self.first_bytes) + 1, size
        self.lengths = (np.array([len(self.first_bytes.get(k, b"")) for k in range(self.sizes[0])]), np.array([len(b) for b in self.second_bytes]))
        # Ids as text: within a group with a comma behind them, at its end with the sign that ends the side.
        self.signs = [f"{k}{sign}" for size, end in zip(self.sizes, "|;", strict=True) for k in range(size) for sign in ("," + end)]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        texts = [t or "" for t in texts]
        both = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            whole = b" " + text.encode()
            same = text and b"".join(map(self.second_bytes.__getitem__, second)) == whole
            first = self.first.encode_ordinary(" " + text) if same else []
            same = same and b"".join(map(self.first_bytes.__getitem__, first)) == whole
            both.append((first, second) if same else ([], []))
        return both


class Aligned:
    """The tokens of some texts, lined up; texts without tokens have no groups.

    All texts are laid end to end. Both sides' tokens end at the end of each
    text, so no group reaches over it.
    """

    def __init__(self, tools: Tokenizers, texts: list[str | None]):
        both = tools.encode(texts)
        self.counts = np.array([[len(side) for side in text] for text in both], np.int64).reshape(-1, 2)
        self.ids = [np.fromiter(chain.from_iterable(text[side] for text in both), np.int64, self.counts[:, side].sum()) for side in (0, 1)]
        ends = [np.cumsum(tools.lengths[side][self.ids[side]]) for side in (0, 1)]
        self.closes = [np.isin(ends[side], ends[1 - side], assume_unique=True) for side in (0, 1)]
        self.group = [np.cumsum(closes) - closes for closes in self.closes]
        self.sizes = [np.bincount(group) for group in self.group]
        self.starts = [np.cumsum(size) - size for size in self.sizes]
        self.text_of_group = np.repeat(np.arange(len(texts)), self.counts[:, 0])[self.starts[0]]
        self.n_texts, self.tools = len(texts), tools

    def per_text(self, of_groups: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(of_groups)])
        return np.diff(sums[np.searchsorted(self.text_of_group, np.arange(self.n_texts + 1))])

    def told(self) -> list[str]:
        """Each text's groups, as in ``1,2|7;3|8,9``: ids of the first side, then of the second."""
        signs = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        last = [np.concatenate([group[1:] != group[:-1], [True]]) if len(group) else np.empty(0, bool) for group in self.group]
        behind = [self.starts[1], self.starts[0] + self.sizes[0]]  # tokens of the other side that stand before a group's
        for side, first_sign in ((0, 0), (1, 2 * self.tools.sizes[0])):
            signs[np.arange(len(self.ids[side])) + behind[side][self.group[side]]] = first_sign + 2 * self.ids[side] + last[side]
        ends = np.cumsum(self.counts.sum(1)).tolist()
        return ["".join(map(self.tools.signs.__getitem__, signs[a:b].tolist()))[:-1] for a, b in zip([0, *ends], ends, strict=False)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, times): how often each pair of ids is linked in each text, in this order."""
        n_links = self.sizes[0] * self.sizes[1]
        plain = np.flatnonzero(n_links[self.group[0]] <= CROWDED)
        group = self.group[0][plain]
        repeats = self.sizes[1][group]
        step = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        pairs = [np.repeat(self.ids[0][plain], repeats) * self.tools.sizes[1] + self.ids[1][np.repeat(self.starts[1][group], repeats) + step]]
        texts, times = [np.repeat(self.text_of_group[group], repeats)], [np.ones(len(step), np.int64)]
        for crowd in np.flatnonzero(n_links > CROWDED):
            (a, n_a), (b, n_b) = (np.unique(ids[start[crowd]:start[crowd] + size[crowd]], return_counts=True)
                                  for ids, start, size in zip(self.ids, self.starts, self.sizes, strict=True))
            pairs.append((a[:, None] * self.tools.sizes[1] + b).ravel())
            times.append(np.outer(n_a, n_b).ravel())
            texts.append(np.full(len(pairs[-1]), self.text_of_group[crowd]))
        keys = np.concatenate(texts) * (self.tools.sizes[0] * self.tools.sizes[1]) + np.concatenate(pairs)
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        times = np.add.reduceat(np.concatenate(times)[order], starts) if len(starts) else starts
        return *np.divmod(keys, self.tools.sizes[0] * self.tools.sizes[1]), times


def by_part(pairs: np.ndarray, second_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted pairs part by part, and where each part ends in it."""
    part = pairs // second_size % PARTS
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=PARTS))


class Spill:
    """Sorted runs of (pair, documents) in a temporary file of the task, read frame by frame."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()
        self.end = 0

    def add(self, data: bytes) -> tuple[int, int]:
        self.file.write(data)
        self.end += len(data)
        return self.end - len(data), len(data)

    def write(self, records: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
        """Write a run; its frames."""
        frames = []
        while frame := [record for _, record in zip(range(FRAME_RECORDS), records, strict=False)]:
            frames += [self.add(pack(np.array(column, np.int64))) for column in zip(*frame, strict=True)]
        return frames

    def columns(self, frames: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for pairs, documents in zip(frames[::2], frames[1::2], strict=True):
            yield tuple(unpack(os.pread(self.file.fileno(), length, start)) for start, length in (pairs, documents))

    def records(self, frames: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        for pairs, documents in self.columns(frames):
            yield from zip(pairs.tolist(), documents.tolist(), strict=True)

    def merged(self, runs: list[list[tuple[int, int]]]) -> Iterator[tuple[int, int]]:
        """Each pair once, in order, with its documents in all runs."""
        self.file.flush()
        while len(runs) > FAN_IN:
            runs = [self.write(self.merged(runs[at:at + FAN_IN])) for at in range(0, len(runs), FAN_IN)]
            self.file.flush()
        for pair, same in groupby(heapq.merge(*map(self.records, runs)), itemgetter(0)):
            yield pair, sum(map(itemgetter(1), same))


def count_part(runs: Iterator[tuple[int, list[bytes]]], second_size: int) -> Iterator[tuple[int, bytes]]:
    """For each (block, run), the counts of the run's pairs, in order; negative if no pair of the first id counts more."""
    spill = Spill()
    with spill.file:
        spilled = [(block, [spill.add(frame) for frame in frames]) for block, frames in runs]
        pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, same in groupby(spill.merged([frames for _, frames in spilled]), lambda record: record[0] // second_size):
            found = np.array(list(same), np.int64)
            pairs.append(found[:, 0])
            counts.append(np.where(found[:, 1] == found[:, 1].max(), -found[:, 1], found[:, 1]))
        pairs, counts = np.concatenate(pairs), np.concatenate(counts)
        for block, frames in spilled:
            back = [counts[np.searchsorted(pairs, asked)] for asked, _ in spill.columns(frames)]
            yield block, pack(np.concatenate(back))


def align(docs: DataFrame, ranks_file: str, pieces_file: str, key: str = "doc_id", text: str = "text",
          tell: Callable[[str], str] = str) -> DataFrame:
    """A row for each document: (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).

    ``n_best`` are the links that are a best rendering of their first id,
    ``count_sum`` is the sum of all links' counts. ``groups`` is what ``tell``
    makes of the groups as text, such as ``1,2|7;3|8,9``.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        files = share(spark, (ranks.read(), pieces.read()))
    second_size = sentencepiece.SentencePieceProcessor(model_file=pieces_file).vocab_size()
    measures = ["n_a", "n_b", "n_groups", "n_links"]
    key_type = docs.schema[key].dataType
    arrow_key = to_arrow_type(key_type)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, held, n_held = Tokenizers(*files.value), [], 0

        def block() -> pa.RecordBatch:
            keys, numbers, groups, sizes, links, times = zip(*held, strict=True)
            pairs, place, documents = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            lists = [pa.concat_arrays(keys), *map(pa.array, np.concatenate(numbers).T), pa.array(list(chain.from_iterable(groups)), pa.string()), pa.array(np.concatenate(sizes))]
            packed = [pack(pairs), pack(documents), pack(place.astype(np.int32)), pack(np.concatenate(times).astype(np.int32))]
            return pa.RecordBatch.from_arrays([*[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                                               *[pa.array([x], pa.binary()) for x in packed]],
                                              ["keys", *measures, "groups", "sizes", "pairs", "documents", "places", "times"])

        for batch in batches:
            if not batch.num_rows:
                continue
            lined = Aligned(tools, batch.column(1).to_pylist())
            texts, pairs, times = lined.links()
            numbers = np.column_stack([lined.counts, lined.per_text(np.ones_like(lined.sizes[0])), lined.per_text(lined.sizes[0] * lined.sizes[1])])
            held.append((batch.column(0).cast(arrow_key), numbers, [told and tell(told) for told in lined.told()],
                         np.bincount(texts, minlength=batch.num_rows), pairs, times))
            n_held += len(pairs) + batch.num_rows
            if n_held >= BLOCK_RECORDS:
                yield block()
                held, n_held = [], 0
        if held:
            yield block()

    columns = ", ".join([f"keys array<{key_type.simpleString()}>", *[f"{m} array<long>" for m in measures], "groups array<string>",
                         "sizes array<long>", "pairs binary, documents binary, places binary, times binary"])
    done = written(docs.select(key, text).mapInArrow(blocks, columns).withColumn("block", F.monotonically_increasing_id()), "alignment")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*batch.to_pydict().values(), strict=True):
                pairs, documents = map(unpack, packed)
                order, ends = by_part(pairs, second_size)
                pairs, documents = pairs[order], documents[order]
                runs = [(part, [pack(x[at:min(at + FRAME_RECORDS, end)]) for at in range(start, end, FRAME_RECORDS) for x in (pairs, documents)])
                        for part, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist(), strict=False)) if end > start]
                yield pa.RecordBatch.from_pydict({"part": pa.array([p for p, _ in runs], pa.int32()), "block": pa.array([block] * len(runs), pa.int64()),
                                                  "frames": pa.array([f for _, f in runs], pa.list_(pa.binary()))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True))
        for part, runs in groupby(rows, itemgetter(0)):
            for block, counts in count_part(((block, frames) for _, block, frames in runs), second_size):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([counts], pa.binary())], ["part", "block", "counts"])

    counted = done.select("block", "pairs", "documents").mapInArrow(deal, "part int, block long, frames array<binary>").repartition("part") \
        .sortWithinPartitions("part").mapInArrow(count, "part int, block long, counts binary")

    def finish(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {c: block[c][0] for c in block.column_names}
        order, _ = by_part(unpack(row["pairs"].as_py()), second_size)
        of_pair = np.empty(len(order), np.int64)
        of_pair[order] = np.concatenate([np.empty(0, np.int64), *map(unpack, counts.sort_by("part")["counts"].to_pylist())])
        of_link, times = of_pair[unpack(row["places"].as_py(), np.int32)], unpack(row["times"].as_py(), np.int32).astype(np.int64)
        ends = np.cumsum(row["sizes"].values.to_numpy())

        def per_document(x: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0))

        return pa.table([row["keys"].values, *[row[m].values for m in measures], per_document(times * (of_link < 0)),
                         per_document(times * np.abs(of_link)), row["groups"].values], [key, *measures, "n_best", "count_sum", "groups"])

    result = f"`{key}` {key_type.simpleString()}, " + ", ".join(f"{m} long" for m in [*measures, "n_best", "count_sum"]) + ", groups string"
    return done.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(finish, result)
