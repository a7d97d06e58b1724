"""Byte-level BPE encoding and decoding.

Encoding runs a finite-state transducer over the bytes of each piece that the
split pattern finds. A state stands for the last bytes that may still begin or
continue a token, and lists the tokens that can end there; the one that stays
apart from the token before it is the last token of the text so far. Tokens are
emitted once no continuation can change them, which needs a few bytes of
lookahead. States and transitions are worked out when first met and kept; their
number is bounded by the vocabulary, whatever the data.

Decoding joins the tokens' bytes and passes them through an incremental UTF-8
machine whose state is the unfinished character, so ids can arrive in any
portions.

Edge cases: a NULL text encodes like an empty one, to no ids; NULL ids decode
to an empty text; ids outside the vocabulary raise an error; bytes that are no
UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.frames import share

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Memory bounds of one worker's tables; a full table is emptied and fills again.
MAX_PIECES = 200_000
MAX_PAIRS = 400_000
# A long text is split and looked up in windows of about this many characters.
WINDOW_CHARS = 1 << 20
DECODE_IDS = 1 << 16
LOOKAHEAD = 64  # pending bytes after which settled tokens are looked for
SHIFT = 32
NONE = 1 << SHIFT  # above every rank


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file of lines ``base64 id``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State:
    """The longest run of last bytes that begins some token, and the (token, size) that can end here, longest first."""

    __slots__ = ("moves", "tail", "tokens")

    def __init__(self, tail: bytes, tokens: list[tuple[int, int]]):
        self.tail, self.tokens = tail, tokens
        self.moves: dict[int, State] = {}


class Neighbours(dict):
    """Whether two tokens stay apart when they meet, by ``left << SHIFT | right``; worked out on demand.

    An encoding is right if all its neighbours stay apart.
    """

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        super().__init__()
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        left, right = self.tokens[pair >> SHIFT], self.tokens[pair & (1 << SHIFT) - 1]
        apart = self[pair] = self.merge(left + right) == [left, right]
        return apart

    def merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the adjacent pair of lowest rank, leftmost first, until none is a token."""
        rank_of = self.ranks.get
        parts = [data[k:k + 1] for k in range(len(data))]
        ranks = [rank_of(data[k:k + 2], NONE) for k in range(len(data) - 1)]
        while ranks and (low := min(ranks)) < NONE:
            k = ranks.index(low)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of(parts[k - 1] + parts[k], NONE)
            if k < len(ranks):
                ranks[k] = rank_of(parts[k] + parts[k + 1], NONE)
        return parts


class Transducer:
    """Encodes byte strings by merge ranks, as repeated lowest-rank merging would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.apart = Neighbours(ranks, self.tokens)
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token))}
        self.states: dict[tuple[bytes, tuple], State] = {}
        self.start = State(b"", [])

    def move(self, state: State, byte: int) -> State:
        """Work out, and keep, the state after one more byte."""
        read = state.tail + bytes((byte,))
        ends = [read[k:] for k in range(len(read))]
        tokens = tuple((self.ranks[x], len(x)) for x in ends if x in self.ranks)
        tail = next((x for x in ends if x in self.prefixes), b"")
        found = state.moves[byte] = self.states.setdefault((tail, tokens), State(tail, tokens))
        return found

    def path(self, last: list[int], low: int, high: int) -> list[int]:
        """The tokens from end ``low`` up to end ``high``."""
        out = []
        while high > low:
            out.append(last[high])
            high -= len(self.tokens[last[high]])
        return out[::-1]

    def settled(self, state: State, last: list[int]) -> int:
        """The end up to which all continuations share their tokens."""
        size = len(last) - 1
        ends = {size, *(size - k for k in range(1, len(state.tail) + 1) if state.tail[-k:] in self.prefixes)}
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - len(self.tokens[last[end]]))
        return ends.pop()

    def encode(self, data: bytes) -> list[int]:
        out: list[int] = []
        last = [-1]  # last[k]: the last token of the first k pending bytes; at 0 the last settled one
        state, apart = self.start, self.apart
        for byte in data:
            state = state.moves.get(byte) or self.move(state, byte)
            for token, size in state.tokens:
                before = last[-size]
                if before < 0 or apart[before << SHIFT | token]:
                    break
            last.append(token)
            if len(last) > LOOKAHEAD and (end := self.settled(state, last)):
                out += self.path(last, 0, end)
                del last[:end]
        return out + self.path(last, 0, len(last) - 1)


class Encoder:
    """Texts to ids: split by the pattern, each piece by the transducer, frequent pieces from a table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.table = token_table(ranks)
        self.split = regex.compile(pattern)
        self.gap = regex.compile(r"(?<=\S)\s")
        self.pieces: dict[str, bytes] = {}

    def piece(self, text: str) -> bytes:
        if len(self.pieces) >= MAX_PIECES:
            self.pieces.clear()
        ids = array("i", self.transducer.encode(text.encode())).tobytes()
        if len(text) < 64:
            self.pieces[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as packed 32-bit integers.

        No piece goes on from a visible character into white space, so a long
        text can be split there without changing its pieces.
        """
        out, start = [], 0
        known, piece = self.pieces.get, self.piece
        while start < len(text):
            cut = self.gap.search(text, start + WINDOW_CHARS) if len(text) - start > WINDOW_CHARS else None
            end = cut.start() if cut else len(text)
            out.append(b"".join([known(x) or piece(x) for x in self.split.findall(text, start, end)]))
            start = end
        return b"".join(out)


class Utf8Stream:
    """Incremental UTF-8 decoding; the state is the unfinished last character, three bytes at most."""

    def __init__(self) -> None:
        self.open = b""

    def feed(self, data: bytes) -> str:
        data = self.open + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a first byte: 2, 3 or 4 bytes make the character
                if back < 2 + (byte >= 0xE0) + (byte >= 0xF0):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.open = self.open, b""
        return rest.decode("utf-8", "replace")


def decode_ids(ids: np.ndarray, tokens: list[bytes | None]) -> str:
    stream = Utf8Stream()
    parts = [stream.feed(b"".join([tokens[i] for i in ids[k:k + DECODE_IDS].tolist()])) for k in range(0, len(ids), DECODE_IDS)]
    return "".join(parts) + stream.close()


#: A worker's encoders by their vocabulary's broadcast. They go with it, when the worker turns to other work.
ENCODERS: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def worker_encoder(ranks: Broadcast, pattern: str) -> Encoder:
    """The worker's encoder; later tasks find its tables filled."""
    if ranks not in ENCODERS:
        ENCODERS[ranks] = Encoder(ranks.value, pattern)
    return ENCODERS[ranks]


def encoder(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column | str], Column]:
    """A column function: text to ``array<int>`` of token ids, special tokens read as ordinary text.

    The vocabulary is read on the driver and broadcast; its size is that of the
    file, whatever the data.
    """
    ranks = share(spark, read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = worker_encoder(ranks, pattern)
        return list_array(own.encode(text) if text else b"" for text in map(pa.StringScalar.as_py, texts))

    return encode


def list_array(packed: Iterable[bytes]) -> pa.Array:
    """Packed 32-bit integers, one string a row, as an Arrow list column."""
    packed = list(packed)
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def token_table(ranks: dict[bytes, int]) -> list[bytes | None]:
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decoder(spark: SparkSession, ranks_path: str) -> Callable[[Column | str], Column]:
    """A column function: ``array<int>`` of token ids back to text."""
    tokens = share(spark, token_table(read_ranks(ranks_path)))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([decode_ids(row.values.to_numpy(zero_copy_only=False), tokens.value) if row.is_valid else ""
                         for row in rows], pa.string())

    return decode


def round_tripper(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column | str], Column]:
    """A column function: text to (ids, decoded), both steps in one worker, to check an encoding as it is made."""
    ranks = share(spark, read_ranks(ranks_path))

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        own = worker_encoder(ranks, pattern)
        packed = [own.encode(text) if text else b"" for text in map(pa.StringScalar.as_py, texts)]
        decoded = pa.array([decode_ids(np.frombuffer(ids, np.int32), own.table) for ids in packed], pa.string())
        return pa.StructArray.from_arrays([list_array(packed), decoded], ["ids", "decoded"])

    return there_and_back
