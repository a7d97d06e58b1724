"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set in
over half of the text's shingle hashes. Texts whose fingerprints differ in few
bits are linked, and linked texts form groups.

Search works on distinct fingerprints, so exact copies cost nothing. Two
fingerprints that differ in at most ``MAX_BITS`` bits agree in at least two of
``MAX_BITS + 2`` bit blocks; each pair of blocks is a key under which
candidates meet. Under one key, a table of precomputed Hamming distances to
fixed pivots discards pairs: by the triangle inequality, no two fingerprints
are closer than the largest difference between their distances to any pivot.
Survivors are compared bit by bit. A key with very many fingerprints is cut
into parts that meet in pairs, each in a task of its own, and a search from
neighbour to neighbour returns a link for each new member instead of all pairs.

Edge cases: a text without words (NULL, empty, white space) has fingerprint 0
and is linked like any other; one of fewer words than a shingle is hashed
whole; repeated ids are one group member each; NULL ids count as no id when a
group's smallest id is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfmark.llm.frames import bound_batches, unused_name
from shelfmark.operators.components import connected_components
from shelfmark.session import written

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([k]), HASH_SEED) for k in range(8)], np.uint64)
PART_ROWS = 10_000  # fingerprints of one key that meet in one task, twice over
PAIRWISE = 16  # members up to which a key's pairs are all looked at together
WINDOW_BYTES = 1 << 22


def word_windows(data: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The text's words in windows of bounded size, each led by the last words of the one before."""
    carried: list[bytes] = []
    start = 0
    while start < len(data):
        end = min(start + WINDOW_BYTES, len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        words = carried + data[start:end].split()
        if end == len(data) or len(words) >= shingle:
            yield words
            words = words[len(words) - shingle + 1:] if shingle > 1 else []
        carried, start = words, end


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    data = (text or "").encode().lower()  # of bytes, only A-Z
    ones, total = np.zeros(64, np.int64), 0
    for words in word_windows(data, shingle):
        if not words or total and len(words) < shingle:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = ends[min(shingle, len(words)) - 1:]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)], np.uint64)
        for k in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(key, print) for every row; the 64 bits are held in a signed long."""

    @F.arrow_udf(LongType())
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    bound_batches(docs.sparkSession)
    return docs.select(F.col(key), print_of(text).alias("print"))


def close(table: np.ndarray, prints: np.ndarray, a, b, bits: int) -> np.ndarray:
    """Which pairs of positions differ in at most ``bits`` bits: pivot distances first, then the survivors' own."""
    near = np.abs(table[a] - table[b]).max(-1) <= bits
    at = np.flatnonzero(near)
    left, right = (x[at] if isinstance(x, np.ndarray) else x for x in (a, b))
    near[at] = np.bitwise_count(prints[left] ^ prints[right]) <= bits
    return near


def spanning_links(prints: np.ndarray, groups: np.ndarray, bits: int) -> np.ndarray:
    """Links (pairs of positions) that connect what is connected within each run of equal ``groups``."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(starts, len(groups)))
    found = []
    left = np.repeat(sizes, sizes) * (np.repeat(sizes, sizes) <= PAIRWISE)
    behind = left - (np.arange(len(groups)) - np.repeat(starts, sizes))  # members of small groups from this one on
    for step in range(1, PAIRWISE):
        a = np.flatnonzero(behind > step)
        if not len(a):
            break
        a = a[close(table, prints, a, a + step, bits)]
        found.append(np.column_stack([a, a + step]))
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE], strict=True):
        rest, queue = np.arange(start, start + size), []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            at = queue.pop()
            near = close(table, prints, rest, at, bits)
            if near.any():
                queue += (new := rest[near]).tolist()
                found.append(np.column_stack([np.full(len(new), at), new]))
                rest = rest[~near]
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def links(prints: DataFrame, bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``print``, enough to connect all that are within ``bits`` bits."""
    edges = np.linspace(0, 64, bits + 3).astype(int).tolist()
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:], strict=False)]
    keys = [F.struct(F.lit(k).alias("pair"), F.col("print").bitwiseAND(F.lit(int(np.uint64(a | b).view(np.int64)))).alias("key"))
            for k, (a, b) in enumerate(combinations(masks, 2))]
    rows = prints.select("print", F.explode(F.array(*keys)).alias("k")).select("print", "k.*")
    # Only a key with over part_rows fingerprints has an entry here.
    crowded = rows.groupBy("pair", "key").count().where(F.col("count") > part_rows).select(
        "pair", "key", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit("0"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.concat_ws("-", F.least(x, own), F.greatest(x, own))))
    dealt = rows.join(crowded, ["pair", "key"], "left").select("print", F.explode(cells).alias("cell"), "pair", "key")
    dealt = dealt.select("print", F.xxhash64("pair", "key", "cell").alias("group"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_p, held_g = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(p: np.ndarray, g: np.ndarray) -> pa.RecordBatch:
            pairs = spanning_links(p.view(np.uint64), g, bits) if len(p) else np.empty((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(p[pairs[:, 0]]), pa.array(p[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            p = np.concatenate([held_p, batch.column(0).to_numpy()])
            g = np.concatenate([held_g, batch.column(1).to_numpy()])
            cut = np.searchsorted(g, g[-1]) if len(g) else 0  # the last group may go on
            yield found(p[:cut], g[:cut])
            held_p, held_g = p[cut:], g[cut:]
        yield found(held_p, held_g)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS) -> DataFrame:
    """(key, print, component_id): each row's fingerprint and the smallest key in its group.

    Fingerprints are written once to the shared checkpoint folder, since the
    search, the groups and the result all read them.
    """
    prints = written(fingerprints(docs, key, text, shingle).withColumnRenamed(key, "id"), "prints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    labels = connected_components(links(distinct.select("print"), bits)).withColumnRenamed("node", "print")
    named = distinct.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    groups = named.groupBy("label").agg(F.min("least").alias("component_id"))
    # Dealing the groups out anew leaves a plain shuffle on both sides of the join, so that a very large group can be split.
    of_print = named.select("print", "label").join(groups.repartition("component_id", "label"), "label").select("print", "component_id")
    return prints.join(of_print, "print").select(F.col("id").alias(key), "print", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group: a row of the smallest key.

    The kept rows are named by key and text digest. Where several rows share
    both, one of them is taken; only those rows are compared in full.
    """
    groups = near_duplicates(docs.select(F.struct(F.col(key).alias("k"), F.sha2(text, 256).alias("d")).alias("row"), text), "row", text, **options)
    k, d, copies = (unused_name(docs, name) for name in ("kept_key", "kept_digest", "copies"))
    kept = groups.groupBy("component_id").agg(F.count(F.when(F.col("row") == F.col("component_id"), 1)).alias("copies")).select(
        F.col("component_id")["k"].alias(k), F.col("component_id")["d"].alias(d), F.col("copies").alias(copies))
    rows = docs.join(kept, F.col(key).eqNullSafe(F.col(k)) & F.sha2(text, 256).eqNullSafe(F.col(d)))
    single = rows.where(F.col(copies) == 1).select(*docs.columns)
    return single.unionByName(rows.where(F.col(copies) > 1).dropDuplicates([k, d]).select(*docs.columns))
