"""Near duplicates by SimHash and a binary trie self-join.

A fingerprint has one bit per majority vote of the shingle hashes. To find
fingerprints that differ in few bits, the sorted fingerprints are read as a
binary trie and joined with themselves: pairs of nodes go down together, the
bits in which they differ are added up, and a pair is dropped once it has more
than the allowed number.

For the split into tasks, the 64 bits are cut into one field more than the
allowed number of differing bits. Two linked fingerprints agree in at least one
field, so each field in turn leads the fingerprint and selects a subtree, and
each subtree is joined with itself on one machine. Equal fingerprints are joined
as one, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import saved, without_ids
from basketcast.llm.components import component_labels

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Shingles, fingerprints or node pairs that one step in a task holds at a time.
STEP = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bits set in over half of the XXH64 hashes of the word shingles; 0 without words."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    spaced = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    k = min(shingle_words, len(words))
    last, first = ends[k - 1:], (ends - lengths + 1)[:len(words) - k + 1]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(first), STEP):
        hashes = np.array([digest(spaced[a:b], 42) for a, b in
                           zip(first[i:i + STEP].tolist(), last[i:i + STEP].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) per document, the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _fields(max_bits: int) -> list[tuple[int, int]]:
    """(first bit from the top, width) of each field."""
    cuts = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def trie_pairs(values: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of sorted distinct values that share ``depth`` bits and differ in at most ``max_bits``.

    A node is a range of values with a common prefix, so a pair of nodes is two ranges.
    """
    heads = np.flatnonzero(np.diff(values >> np.uint64(64 - depth), prepend=~values[:1] >> np.uint64(64 - depth)))
    tails = np.append(heads[1:], len(values))
    many = tails - heads > 1
    root = np.stack([heads, tails, heads, tails, np.zeros_like(heads)])[:, many]
    stack = [(depth, root[:, i:i + STEP]) for i in range(0, root.shape[1], STEP)]
    while stack:
        depth, (a0, a2, b0, b2, errors) = stack.pop()
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        yield i[near], j[near]
        a0, a2, b0, b2, errors = (x[~single] for x in (a0, a2, b0, b2, errors))
        if not len(a0):
            continue
        bit = np.uint64(1) << np.uint64(63 - depth)
        a1, b1 = (np.clip(np.searchsorted(values, (values[lo] & ~(bit - np.uint64(1))) | bit), lo, hi)
                  for lo, hi in ((a0, a2), (b0, b2)))
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, errors]), np.stack([a1, a2, b1, b2, errors]),
            np.stack([a0, a1, b1, b2, errors + 1]),
            np.stack([a1, a2, b0, b1, errors + 1])[:, ~same]], axis=1)
        a0, a2, b0, b2, errors = children
        alive = (errors <= max_bits) & (a2 > a0) & (b2 > b0) & ((a0 != b0) | (a2 - a0 > 1))
        children = children[:, alive]
        stack += [(depth + 1, children[:, k:k + STEP]) for k in range(0, children.shape[1], STEP)]


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): every pair of distinct fingerprints that differ in 1 to ``max_bits`` bits, once."""
    fields = _fields(max_bits)
    turned = F.explode(F.array(*[
        F.struct(F.lit(k).alias("field"),
                 (F.shiftleft("fingerprint", first).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - first))
                  if first else F.col("fingerprint")).alias("value"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", first), 64 - width).alias("subtree"))
        for k, (first, width) in enumerate(fields)])).alias("t")
    rows = (prints.select("fingerprint").distinct().select(turned).select("t.*")
            .repartition("field", "subtree").sortWithinPartitions("field", "subtree", "value"))

    def join(field: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, width = fields[field]
        values = np.sort(values.view(np.uint64))
        for i, j in trie_pairs(values, width, max_bits):
            a, b = ((values[x] >> np.uint64(first)) | (values[x] << np.uint64((64 - first) % 64)) if first
                    else values[x] for x in (i, j))
            fresh = np.ones(len(a), bool)  # found under no earlier field
            for start, size in fields[:field]:
                fresh &= ((a ^ b) << np.uint64(start)) >> np.uint64(64 - size) != 0
            if fresh.any():
                yield pa.record_batch([pa.array(a[fresh].view(np.int64)), pa.array(b[fresh].view(np.int64))],
                                      ["a", "b"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows (field, subtree, value) whose subtree may go on
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("field", "subtree", "value")])
            held.append(new)
            if len(held) == 1 and new.shape[1] < STEP or (held[0][:2, 0] == new[:2, -1]).all():
                continue
            block = np.concatenate(held, axis=1)
            going_on = (block[:2] == block[:2, -1:]).all(axis=0)
            yield from parts(block[:, ~going_on])
            held = [block[:, going_on]]
        if held:
            yield from parts(np.concatenate(held, axis=1))

    def parts(block: np.ndarray) -> Iterator[pa.RecordBatch]:
        for field in np.unique(block[0]).tolist():
            yield from join(field, block[2, block[0] == field])

    return rows.mapInArrow(compute, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) per document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links. Null, empty
    and blank texts have fingerprint 0 and are linked like any other. Ids must
    be unique integers.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    pairs = saved(near_pairs(nodes, max_bits))
    edges = (pairs.join(nodes.select(F.col("fingerprint").alias("a"), F.col("node").alias("u")), "a")
             .join(nodes.select(F.col("fingerprint").alias("b"), F.col("node").alias("v")), "b")
             .select("u", "v"))
    labels = component_labels(edges)
    groups = saved(nodes.join(labels, "node", "left")
                   .select("fingerprint", F.coalesce("label", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, with only the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    return without_ids(docs, id_col, groups.filter("id != component_id"))
