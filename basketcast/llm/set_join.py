"""Similarity join of documents as sets of word shingles, by token-combination prefixes.

All shingles are ordered from rare to frequent. Two sets that are alike enough
must share shingles early in that order, so only a prefix of each set is indexed:
rare shingles one by one, frequent ones in pairs. Two sets may share a frequent
shingle without being alike, but seldom two of them. For the pairs the prefix
grows by one shingle per class of frequent shingles, and pairs are made within a
class only, which keeps their number in proportion to the set.

How often shingles occur is counted over all documents in a table of fixed size.
It settles the order alone, so its accuracy changes the work and never the result.

Documents that share an index entry are candidates. A parity bit set, which
differs in no more places than the sets do, rules most of them out; the others
are verified on their whole sets. Equal sets take part once. Each index entry
first tries its smallest document against all others; near copies share many
entries and so name the same pair many times, which is then tried once. Only
entries that this leaves with documents of different components are compared
further, in tiles of bounded size. So a large group of near copies costs about as
much as its documents, not as its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import broadcast_if_small, saved, slices, stored
from basketcast.llm.components import component_labels

SHINGLE_WORDS = 3
SIMILARITY = 90
#: Counters for shingles, as a power of two.
COUNTER_BITS = 22
SLICE = 1 << 12
#: A class of frequent shingles serves sets of up to so many shingles.
CLASS_SHINGLES = 64
#: Parity bits of a set. Unlike sets of up to five times as many shingles show it in these; longer ones are verified.
MOST_BITS = 2048
#: Documents of one index entry that are compared in one tile.
TILE = 4096
FILTER_ROWS = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``size`` words.

    Words are runs without ASCII blanks, with A to Z lower-cased. A text of fewer
    words is one shingle, one without words has none.
    """
    runs = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = runs.flatten().dictionary_encode()
    distinct = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    words = distinct[np.asarray(coded.indices)] if len(coded) else distinct
    blank, offsets = np.uint64(xxhash.xxh64_intdigest(b"")), np.asarray(runs.offsets) - np.asarray(runs.offsets)[0]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = words[a:b]
        text = text[text != blank]
        width = min(size, len(text))
        hashes = np.full(len(text) - width + 1 if width else 0, np.uint64(width))
        for k in range(width):
            hashes = _mixed(hashes + text[k:k + len(hashes)])
        yield np.unique(hashes)


def shingle_counters(rows: DataFrame, size: int) -> np.ndarray:
    """How many documents raise each counter; a shingle raises the one that its hash begins with."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in (s for b in batches for s in slices(b, "text", 8 << 20)):
            sets = [np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), size)]
            totals += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                  minlength=len(totals)).astype(np.uint32)
        for first in range(0, len(totals), SLICE):
            part = totals[first:first + SLICE]
            if part.any():
                yield pa.record_batch([pa.array([first]), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)])],
                                      ["first", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for first, counts in ((r["first"], r["counts"]) for b in batches for r in b.to_pylist()):
            sums[first] = sums.get(first, 0) + np.frombuffer(pa.decompress(counts, 4 * SLICE, "zstd"), np.uint32)
        for first, totals in sums.items():
            yield pa.record_batch([pa.array([first]), pa.array([totals.tobytes()])], ["first", "counts"])

    schema, counters = "first long, counts binary", np.zeros(1 << COUNTER_BITS, np.uint32)
    for r in rows.mapInArrow(count, schema).repartition("first").mapInArrow(add, schema).collect():
        counters[r["first"]:r["first"] + SLICE] = np.frombuffer(r["counts"], np.uint32)
    return counters


def _needed(n: int, similarity: int) -> int:
    """Shingles that a set of ``n`` has in common with any set that is alike."""
    return -(-similarity * n // 100)


def _class_counts(n: int, similarity: int) -> set[int]:
    """Numbers of classes that a set of ``n`` is indexed with, one of them used by every set that is alike."""
    level = lambda size: max(1, (1 << size.bit_length() - 1) // CLASS_SHINGLES)
    low, high = level(_needed(n, similarity)), level(n * 100 // similarity)
    return {1 << k for k in range(low.bit_length() - 1, high.bit_length())}


def index_entries(shingles: np.ndarray, frequency: np.ndarray, usual: float, similarity: int) -> np.ndarray:
    """Index entries of a set: single rare shingles, and pairs of frequent ones (``frequency`` over ``usual``)."""
    n, missing = len(shingles), len(shingles) - _needed(len(shingles), similarity)
    if n < 2:
        return shingles[:0]  # alike to equal sets only
    order = np.lexsort((shingles, frequency))
    rare = shingles[order[:np.count_nonzero(frequency <= usual)][:missing + 1]]
    open_ends = missing + 1 - len(rare)
    if not open_ends:
        return rare
    frequent = shingles[order[len(rare):]]
    out = [rare]
    for classes in _class_counts(n, similarity):
        own = (frequent & np.uint64(classes - 1)).astype(np.int64)
        first = np.zeros(len(own), bool)
        first[np.unique(own, return_index=True)[1]] = True
        # Losing one shingle spoils a single entry; of a class, all but one must be lost.
        end = np.searchsorted(np.cumsum(~first), open_ends) + 1
        for c in np.unique(own[:end]):
            members = frequent[:end][own[:end] == c]
            i, j = np.triu_indices(len(members), 1)
            out.append(_mixed(_mixed(members[i]) + members[j]))
    return np.unique(np.concatenate(out))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit for each place, twice as many as shingles at least if that is allowed: whether an odd number falls there."""
    size = min(MOST_BITS, max(64, 1 << (2 * len(shingles)).bit_length()))
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


class _Block:
    """Index entries in order, compared by their parity bits."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, similarity: int):
        column = lambda c: np.asarray(batch.column(c))
        self.ids, self.sizes, self.labels, self.tiles = column("id"), column("n"), column("label"), column("tile")
        keys = np.stack([column("entry"), column("low"), column("high")])
        starts = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0)))
        self.last = np.repeat(np.append(starts[1:], len(self.ids)), np.diff(np.append(starts, len(self.ids))))
        self.across = keys[1] != keys[2]
        self.similarity = similarity
        bits = batch.column("bits").to_pylist()
        widths = np.array([len(b) for b in bits])
        self.widths, self.places, self.bits = widths, {}, {}
        for width in np.unique(widths).tolist():
            own, double = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
            place = np.zeros(len(bits), np.int64)
            place[np.append(own, double)] = np.arange(len(own) + len(double))
            wide = np.frombuffer(b"".join(bits[i] for i in double), np.uint8).reshape(len(double), 2, width)
            narrow = np.frombuffer(b"".join(bits[i] for i in own), np.uint8).reshape(len(own), width)
            self.places[width] = place
            self.bits[width] = np.concatenate([narrow, wide[:, 0] ^ wide[:, 1]]).view(np.uint64)

    def alike(self, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
        """The pairs that may be similar, as ids (a, b) with a < b."""
        a, b = self.sizes[i], self.sizes[j]
        keep = ((self.labels[i] != self.labels[j]) & (100 * np.minimum(a, b) >= self.similarity * np.maximum(a, b))
                & (~self.across[i] | (self.tiles[i] != self.tiles[j])))
        i, j, total = i[keep], j[keep], (a + b)[keep]
        near, width = np.zeros(len(i), bool), np.minimum(self.widths[i], self.widths[j])
        for w in np.unique(width).tolist():
            at = np.flatnonzero(width == w)
            place, bits = self.places[w], self.bits[w]
            for part in np.array_split(at, 1 + len(at) * w // (32 << 20)):
                differ = np.bitwise_count(bits[place[i[part]]] ^ bits[place[j[part]]]).sum(axis=1, dtype=np.int64)
                # intersection / union with as few differences as the bits show
                near[part] = (100 * (total[part] - differ) >= self.similarity * (total[part] + differ))
        a, b = self.ids[i[near]], self.ids[j[near]]
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def pairs(self) -> Iterator[pa.RecordBatch]:
        lag, i = 1, np.arange(len(self.ids))
        while True:
            i = i[i + lag < self.last[i]]
            if not len(i):
                return
            yield self.alike(i, i + lag)
            lag += 1


def _first_candidates(entries: DataFrame, bits: DataFrame, similarity: int) -> DataFrame:
    """(a, b): the smallest document of an index entry and another one, if sizes and bits allow for similarity."""
    pairs = (entries.filter("id != first").filter(f"100 * least(n, first_n) >= {similarity} * greatest(n, first_n)")
             .select(F.col("first").alias("a"), F.col("id").alias("b"), (F.col("n") + F.col("first_n")).alias("total"))
             .distinct())
    side = lambda key, name: bits.select(F.col("id").alias(key), F.col("bits").alias(name))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for total, *both in zip(*(batch.column(c).to_pylist() for c in ("total", "left", "right"))):
                width = min(map(len, both))  # the wider bits fold to the width of the others
                left, right = (int.from_bytes(b[:width]) ^ int.from_bytes(b[width:]) for b in both)
                differ = (left ^ right).bit_count()
                keep.append(100 * (total - differ) >= similarity * (total + differ))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").mapInArrow(compare, "a long, b long")


def _candidates(entries: DataFrame, similarity: int) -> DataFrame:
    """(a, b): documents with a common index entry, different labels and bits that allow for similarity."""
    keys = ["entry", "low", "high"]
    rows = entries.repartition(*keys).sortWithinPartitions(*keys, "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last entry of a batch may go on in the next
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            last = np.stack([np.asarray(table.column(k)) for k in keys])
            start = int(np.argmax((last == last[:, -1:]).all(axis=0)))
            if start:
                yield from pairs(table.slice(0, start))
            held = table.slice(start).to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from _Block(table.combine_chunks(), similarity).pairs()

    return rows.mapInArrow(compare, "a long, b long").distinct()


def _links(candidates: DataFrame, rows: DataFrame, size: int, similarity: int) -> DataFrame:
    """The candidates (a, b) whose whole sets are alike."""
    candidates = stored(candidates)
    ids = broadcast_if_small(saved(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()), FILTER_ROWS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 4 << 20)):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = stored(rows.join(ids, "id", "left_semi").mapInArrow(sets, "id long, shingles binary"))
    side = lambda key, name: whole.select(F.col("id").alias(key), F.col("shingles").alias(name))
    return saved(candidates.join(side("a", "left"), "a").join(side("b", "right"), "b")
                 .mapInArrow(verify, "a long, b long")).toDF("u", "v")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(id, n_shingles, component_id) per document.

    Two documents are linked when their sets of word shingles have at least
    ``similarity`` percent (over 50) of their union in common; ``component_id``
    is the smallest id reachable over links. Null, empty and blank texts have no
    shingles and no links. Ids must be unique integers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counters = shingle_counters(rows, shingle_words)
    usual = float(np.median(counters))  # what the many rare shingles of a counter add up to
    usual += 8 * np.sqrt(usual) + 8
    known = spark.sparkContext.broadcast(counters)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 4 << 20)):
            out: dict[str, list] = {"n": [], "content": [], "entries": [], "bits": []}
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                frequency = known.value[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                out["n"].append(len(shingles))
                out["content"].append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                out["entries"].append(index_entries(shingles, frequency, usual, similarity).view(np.int64))
                out["bits"].append(parity_bits(shingles))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch([batch.column("id"), *[pa.array(c, k) for c, k in zip(out.values(), kinds)]],
                                  ["id", *out])

    sets = stored(rows.mapInArrow(index, "id long, n long, content binary, entries array<long>, bits binary"))
    # Documents with equal sets are one node, named by the smallest id.
    nodes = stored(sets.filter("n > 0").groupBy("content").agg(F.min("id").alias("id")))
    single = sets.join(nodes.select("id"), "id", "left_semi")
    # One shuffle serves the counts and the join, as both read the same columns of it.
    listed = single.select("id", "n", F.explode("entries").alias("entry")).repartition("entry")
    # Two sets of too different sizes cannot be alike.
    shared = (listed.groupBy("entry").agg(F.count("id").alias("members"), F.min("n").alias("least"), F.max("n").alias("most"),
                                           F.min(F.struct("id", "n")).alias("first"))
              .filter(f"members > 2 OR members = 2 AND 100 * least >= {similarity} * most")
              .select("entry", "members", F.ceil(F.col("members") / TILE).cast("int").alias("tiles"),
                      F.col("first.id").alias("first"), F.col("first.n").alias("first_n")))
    tile = F.pmod(F.xxhash64("id"), "tiles").cast("int")
    entries = stored(listed.join(shared, "entry")
                     .select("entry", "id", "n", "members", "tiles", tile.alias("tile"), "first", "first_n"))
    bits = single.select("id", "bits")

    found = _links(_first_candidates(entries, bits, similarity), rows, shingle_words, similarity)
    labels = saved(component_labels(found))
    # The two documents of a small entry have met. In others each tile meets every other one, and itself, once.
    labelled = (entries.filter("members > 2").join(labels.withColumnRenamed("node", "id"), "id", "left")
                .select("entry", "tile", "tiles", "id", "n", F.coalesce("label", "id").alias("label")))
    unsettled = labelled.groupBy("entry").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    labelled = labelled.join(unsettled.filter("least != most").select("entry"), "entry", "left_semi")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    rest = (labelled.select("entry", "tile", "id", "n", "label", other)
            .select("entry", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                    "tile", "id", "n", "label").join(bits, "id"))
    more = _links(_candidates(rest, similarity), rows, shingle_words, similarity)
    labels = saved(component_labels(found.union(more)))
    groups = (nodes.join(labels.withColumnRenamed("node", "id"), "id", "left")
              .select("content", F.coalesce("label", "id").alias("component_id")))
    return (sets.select("id", "n", "content").join(groups, "content", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
