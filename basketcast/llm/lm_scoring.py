"""Log-probabilities of texts under a weighted backoff automaton.

The automaton's states are the word histories seen in training. A state has an
arc for each word that followed it, with the smoothed log-probability of that
word, and a failure arc to the next shorter history with its backoff weight.
Smoothing is hierarchical: p(w | h) = (c(hw) + b p(w | h')) / (c(h) + b), where
h' is h without its oldest word and b the ``backoff`` strength.

The model grows with the corpus, so no machine holds it whole. Documents are
grouped in blocks. A block asks for the counts of its own n-grams, which are
added up over all blocks by parts of the n-grams, and then traverses the part of
the automaton that its texts can reach. Each block asks once for an n-gram,
however frequent, so frequent n-grams do not pile up.

Words are numbered first, over all blocks. An n-gram is then its history's place
in the same request and a word's number, about two bytes each where hashes of
n-grams would take more than five, and no two n-grams are ever taken for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import saved, slices

ORDER = 3
BACKOFF = 50.0
BLOCK_BYTES = 12 << 20
#: N-grams of all blocks that meet in one group, about.
GROUP_KEYS = 4_000_000
BASE = 0.1
#: Stands before and after each text; no word has a blank.
BORDER = np.uint64(xxhash.xxh64_intdigest(b" "))
BLOCK = ("block long, ids binary, ends binary, training binary, vocabulary binary, tokens binary, "
         "n_tokens long, n_training long")


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers, byte by byte of their places."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).reshape(-1)


def _parts(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The part, of 2 ** ``bits``, that each pair of words belongs to."""
    x = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - bits)


def _blocks(docs: DataFrame, id_col: str, text_col: str, training: Column, block_bytes: int) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 33
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if size >= block_bytes:
                yield block(held, number)
                held, size, number = [], 0, number + 1
        if held:
            yield block(held, number)

    def block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        ids = np.concatenate([b.column("id").to_numpy() for b in held])
        learns = np.concatenate([b.column("training").to_numpy(zero_copy_only=False) for b in held])
        hashes, sizes = [], []
        for batch in held:
            words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            flat = words.flatten()
            filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
            ends = np.asarray(words.offsets)[1:] - np.asarray(words.offsets)[0]
            ends = np.append(0, np.cumsum(filled))[ends]  # blanks at a text's ends leave empty words
            coded = flat.filter(pa.array(filled)).dictionary_encode()
            distinct = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()],
                                np.uint64)
            hashes.append(np.insert(distinct[np.asarray(coded.indices)] if len(coded) else distinct, ends, BORDER))
            sizes.append(np.diff(ends, prepend=0) + 1)
        lengths = np.concatenate(sizes)
        vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        row = [number, pack(ids), pack(np.cumsum(lengths)), pack(learns.view(np.uint8)), pack(vocabulary),
               pack(tokens.astype(np.uint32)), len(tokens), int(lengths[learns].sum())]
        return pa.record_batch([pa.array([v]) for v in row], [f.split()[0] for f in BLOCK.split(", ")])

    return saved(rows.mapInArrow(cut, BLOCK))


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    """One row a block with its answers in the order of their parts."""
    columns = [c for c in answers.columns if c != "block"]
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))


def _numbered(blocks: DataFrame, bits: int) -> DataFrame:
    """The blocks with ``words``: number and training count of each word of their vocabularies.

    Frequent words get small numbers, which pack well. Every block asks every
    part, so the answers also add up to the number of distinct training words.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            words, tokens = unpack(row["vocabulary"], np.uint64), unpack(row["tokens"], np.uint32)
            lengths = np.diff(unpack(row["ends"], np.int64), prepend=0)
            learns = np.repeat(unpack(row["training"], np.uint8), lengths)
            counts = np.bincount(tokens, learns, len(words)).astype(np.uint32)
            cuts = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            yield pa.record_batch([
                pa.array(range(1 << bits)), pa.array([row["block"]] * (1 << bits)),
                pa.array([pack(np.diff(words[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([pack(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["part", "block", "words", "counts"])

    def number(group: pa.Table) -> pa.Table:
        words = [np.cumsum(unpack(w.as_py(), np.uint64), dtype=np.uint64) for w in group.column("words")]
        counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in group.column("counts")])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        numbers = np.empty(len(distinct), np.uint64)
        numbers[np.argsort(-totals.astype(np.int64), kind="stable")] = np.arange(len(distinct), dtype=np.uint64)
        numbers = (numbers << np.uint64(bits)) + np.uint64(group.column("part")[0].as_py())
        if len(numbers) and numbers.max() >> np.uint64(32):
            raise ValueError("more distinct words than 32-bit numbers")
        places = np.split(place, np.cumsum([len(w) for w in words])[:-1])
        return pa.table({"block": group.column("block"), "part": group.column("part"),
                         "numbers": pa.array([pack(numbers[p].astype(np.uint32)) for p in places], pa.binary()),
                         "totals": pa.array([pack(totals[p]) for p in places], pa.binary()),
                         "types": pa.array([int((totals > 0).sum())] * len(places), pa.int64())})

    answers = (blocks.mapInArrow(ask, "part long, block long, words binary, counts binary").groupBy("part")
               .applyInArrow(number, "block long, part long, numbers binary, totals binary, types long"))
    return blocks.join(_by_block(answers, "words"), "block")


class _Level(NamedTuple):
    """The distinct n-grams of a block of one length, those of a part together."""

    keys: np.ndarray  # place of the history, or its number if it is one word, and number of the last word
    place: np.ndarray  # where in ``keys`` the n-gram is that ends at each token
    whole: np.ndarray  # whether so many words stand before the token
    cuts: np.ndarray  # where each part begins, and the end
    base: np.ndarray  # the place that each part's histories count from


class _Texts:
    """The texts of a block as numbered words."""

    def __init__(self, block: dict):
        self.ids, self.ends = unpack(block["ids"], np.int64), unpack(block["ends"], np.int64)
        lengths = np.diff(self.ends, prepend=0)
        self.first = self.ends - lengths
        self.learns = np.repeat(unpack(block["training"], np.uint8), lengths)
        tokens = unpack(block["tokens"], np.uint32)
        self.words = np.concatenate([unpack(a["numbers"], np.uint32) for a in block["words"]])[tokens].astype(np.uint64)
        self.seen = np.concatenate([unpack(a["totals"], np.uint64) for a in block["words"]])[tokens].astype(float)
        # Words since the border before the text, which counts as one.
        self.before = np.arange(1, len(tokens) + 1) - np.repeat(self.first, lengths)

    def levels(self, order: int, bits: int) -> Iterator[_Level]:
        """The n-grams of 2 to ``order`` words, each part's together; longer ones stay in the part of their first two."""
        if order < 2:
            return
        history = np.roll(self.words, 1)
        history[self.first] = self.words[self.ends - 1]  # a border, like the end of any text
        keys, place = np.unique(history << np.uint64(32) | self.words, return_inverse=True)
        parts = _parts(keys, bits).astype(np.uint16 if bits <= 16 else np.uint64)
        moved = np.argsort(parts, kind="stable")
        ranks = np.empty_like(moved)
        ranks[moved] = np.arange(len(moved))
        cuts = np.searchsorted(parts[moved], np.arange(1 << bits, dtype=parts.dtype))
        level = _Level(keys[moved], ranks[place], np.ones(len(place), bool), np.append(cuts, len(keys)),
                       np.zeros(1 << bits, np.int64))
        yield level
        for n in range(2, order):
            whole = self.before >= n
            history = np.roll(level.place, 1)[whole].astype(np.uint64)
            keys, found = np.unique(history << np.uint64(32) | self.words[whole], return_inverse=True)
            place = np.zeros(len(whole), np.int64)
            place[whole] = found
            level = _Level(keys, place, whole, np.searchsorted(keys >> np.uint64(32), level.cuts.astype(np.uint64)),
                           level.cuts[:-1])
            yield level


def _requests(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """Each block's distinct n-grams and their training counts, by part and length."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            texts, asked = _Texts(row), [([], [], []) for _ in range(1 << bits)]
            for level in texts.levels(order, bits):
                counts = np.bincount(level.place[level.whole], texts.learns[level.whole], len(level.keys)).astype(np.uint32)
                histories, words = (level.keys >> np.uint64(32)).astype(np.uint32), level.keys.astype(np.uint32)
                for part, a, b, base in zip(asked, level.cuts, level.cuts[1:], level.base):
                    for column, values in zip(part, (np.diff(histories[a:b], prepend=np.uint32(base)), words[a:b], counts[a:b])):
                        column.append(pack(values))
            yield pa.record_batch([pa.array(range(1 << bits)), pa.array([row["block"]] * (1 << bits)),
                                   *[pa.array(column, pa.list_(pa.binary())) for column in zip(*asked)]],
                                  ["part", "block", "histories", "words", "counts"])

    return blocks.mapInArrow(ask, "part long, block long, histories array<binary>, words array<binary>, "
                                  "counts array<binary>")


def _totals(requests: DataFrame, order: int) -> DataFrame:
    """(block, part, totals): training counts over all blocks of the n-grams of each request, in their order."""
    def add(group: pa.Table) -> pa.Table:
        out, places = [[] for _ in range(len(group))], None
        for n in range(order - 1):
            column = lambda name, kind: [unpack(v[n].as_py(), kind) for v in group.column(name)]
            histories = [np.cumsum(h, dtype=np.uint64) for h in column("histories", np.uint32)]
            ends = np.cumsum([len(h) for h in histories])[:-1]
            if places:  # a history is named by its place among the block's own n-grams
                histories = [p[h] for p, h in zip(places, histories)]
            keys = np.concatenate(histories).astype(np.uint64) << np.uint64(32) | np.concatenate(column("words", np.uint32))
            distinct, place = np.unique(keys, return_inverse=True)
            totals = np.bincount(place, np.concatenate(column("counts", np.uint32)), len(distinct)).astype(np.uint64)
            places = np.split(place, ends)
            for answer, p in zip(out, places):
                answer.append(pack(totals[p]))
        return pa.table({"block": group.column("block"), "part": group.column("part"),
                         "totals": pa.array(out, pa.list_(pa.binary()))})

    return requests.groupBy("part").applyInArrow(add, "block long, part long, totals array<binary>")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the rows where ``training`` is true and score all rows.

    Words are runs without ASCII blanks, with A to Z lower-cased; the end of a
    text counts as one more token. Returns id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 of the smoothed word frequencies)
    and score (log10 of the automaton's probability). Null counts as empty.
    """
    blocks = _blocks(docs, id_col, text_col, training, block_bytes)
    size = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("n_training").alias("learned")).first()
    learned = size["learned"] or 0
    bits = lambda keys: max(6, int(np.ceil(np.log2(max(1, keys / GROUP_KEYS)))))
    word_bits, bits = bits(size["all"] or 0), bits((order - 1) * (size["all"] or 0))
    numbered = _numbered(blocks, word_bits)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
            texts, types = _Texts(row), sum(a["types"] for a in row["words"])
            seen = texts.seen
            base = (seen + BASE) / (learned + BASE * (types + 1))
            chance, state = base, np.roll(seen, 1)  # the history is what ended a word earlier
            state[texts.first] = seen[texts.ends - 1]  # a border, like the end of any text
            for n, level in enumerate(texts.levels(order, bits)):  # from the shortest history up, as failure arcs lead down
                arc = np.concatenate([unpack(a["totals"][n], np.uint64) for a in row["grams"]])[level.place].astype(float)
                known = level.whole & (state > 0)
                chance = np.where(known, (arc + backoff * chance) / (state + backoff), chance)
                state = np.roll(arc, 1)
            starts = np.append(0, texts.ends[:-1])
            add = lambda x: pa.array(np.add.reduceat(x, starts))
            yield pa.record_batch([
                pa.array(texts.ids), pa.array(texts.ends - starts), add((seen > 0).astype(np.int64)),
                pa.array(np.full(len(starts), learned)), add(np.log10(base)), add(np.log10(chance))],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (numbered.join(_by_block(_totals(_requests(numbered, order, bits), order), "grams"), "block")
            .mapInArrow(traverse, "id long, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double"))
