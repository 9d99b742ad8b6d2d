"""Spelling variants: words of a corpus that are one edit apart, by finite-state composition.

The vocabulary is a minimal acceptor. Composed with a transducer that makes one
edit, and with the acceptor again, it accepts the pairs of words one inserted,
deleted or replaced character apart.

The composition is split by the state it starts from. If the longer word has m
characters, the edit leaves its first m // 2 characters or those after the next
one alone. So words are sent by length and by either of these parts, and each
group composes the acceptor of what remains of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import saved, slices, stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form occurs at least so many times as often as the word.
DOMINANCE = 2

State = tuple[bool, dict[str, int]]


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, n): how often each run of letters occurs, with A to Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 4 << 20)):
            runs = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), f"[^{LETTERS}]+")
            counts = runs.flatten().value_counts()
            yield pa.record_batch([counts.field("values"), counts.field("counts")], ["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .filter("word != ''").groupBy("word").agg(F.sum("n").alias("n")))


def acceptor(words: list[str]) -> tuple[list[State], int]:
    """(states, start) of the minimal acceptor of sorted distinct words; a state's arcs lead to earlier states."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[tuple[list, dict[str, int]]] = [([False], {})]  # states that may still get arcs
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            (final,), arcs = path.pop()
            key = (final, *arcs.items())
            if key not in known:
                known[key] = len(states)
                states.append((final, arcs))
            path[-1][1][last[len(path) - 1]] = known[key]

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path += [([False], {}) for _ in word[shared:]]
        path[-1][0][0] = True
        last = word
    close(0)
    states.append((path[0][0][0], path[0][1]))
    return states, len(states) - 1


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs (longer or smaller word, other word) of sorted distinct words that are one edit apart; some may repeat.

    A place in the composition is a state of either acceptor and whether the edit
    is made; the characters read so far hang on it as a chain.
    """
    states, start = acceptor(words)
    todo = [(start, start, False, None)]
    while todo:
        a, b, edited, read = todo.pop()
        (final, arcs), (other_final, others) = states[a], states[b]
        if edited:
            if final and other_final:
                left, right, chain = [], [], read
                while chain:
                    c, d, chain = chain
                    left.append(c)
                    right.append(d)
                yield "".join(reversed(left)), "".join(reversed(right))
            todo += [(s, others[c], True, (c, c, read)) for c, s in arcs.items() if c in others]
            continue
        for c, s in arcs.items():
            todo.append((s, s, False, (c, c, read)))
            todo.append((s, b, True, (c, "", read)))
            todo += [(s, t, True, (c, d, read)) for d, t in arcs.items() if c < d]


def variant_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words of ``vocabulary`` (word, n) that are one edit apart."""
    length = F.char_length("word")
    both = vocabulary.withColumn("m", F.explode(F.array(length, length + 1)))
    half = F.floor(F.col("m") / 2).cast("int")
    end = F.col("m") - half - 1
    sides = F.explode(F.array(
        F.struct(F.lit(True).alias("head"), F.left("word", half).alias("same")),
        F.struct(F.lit(False).alias("head"), F.right("word", end).alias("same"))))
    parts = both.select("word", "n", "m", sides.alias("s")).select("m", "s.head", "s.same", "word", "n")
    # Words alone in their group have no partner there.
    groups = parts.groupBy("m", "head", "same").agg(F.count("*").alias("size")).filter("size > 1").drop("size")
    sorted_parts = (parts.join(groups, ["m", "head", "same"]).repartition("m", "head", "same")
                    .sortWithinPartitions("m", "head", "same", "word"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[str, str, int]] = []
        for (m, head, same), counts in _groups(batches):
            keep, cut = len(same), m // 2
            rest = sorted(w[keep:] if head else w[:len(w) - keep] for w in counts)
            for u, v in set(one_edit_pairs(rest)):
                u, v = (same + u, same + v) if head else (u + same, v + same)
                # The longer word has the group's length; a shared head was seen in the group of that head.
                if max(len(u), len(v)) == m and (head or u[:cut] != v[:cut]):
                    out += [(u, v, counts[v]), (v, u, counts[u])]
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                               ["word", "near", "near_n"])

    return sorted_parts.mapInArrow(compose, "word string, near string, near_n long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, int]]]:
    """((m, head, same), {word: n}) for each run of rows with equal keys."""
    key, counts = None, {}
    for batch in batches:
        for *new, word, n in zip(*(batch.column(c).to_pylist() for c in ("m", "head", "same", "word", "n"))):
            if new != key:
                if counts:
                    yield tuple(key), counts
                key, counts = new, {}
            counts[word] = n
    if counts:
        yield tuple(key), counts


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, form), whose chains never close."""
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")))
        reached = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``min_length`` letters that occurs ``min_count`` times.

    ``form`` is the most frequent word one edit away (of equally frequent ones the
    smallest by code point) if it occurs at least twice as often, else null;
    ``root`` is where following the forms ends. Texts that are null, empty or
    without letters have no words; very long ones and very long words are
    treated like others. Without such words the result is empty.
    """
    counts = word_counts(docs, text_col)
    words = stored(counts.filter((F.char_length("word") >= min_length) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = saved(variant_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    linked = (words.join(near, "word", "left")
              .withColumn("form_n", F.when(-F.col("best.n") >= DOMINANCE * F.col("n"), -F.col("best.n")))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n",
                      F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form")))
    ends = roots(linked.filter("form IS NOT NULL").select("word", "form"))
    return (linked.join(ends, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
