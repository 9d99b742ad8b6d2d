"""Repeated passages from sparse suffixes.

Only the suffixes that start at minimiser positions are kept: of the word runs
in each window the one with the smallest hash. Two equal passages of at least
``passage_words`` words select the same positions, wherever they stand. The kept
suffixes are grouped by the hash of their leading words, and those that are not
alone go on. Around each of their positions, every passage is looked up by a hash
of all its words, and counts as repeated only when that occurs again.

Suffixes are not sorted. In sorted order a neighbour shares the most words to the
right, while the partner of a passage may share fewer there and more to the left,
so comparing neighbours alone would lose passages.

The passages around one position form a stretch. Copies of a stretch are counted
as one, and only different stretches are compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import slices, stored

PASSAGE_WORDS = 50
LEAD_WORDS = 25
FACTOR = 0x9E3779B97F4A7C15


def _hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text: runs without ASCII blanks, with A to Z lower-cased."""
    runs = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = runs.flatten().dictionary_encode()
    distinct = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    words = distinct[np.asarray(coded.indices)] if len(coded) else distinct
    blank, offsets = np.uint64(xxhash.xxh64_intdigest(b"")), np.asarray(runs.offsets) - np.asarray(runs.offsets)[0]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = words[a:b]
        yield text[text != blank]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, factor, done = np.zeros(len(words) - length + 1, np.uint64), 1, 0
    power, block = words * np.uint64(FACTOR), 1  # hashes of runs of 1, 2, 4, ... words
    while length:
        if length & 1:
            out += power[done:done + len(out)] * np.uint64(factor)
            done, factor = done + block, factor * pow(FACTOR, block, 1 << 64) % (1 << 64)
        length >>= 1
        if length:
            power = power[:-block] + power[block:] * np.uint64(pow(FACTOR, block, 1 << 64))
            block *= 2
    return _mixed(out)


def minimisers(words: np.ndarray, passage: int, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """(lead hashes, selected place for each passage start); empty for texts shorter than a passage."""
    leads, width = _run_hashes(words, lead), passage - lead + 1
    if len(leads) < width:
        return leads, np.zeros(0, np.int64)
    picks = [np.lib.stride_tricks.sliding_window_view(leads[i:i + (1 << 16) + width - 1], width).argmin(axis=1) + i
             for i in range(0, len(leads) - width + 1, 1 << 16)]
    place = np.concatenate(picks)
    return leads, place + np.arange(len(place)) - np.concatenate([np.full(len(p), i << 16) for i, p in enumerate(picks)])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS, lead_words: int = LEAD_WORDS) -> DataFrame:
    """(id, n_repeated, spans, later_spans) for documents with repeated passages.

    ``spans`` lists the word ranges (start, end exclusive) covered by runs of
    ``passage_words`` words that occur at another place too, in this or another
    document; ``later_spans`` those that have an earlier occurrence, by id and
    place, and can go without losing text. Documents without any are not listed.
    Null and short texts have none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 4 << 20)):
            ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for i, words in zip(batch.column("id").to_pylist(), _hashes(batch.column("text"))):
                leads, place = minimisers(words, passage_words, lead_words)
                keys.append(leads[np.unique(place)])
                ids.append(np.full(len(keys[-1]), i))
            yield pa.record_batch([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))],
                                  ["id", "lead"])

    suffixes = stored(rows.mapInArrow(select, "id long, lead long"))
    alike = suffixes.groupBy("lead").agg(F.count("*").alias("n")).filter("n > 1").select("lead")
    going_on = (suffixes.join(stored(alike), "lead").groupBy("id")
                .agg(F.collect_set("lead").alias("leads")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 4 << 20)):
            ids, starts, contents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            runs, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for i, known, words in zip(batch.column("id").to_pylist(), batch.column("leads"),
                                       _hashes(batch.column("text"))):
                leads, place = minimisers(words, passage_words, lead_words)
                start = np.flatnonzero(np.isin(leads[place], known.values.to_numpy().view(np.uint64)))
                heads = np.flatnonzero(np.diff(place[start], prepend=-1))
                sizes.append(np.diff(heads, append=len(start)))
                runs.append(_run_hashes(words, passage_words)[start])
                offset = (start - np.repeat(start[heads], sizes[-1])).astype(np.uint64)
                contents.append(np.add.reduceat(_mixed(runs[-1] + offset * np.uint64(FACTOR)), heads))
                starts.append(start[heads])
                ids.append(np.full(len(heads), i))
            ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            yield pa.record_batch([pa.array(np.concatenate(ids)), pa.array(np.concatenate(starts)),
                                   pa.array(np.concatenate(contents).view(np.int64)),
                                   pa.ListArray.from_arrays(ends, pa.array(np.concatenate(runs).view(np.int64)))],
                                  ["id", "start", "content", "runs"])

    stretches = stored(rows.join(going_on, "id")
                       .mapInArrow(extend, "id long, start long, content long, runs array<long>"))
    # Each content with its number of copies and the first of them.
    contents = stored(stretches.groupBy("content")
                      .agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "runs")).alias("first")))
    passages = (contents.select("content", "n", "first.id", "first.start", F.posexplode("first.runs").alias("offset", "run"))
                .withColumn("here", F.struct("id", (F.col("start") + F.col("offset")).alias("start"))))
    repeats = stored(passages.groupBy("run").agg(F.sum("n").alias("n"), F.min("here").alias("earliest"))
                     .filter("n > 1").drop("n"))
    found = (passages.join(repeats, "run")
             .groupBy("content", F.struct("id", "start").alias("first"))
             .agg(F.collect_list("offset").alias("repeated"),
                  F.collect_list(F.when(F.col("here") != F.col("earliest"), F.col("offset"))).alias("again")))
    # A copy that is not the first has all its repeated passages from earlier places.
    later = F.when(F.struct("id", "start") == F.col("first"), F.col("again")).otherwise(F.col("repeated"))
    places = (stretches.select("id", "start", "content").join(found, "content")
              .groupBy("id").agg(F.collect_list(F.struct("start", "repeated", later.alias("later"))).alias("places")))

    def passage_starts(places: pa.StructArray, name: str) -> np.ndarray:
        offsets = places.field(name)
        return (np.repeat(places.field("start").to_numpy(), pc.list_value_length(offsets).to_numpy())
                + offsets.flatten().to_numpy())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for places in batch.column("places"):
                spans, again = (_spans(passage_starts(places.values, c), passage_words) for c in ("repeated", "later"))
                out.append({"n_repeated": sum(s["end"] - s["start"] for s in spans), "spans": spans,
                            "later_spans": again})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array([r[c] for r in out], t) for c, t in
                       (("n_repeated", pa.int64()), ("spans", kind), ("later_spans", kind))]
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_repeated", "spans", "later_spans"])

    span = "array<struct<start: long, end: long>>"
    return places.mapInArrow(merge, f"id long, n_repeated long, spans {span}, later_spans {span}")


def _spans(starts: np.ndarray, length: int) -> list[dict]:
    """Union of the ranges of ``length`` from each start."""
    starts = np.sort(starts)
    if not len(starts):
        return []
    heads = np.flatnonzero(np.diff(starts, prepend=starts[0] - length - 1) > length)
    ends = starts[np.append(heads[1:], len(starts)) - 1] + length
    return [{"start": a, "end": b} for a, b in zip(starts[heads].tolist(), ends.tolist())]
