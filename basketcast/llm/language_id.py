"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to ``order`` bytes long holds how
often each byte followed. A byte's probability comes from the longest context
that is known; where the byte is new, the context's escape probability is
charged and the next shorter context is asked (method C). The statistics are
frozen after training, so the cost in bits of every (context, byte) is put in
one table, and a text's language is the one with the shortest exact code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import slices

ORDER = 2
#: About so many labelled rows of each language are used for training.
TRAINING_ROWS = 3000
#: Costs are whole multiples of 2^-9 bits, so sums do not depend on their order.
SCALE = 512


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters without case, one each for digits, marks and blanks, and bytes above ASCII."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        c = chr(b).lower()
        table[b] = b - 128 + 29 if b >= 128 else (
            ord(c) - ord("a") + 3 if "a" <= c <= "z" else 2 if c.isdigit() else 0 if b <= 32 or b == 127 else 1)
    return table


SYMBOLS = _symbols()
ALPHABET = int(SYMBOLS.max()) + 1
#: Bits a byte of a code that knows no language. Text that no language makes shorter is in none of them.
PLAIN_BITS = float(np.log2(ALPHABET))


def context_codes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(code of each byte with its ``order`` bytes before it; first byte of each text).

    Blanks stand before the first byte of a text.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    symbols = (SYMBOLS[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]].astype(np.int32)
               if data is not None else np.zeros(0, np.int32))
    starts, codes = offsets[:-1] - offsets[0], symbols.copy()
    for back in range(1, order + 1):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back] if back < len(symbols) else 0
        for k in range(back):  # not from the text before
            inside = starts + k
            earlier[inside[inside < len(symbols)]] = np.where(
                inside < offsets[1:] - offsets[0], 0, earlier[np.minimum(inside, len(symbols) - 1)])[inside < len(symbols)]
        codes += earlier * ALPHABET ** back
    return codes, starts


@dataclass(frozen=True)
class Model:
    """Languages in order, and the cost of each context code in each language."""

    languages: list[str]
    costs: np.ndarray
    order: int


def _costs(counts: np.ndarray, order: int) -> np.ndarray:
    """Cost table of one language from its counts by (context, byte), by method C."""
    levels = [counts.reshape(-1, ALPHABET)]
    for _ in range(order):  # a shorter context sums over its oldest byte
        levels.append(levels[-1].reshape(ALPHABET, -1, ALPHABET).sum(axis=0))
    chance = np.full((1, ALPHABET), 1 / ALPHABET)
    for level in reversed(levels):
        below = np.tile(chance, (len(level) // len(chance), 1))
        total, kinds = level.sum(axis=1, keepdims=True), (level > 0).sum(axis=1, keepdims=True)
        # Bytes seen here are not asked for again below.
        unseen = np.where(level > 0, 0, below).sum(axis=1, keepdims=True)
        known = level / np.maximum(total + np.where(unseen > 0, kinds, 0), 1)
        escaped = below * kinds / np.maximum(total + kinds, 1) / np.where(unseen > 0, unseen, 1)
        chance = np.where(total == 0, below, np.where(level > 0, known, escaped))
    return np.minimum(-np.log2(chance.reshape(-1)) * SCALE, np.iinfo(np.int16).max).round().astype(np.int16)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = TRAINING_ROWS, order: int = ORDER) -> Model:
    """Learn from about ``rows_per_language`` rows of each language, chosen by a hash of the id.

    Rows without text or language are left out. The model's size depends on the
    number of languages and the order only.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = sorted((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect())
    languages = [lang for lang, _ in sizes]
    if not languages:
        return Model([], np.zeros((ALPHABET ** (order + 1), 0), np.int16), order)
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(1.0, rows_per_language / n))])
    place = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    sample = (rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
              .select("text", place[F.col("lang")].alias("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            codes, starts = context_codes(batch.column("text"), order)
            lengths = np.diff(starts, append=len(codes))
            keys = np.repeat(batch.column("lang").to_numpy().astype(np.int64), lengths) * ALPHABET ** (order + 1) + codes
            key, n = np.unique(keys, return_counts=True)
            yield pa.record_batch([pa.array(key), pa.array(n)], ["key", "n"])

    counted = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), ALPHABET ** (order + 1)))
    counts.reshape(-1)[counted["key"].to_numpy(np.int64)] = counted["n"].to_numpy(float)
    return Model(languages, np.stack([_costs(c, order) for c in counts], axis=1), order)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, bits): the language with the shortest code, its share of the evidence, and its bits a byte.

    Text that is null or has no letter is ``und`` with score 0 and no bits, and so
    is all text when no language was learned. On a tie the first language by name wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"),
                       F.when(has_letter(F.col(text_col)), F.col(text_col)).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            texts = batch.column("text")
            filled = np.flatnonzero(~np.asarray(texts.is_null().to_numpy(zero_copy_only=False)))
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            rates = np.full(len(texts), np.nan)
            if len(filled) and known.languages:
                codes, starts = context_codes(texts.take(pa.array(filled)), known.order)
                bits = np.add.reduceat(known.costs[codes], starts, axis=0, dtype=np.int64) / SCALE
                names[filled] = np.array(known.languages, object)[bits.argmin(axis=1)]
                rates[filled] = bits.min(axis=1) / np.diff(starts, append=len(codes))
                scores[filled] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(scores),
                                   pa.array(rates, from_pandas=True)], ["id", "lang_pred", "score", "bits"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, "
                                    "bits double")
