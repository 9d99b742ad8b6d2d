"""Packing of training examples into sequences as vector bin packing.

Every example needs tokens, one segment and loss-bearing tokens, and a sequence
has a limit on each. A sequence is filled by the dot-product heuristic: of the
examples that fit, it takes the one whose needs match the free room best, that
is, with the largest dot product of the two vectors, both as shares of the
limits.

Each task packs its own rows and needs no shuffle; it leaves at most one
sequence unfilled.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import slices


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


class Packer:
    """Places examples in sequences; the last sequence stays open between calls."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self._open()

    def _open(self) -> None:
        self.tokens, self.segments, self.loss = self.limits.tokens, self.limits.segments, self.limits.loss_tokens

    def _close(self) -> None:
        if self.segments < self.limits.segments:
            self.sequence += 1
            self._open()

    def pack(self, tokens: np.ndarray, loss_tokens: np.ndarray, cut: bool) -> np.ndarray:
        """Rows (example, start, length, sequence, offset) for all examples.

        With ``cut`` an example may be split to fill a sequence; all its tokens
        must then bear loss. Without, an example beyond a limit gets sequence -1.
        """
        most, out = self.limits, []
        need, loss = tokens.astype(float), loss_tokens.astype(float)
        example, start, left = np.arange(len(need)), np.zeros(len(need), np.int64), len(need)
        if not cut:
            beyond = (need > most.tokens) | (loss > most.loss_tokens)
            out += [(i, 0, tokens[i], -1, 0) for i in np.flatnonzero(beyond)]
            need[beyond], left = np.inf, left - int(beyond.sum())
        while left:
            if left * 2 < len(need):  # placed examples need infinitely much; leave them behind
                open_ = np.isfinite(need)
                need, loss, example, start = need[open_], loss[open_], example[open_], start[open_]
            # Each example needs one segment, which adds the same to every product.
            match = need * (self.tokens / most.tokens ** 2) + loss * (self.loss / most.loss_tokens ** 2)
            match[(need > self.tokens) | (loss > self.loss)] = -1
            k = int(match.argmax())
            if match[k] >= 0 and self.segments:
                size = int(need[k])
            elif cut and self.segments and min(self.tokens, self.loss) >= 1:
                k = int(np.where(np.isfinite(need), need, -1).argmax())
                size = min(self.tokens, self.loss)
            else:
                self._close()
                continue
            out.append((example[k], start[k], size, self.sequence, most.tokens - self.tokens))
            borne = size if cut else int(loss[k])
            self.tokens, self.segments, self.loss = self.tokens - size, self.segments - 1, self.loss - borne
            start[k] += size
            need[k], loss[k] = need[k] - size, loss[k] - borne
            if need[k] <= 0:
                need[k], left = np.inf, left - 1
            if not self.tokens:
                self._close()
        return np.array(out, np.int64).reshape(-1, 5)


def _first_sequence() -> int:
    """Sequence numbers of a task start at its own multiple of 2^33."""
    return TaskContext.get().partitionId() << 33


class WordTokenizer:
    """Token ids of texts by a tokenizer that treats white space as a border and drops it.

    Each distinct run of other characters is encoded once and remembered, up to
    a number of runs at which the memory starts afresh. If the tokenizer ignores
    case and ends words at punctuation, texts are lower-cased and cut there first:
    far fewer runs are then distinct, and plain words go straight to its model.
    """

    REMEMBERED = 1_000_000
    #: Runs encoded at a time; the tokenizer's own result is much larger than the ids.
    STEP = 4096
    #: Letters in every version of Unicode, without U+0130, whose lower case ends in an accent.
    LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
    #: Accents that may join the letter before them, which for some letters depends on its case.
    ACCENTS = "[\u0300-\u036f]"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = "" if any(t.isalpha() for t in added) else self._marks()
        self.border = f"([{self.LETTERS}])([{re.escape(marks)}])" if marks else None
        self.unchanged = "|".join([self.ACCENTS, *(f"(?i:{re.escape(t)})" for t in added)])
        self._forget()

    def _marks(self) -> str:
        """The ASCII marks and digits that end a word; none if the tokenizer does more to A-Z than lower-case them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return ""

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        if pieces(string.ascii_uppercase) != [string.ascii_lowercase]:
            return ""
        return "".join(m for m in string.punctuation + string.digits if pieces(f"a{m}a")[0] == "a")

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same token ids and fewer distinct runs."""
        if self.border is None:
            return texts
        simple = pc.replace_substring_regex(pc.ascii_lower(texts), self.border, r"\1 \2")
        return pc.if_else(pc.match_substring_regex(texts, self.unchanged), texts, simple)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # place of each run in ``ends``
        self.ids, self.ends = array("I"), array("q", [0])

    def _remember(self, run: str, ids: list[int]) -> None:
        self.known[run] = len(self.ends) - 1
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _places(self, runs: list[str]) -> np.ndarray:
        if len(self.known) > self.REMEMBERED:
            self._forget()
        new, others = [r for r in runs if r not in self.known], []
        for run in new:
            if self.border and run.isascii() and run.isalpha() and run.islower():
                self._remember(run, [token.id for token in self.model.tokenize(run)])
            else:
                others.append(run)
        for i in range(0, len(others), self.STEP):
            some = others[i:i + self.STEP]
            for run, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._remember(run, encoded.ids)
        return np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each followed by ``end_id``; where each text ends)."""
        runs = pc.ascii_split_whitespace(self._simplified(pc.fill_null(texts, "")))
        coded = runs.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = self._places(distinct)
        bounds = np.array(self.ends)
        table = np.append(np.array(self.ids, np.uint32), np.uint32(end_id))
        begins = np.append(bounds[places], len(table) - 1)
        sizes = np.append(bounds[places + 1] - bounds[places], 1)
        # The runs in order, with the end mark after each text's last one.
        ends = np.asarray(runs.offsets)[1:] - np.asarray(runs.offsets)[0]
        order = np.insert(np.asarray(coded.indices).astype(np.int64), ends, len(distinct))
        length = sizes[order]
        stops = np.cumsum(length)
        flat = table[np.repeat(begins[order] - (stops - length), length) + np.arange(stops[-1] if len(stops) else 0)]
        return flat, stops[ends + np.arange(len(ends))]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that its memory serves all tasks of the worker."""
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 2, limits: Limits = Limits(), slice_bytes: int = 1 << 20) -> DataFrame:
    """Tokenise documents and pack them; every token bears loss and documents may be cut.

    One row per piece: id, start (its document's ids before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. A null
    or empty text is its end id alone. Sequence numbers depend on how the input
    is split into tasks, so write the result before using it twice.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_path), Packer(limits, _first_sequence())
        for batch in (s for b in batches for s in slices(b, "text", slice_bytes)):
            flat, stops = tokenizer.encode(batch.column("text"), end_id)
            tokens = np.diff(stops, prepend=0)
            doc, start, length, sequence, offset = packer.pack(tokens, tokens, cut=True).T
            begin = (stops - tokens)[doc] + start
            data = flat.astype("<u4")
            ids = pa.array([data[a:a + n].tobytes() for a, n in zip(begin, length)], pa.binary())
            yield pa.record_batch([batch.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), ids,
                                   pa.array(tokens[doc]), pa.array(sequence), pa.array(offset)],
                                  ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, "
                                    "ids binary, doc_tokens long, sequence_id long, offset long")


def pack_examples(examples: DataFrame, id_col: str, tokens_col: str, loss_tokens_col: str,
                  limits: Limits = Limits()) -> DataFrame:
    """(id, sequence_id, offset) for instruction examples, which stay whole.

    Null counts are 0. An example beyond a limit by itself gets a null sequence.
    """
    rows = examples.select(F.col(id_col).alias("id"),
                           *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n)
                             for c, n in ((tokens_col, "tokens"), (loss_tokens_col, "loss"))))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, _first_sequence())
        for batch in batches:
            placed = packer.pack(batch.column("tokens").to_numpy(), batch.column("loss").to_numpy(), cut=False)
            example, _, _, sequence, offset = placed.T
            missing = sequence < 0
            yield pa.record_batch([batch.column("id").take(pa.array(example)), pa.array(sequence, mask=missing),
                                   pa.array(offset, mask=missing)], ["id", "sequence_id", "offset"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, sequence_id long, offset long")
