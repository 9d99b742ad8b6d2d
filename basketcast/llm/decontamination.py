"""Benchmark decontamination by a prefix-filtered set join.

Benchmark items are cut into windows of ``window`` consecutive words. The words
of a window are ordered by their frequency in the documents. A window can only
occur where its rarest word does, so that word is the prefix which is joined
with the documents. Length and position bounds and a comparison of all words of
the window then confirm each candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import ascii_lower, broadcast_if_small, saved, without_ids

WINDOW = 13
#: Tables of at most this many windows or words are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters as written; an end may hold an empty word."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def words(text: Column) -> Column:
    """Words with A to Z lower-cased."""
    return F.array_remove(_split(ascii_lower(text)), "")


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item_id, length, window): every run of ``window`` words, or the whole shorter item."""
    length = F.least(F.size("w"), F.lit(window))
    return (items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("w"))
            .filter("size(w) > 0")
            .select("item_id", "w", length.alias("length"),
                    F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("start"))
            .select("item_id", "length", F.slice("w", F.col("start") + 1, F.col("length")).alias("window"))
            .distinct())


def _prefixes(docs: DataFrame, text_col: str, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word and that word's place; windows that cannot occur are gone."""
    # Lower-casing all letters is cheaper than A to Z only, and words that differ after it differ anyway.
    places = (windows.select("*", F.posexplode("window").alias("place", "word"))
              .withColumn("word", F.lower("word")))
    vocabulary = broadcast_if_small(saved(places.select("word").distinct()), BROADCAST_ROWS)
    frequency = (docs.select(F.explode_outer(_split(F.col(text_col))).alias("word"))
                 .select(F.lower("word").alias("word"))
                 .join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n")))
    return (places.join(frequency, "word", "left")
            .groupBy("item_id", "length", "window")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
            .filter("rarest.n > 0")
            .select("item_id", "length", "window", "rarest.word", "rarest.place"))


def window_occurrences(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """(id, start, length, item_id): each place in a document where a window of an item occurs."""
    windows = saved(benchmark_windows(items, item_id_col, item_text_col, window))
    prefixes = broadcast_if_small(saved(_prefixes(docs, text_col, windows)), BROADCAST_ROWS)
    # The outer form, as Spark guards the plain one by a filter that splits every text once more.
    # Each word goes with its surroundings only, never with the whole document.
    first = F.greatest(F.col("pos") - (window - 1), F.lit(0))
    tokens = (docs.select(F.col(id_col).alias("id"), _split(F.col(text_col)).alias("w"))
              .select("id", "w", F.posexplode_outer("w").alias("pos", "word"))
              .select("id", "pos", F.lower("word").alias("word"),
                      F.when(F.col("w")[0] == "", 1).otherwise(0).alias("blank"), first.alias("first"),
                      F.slice("w", first + 1, F.lit(2 * window - 1)).alias("around")))
    start = F.col("pos") - F.col("place")
    return (tokens.join(prefixes, "word")
            .filter((start >= F.col("first"))
                    & (start - F.col("first") + F.col("length") <= F.size("around")))
            .filter(F.transform(F.slice("around", start - F.col("first") + 1, F.col("length")), ascii_lower)
                    == F.col("window"))
            .select("id", (start - F.col("blank")).alias("start"), "length", "item_id"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  min_share: int = 20) -> DataFrame:
    """Per document: n_words, n_hit, n_items, item_ids (sorted as text) and contaminated.

    A word is hit when it lies in an occurrence of a window. A document is
    contaminated when at least one in ``min_share`` of its words is hit.
    Texts that are null or have no word are clean; items without words match
    nothing; an item without an id counts for hits but is not listed.
    """
    found = saved(window_occurrences(docs, items, id_col, text_col, item_id_col, item_text_col, window))
    hit = (found.select("id", "start", "length").distinct()
           .select("id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
           .groupBy("id").agg(F.count("*").alias("n_hit")))
    listed = (found.select("id", F.col("item_id").cast("string").alias("item_id")).distinct()
              .groupBy("id").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    per_doc = saved(hit.join(listed, "id"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    blanks = F.when(F.col("w")[0] == "", 1).otherwise(0) + F.when(
        (F.size("w") > 1) & (F.element_at("w", -1) == ""), 1).otherwise(0)
    return (docs.select(F.col(id_col).alias("id"), _split(F.col(text_col)).alias("w"))
            .select("id", (F.size("w") - blanks).cast("long").alias("n_words"))
            .join(per_doc, "id", "left")
            .select("id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * min_share >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that are not contaminated."""
    return without_ids(docs, id_col, contamination(docs, items, id_col, **options).filter("contaminated"))
