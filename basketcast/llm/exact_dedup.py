"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks
are sorted and numbered, so equal blocks have equal integer names. Then the
names of adjacent blocks are paired, the distinct pairs are sorted and
numbered, and so on until one name per document is left. Names stand for
contents, not hashes: two documents have the same identity exactly when their
texts are equal.

Blocks are first told apart by a 64-bit hash. Those that share a hash are then
compared by their bytes, so a hash collision cannot join two texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.common import ascii_lower, saved, without_ids

BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, id_col: str, text: Column, block_bytes: int, hasher) -> DataFrame:
    """One row per block: id, pos, n (blocks of the document), h, block; the text's digest at pos 0."""
    size = F.greatest(F.ceil(F.octet_length("_bytes") / F.lit(block_bytes)), F.lit(1)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.col("n") - 1),
                         lambda i: F.substring(F.col("_bytes"), i * block_bytes + 1, F.lit(block_bytes)))
    return (docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("_bytes"))
            .withColumn("n", size)
            .select("id", "n", "_bytes", F.posexplode_outer(pieces).alias("pos", "block"))
            .select("id", "n", "pos", hasher(F.col("block")).alias("h"), "block",
                    F.when(F.col("pos") == 0, F.sha2("_bytes", 256)).alias("sha256")))


def _named(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Number distinct rows in sorted order within each partition."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _first_names(docs, id_col, text, block_bytes, hasher) -> DataFrame:
    """(id, n, pos, name, sha256) with equal names exactly for equal blocks."""
    refs = saved(_blocks(docs, id_col, text, block_bytes, hasher).drop("block"))
    hashes = refs.groupBy("h").agg(F.count("*").alias("uses"))
    names = saved(_named(hashes, ["h"]))
    repeated = names.filter("uses > 1").select("h")
    holders = refs.join(repeated, "h", "left_semi").select(F.col("id").alias("_holder")).distinct()
    copies = _blocks(docs.join(holders, docs[id_col] == holders["_holder"], "left_semi"),
                     id_col, text, block_bytes, hasher)
    clashing = saved(copies.select("h", "block").distinct()
                     .groupBy("h").agg(F.count("*").alias("contents")).filter("contents > 1").select("h"))
    plain = refs.join(names, "h").select("id", "n", "pos", "name", "sha256", "h")
    if clashing.isEmpty():
        return plain.drop("h")
    # Different blocks with one hash get names below zero, by their bytes.
    clashes = copies.join(clashing, "h", "left_semi")
    exact = saved(_named(clashes.select("h", "block").distinct(), ["h", "block"]))
    told_apart = (clashes.join(exact, ["h", "block"])
                  .select("id", "n", "pos", (-1 - F.col("name")).alias("name"), "sha256"))
    return plain.join(clashing, "h", "left_anti").drop("h").unionByName(told_apart)


def document_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        block_bytes: int = BLOCK_BYTES,
                        normalise: Callable[[Column], Column] = ascii_lower,
                        hasher: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(id, level, name, sha256): equal (level, name) exactly when the normalised texts are equal.

    ``sha256`` is the lower-case hex digest of the normalised text in UTF-8. A null text counts as empty; all empty texts are equal. Ids must be unique.
    """
    rows = saved(_first_names(docs, id_col, normalise(F.col(text_col)), block_bytes, hasher))
    longest = rows.agg(F.max("n")).first()[0] or 1
    done, level = rows.filter("n = 1").select("id", F.lit(0).alias("level"), "name", "sha256"), 0
    while longest > 1:
        pairs = (rows.filter("n > 1")
                 .groupBy("id", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.first("n").alias("n"), F.max("sha256").alias("sha256"),
                      F.max(F.when(F.col("pos") % 2 == 0, F.struct("name"))).getField("name").alias("a"),
                      F.max(F.when(F.col("pos") % 2 == 1, F.struct("name"))).getField("name").alias("b"))
                 # A last block without a neighbour is paired with a mark that no other pair has.
                 .select("id", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "sha256", "a",
                         F.coalesce("b", F.lit(-(1 << 63))).alias("b")))
        pairs = saved(pairs)
        names = saved(_named(pairs.select("a", "b").distinct(), ["a", "b"]))
        rows = saved(pairs.join(names, ["a", "b"]).select("id", "n", "pos", "name", "sha256"))
        longest, level = (longest + 1) // 2, level + 1
        done = done.unionByName(rows.filter("n = 1").select("id", F.lit(level).alias("level"), "name", "sha256"))
    return done


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, keep_id, group_size, sha256) per document; ``keep_id`` is the largest id of equal texts."""
    identities = document_identities(docs, id_col, text_col, **options)
    groups = saved(identities.groupBy("level", "name")
                   .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return identities.join(groups, ["level", "name"]).select("id", "keep_id", "group_size", "sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, with only the largest id of each group of equal texts."""
    return without_ids(docs, id_col, duplicate_groups(docs, id_col, text_col, **options).filter("id != keep_id"))
