"""Personal data: patterns, and terms that give protected values away.

E-mail and IP addresses, card and phone numbers are found by pattern. A term can
disclose such a value without spelling it out, as a rare nickname beside one
person's address does. So the corpus is asked how often each term stands near
each value and how often it occurs at all: a term that stands mostly beside one
value, in enough different surroundings, reveals that value and is removed
wherever it stands. Occurrences with the same words around them count once, so
copies of a text neither make a term disclosing nor hide one that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketcast.llm.common import broadcast_if_small, saved

#: Kinds in the order in which spans at one place are listed. The looks behind and the possessive
#: repeats only save the regex engine from trying a long run again from each of its characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters on each side of a value that count as near.
NEAR = 80
#: A term reveals a value when at least this share of its different surroundings is near the value ...
DISCLOSURE = 0.5
#: ... and at least so many are.
SURROUNDINGS = 3
#: Terms on each side of an occurrence that make up its surroundings.
AROUND = 8
#: Characters read on each side of a value, so that the terms near it have their surroundings.
REACH = NEAR + 50 * AROUND
#: One document in so many is enough to rule out common words.
PROBE = 32
BROADCAST_ROWS = 200_000


def _holds(kind: str, text: Column) -> Column:
    """A cheap test that texts with a match of the pattern pass."""
    return {"email": text.contains("@"), "phone": text.contains("+"),
            "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][\x20-]?[0-9]")}.get(kind, F.lit(True))


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    part = lambda p: F.regexp_replace(p, "^0+", "")  # a part may be longer than any number type
    return (F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3)
                                          | (F.length(part(p)) == 3) & (part(p) <= "255")))
            .when(kind == "card", n.between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """(id, kind, start, end, value) for all matches in ``docs`` (id, text); places count code points."""
    found = F.array(*[
        F.when(_holds(kind, F.col("text")), F.struct(
            F.lit(kind).alias("kind"), F.split("text", pattern, -1).alias("gaps"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values")))
        for kind, pattern in patterns.items()])
    pieces = F.transform(F.col("m.gaps"), lambda gap, i: F.struct(
        F.length(gap).alias("gap"), F.get(F.col("m.values"), i).alias("value")))
    in_text = Window.partitionBy("id", "kind").orderBy("i")
    return (docs.select("id", F.explode_outer(found).alias("m")).filter(F.size("m.values") > 0)
            .select("id", "m.kind", F.posexplode_outer(pieces).alias("i", "p"))
            .filter("p.value IS NOT NULL").select("id", "kind", "i", "p.*")
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_text))
            .select("id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value"))


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_TERMS), "")


def _placed(terms: str) -> Column:
    """(term, place) for each item of the column ``terms``; the place is a hash of the terms around it."""
    return F.transform(terms, lambda term, i: F.struct(term.alias("term"), F.xxhash64(F.slice(
        terms, F.greatest(i - AROUND, F.lit(0)) + 1, F.least(i, F.lit(AROUND)) + AROUND + 1)).alias("place")))


def _wide(text: Column) -> Column:
    """Four bytes a code point, so that cutting takes the same time anywhere in a text."""
    return F.encode(text, "UTF-32")


def _cut(start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of the column ``_wide``."""
    return F.decode(F.substring(F.col("_wide"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")


def _terms_near(docs: DataFrame, values: DataFrame) -> DataFrame:
    """(value, term, place) for each term near each value."""
    holders = broadcast_if_small(saved(values.select("id").distinct()), BROADCAST_ROWS)
    listed = values.groupBy("id").agg(F.collect_list(F.struct("value", "start", "end")).alias("values"))
    beside = F.transform("values", lambda v: F.struct(
        v["value"].alias("value"), _cut(F.greatest(v["start"] - REACH, F.lit(0)), v["start"]).alias("before"),
        _cut(v["end"], v["end"] + REACH).alias("after")))
    placed = F.col("placed")
    return (docs.join(holders, "id", "left_semi").join(listed, "id").select("values", _wide(F.col("text")).alias("_wide"))
            .select(F.explode_outer(beside).alias("v"))
            .select(F.lower("v.value").alias("value"), _terms(F.col("v.before")).alias("before"),
                    _terms(F.col("v.value")).alias("within"), _terms(F.col("v.after")).alias("after"),
                    F.size(_terms(F.right("v.before", F.lit(NEAR)))).alias("n_before"),
                    F.size(_terms(F.left("v.after", F.lit(NEAR)))).alias("n_after"))
            .withColumn("terms", F.concat("before", "within", "after")).withColumn("placed", _placed("terms"))
            .select("value", F.explode_outer(F.concat(
                F.slice(placed, F.size("before") - F.col("n_before") + 1, F.col("n_before")),
                F.slice(placed, F.size("before") + F.size("within") + 1, F.col("n_after")))).alias("t"))
            .select("value", "t.term", "t.place"))


def _holders(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(id) of the documents with one of ``terms``."""
    found = (docs.select("id", F.explode_outer(_terms(F.col("text"))).alias("term")).join(terms, "term", "left_semi")
             .select("id").distinct())
    return broadcast_if_small(saved(found), BROADCAST_ROWS)


def _disclosing(docs: DataFrame, near: DataFrame, disclosure: float) -> DataFrame:
    """The rows of ``near`` (term, near) that have the share ``disclosure`` of the term's surroundings in ``docs``."""
    everywhere = (docs.select(_terms(F.col("text")).alias("terms")).select(F.explode_outer(_placed("terms")).alias("t"))
                  .select("t.term", "t.place").join(near.select("term"), "term", "left_semi").distinct()
                  .groupBy("term").agg(F.count("*").alias("n")))
    return (near.join(everywhere, "term", "left").filter(F.col("near") >= disclosure * F.coalesce("n", F.lit(0)))
            .select("term", "near"))


def disclosing_terms(docs: DataFrame, values: DataFrame, disclosure: float, surroundings: int) -> DataFrame:
    """(term) for words that reveal one of ``values``; ``docs`` has id and text."""
    near = (_terms_near(docs, values).distinct()
            .groupBy("value", "term").agg(F.count("*").alias("near")).filter(F.col("near") >= surroundings)
            .groupBy("term").agg(F.max("near").alias("near")))
    near = broadcast_if_small(saved(near), BROADCAST_ROWS)
    # A part of the documents has no more surroundings than all, so a term that fails there fails anyway.
    probe = docs.filter(F.pmod(F.xxhash64("id"), F.lit(PROBE)) == 0)
    near = broadcast_if_small(saved(_disclosing(probe, near, disclosure)), BROADCAST_ROWS)
    return _disclosing(docs.join(_holders(docs, near), "id", "left_semi"), near, disclosure).select("term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS) -> DataFrame:
    """(id, spans) for every document; a span has start, end (code points, end exclusive) and kind.

    Spans are in order of their start, then of ``KINDS``. Null counts as empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    values = saved(matches(texts, PATTERNS).filter(_valid(F.col("kind"), F.col("value"))))
    terms = saved(disclosing_terms(texts, values, disclosure, surroundings))
    spans = values.select("id", "kind", "start", "end")
    if not terms.isEmpty():
        word = broadcast_if_small(terms, BROADCAST_ROWS)
        told = (matches(texts.join(_holders(texts, word), "id", "left_semi"), {"term": TERM})
                .withColumn("term", F.lower("value")).join(word, "term", "left_semi"))
        spans = spans.unionByName(told.select("id", "kind", "start", "end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = saved(spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")))
                                           .alias("spans")))
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return (texts.select("id").join(listed, "id", "left")
            .select("id", F.coalesce(plain, F.array().cast("array<struct<start: long, end: long, kind: string>>"))
                    .alias("spans")))


def sanitise(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of ``found`` replaced by its kind in angle brackets; overlapping spans become one."""
    merged = F.aggregate("spans", F.array().cast("array<struct<start: long, end: long, kind: string>>"), lambda out, s: F.when(
        (F.size(out) > 0) & (s["start"] < F.element_at(out, -1)["end"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["start"].alias("start"), F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end"),
            F.element_at(out, -1)["kind"].alias("kind"))))).otherwise(F.concat(out, F.array(s))))
    pieces = F.transform("_spans", lambda s, i: F.concat(
        _cut(F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["end"]), s["start"]), F.lit("<"), s["kind"], F.lit(">")))
    end = F.element_at("_spans", -1)["end"]
    clean = F.concat(F.array_join(pieces, ""), _cut(end, F.octet_length("_wide") / 4))
    changes = found.filter("size(spans) > 0").select(F.col("id").alias("_id"), merged.alias("_spans"))
    column = F.col("_doc").getField  # columns of any name stand apart from those made here
    text = F.when(F.col("_id").isNull(), column(text_col)).otherwise(clean)
    return (docs.select(F.struct("*").alias("_doc")).join(changes, column(id_col) == F.col("_id"), "left")
            .withColumn("_wide", F.when(F.col("_id").isNotNull(), _wide(column(text_col))))
            .select(*[(text if c == text_col else column(c)).alias(c) for c in docs.columns]))
