"""Benchmark windows and repeated passages against a search of every place."""

import re

import pytest

from basketcast.llm import decontamination, passages

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.mark.parametrize("window", [13, 2])
def test_contamination(spark, docs, texts, window):
    items = [(1, texts[12]), (1, texts[12]), (10, "one"), (2, "a B"), (3, None), (4, "!"), (None, texts[12][:200]),
             (5, "É"), (6, "not there"), (7, " ".join(words(texts[20])[50:90])), (8, "é é")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for r in docs.collect():
        text, hit, found = words(r["text"]), set(), set()
        for item, t in items:
            item_words = words(t)
            size = min(window, len(item_words))
            runs = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            for i in range(len(text) - size + 1 if runs else 0):
                if tuple(text[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= {item} - {None}
        want[r["doc_id"]] = (len(text), len(hit), len(found), sorted(map(str, found)),
                             bool(hit) and 20 * len(hit) >= len(text))
    got = decontamination.contamination(docs, benchmark, window=window).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == want
    clean = decontamination.drop_contaminated(docs, benchmark, window=window)
    assert clean.count() == sum(not w[-1] for w in want.values()) and clean.columns == docs.columns


def test_contamination_of_empty_tables(spark, docs, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()


@pytest.mark.parametrize("size, lead", [(50, 25), (6, 3), (1, 1)])
def test_repeated_passages(docs, no_docs, size, lead):
    places, rows = {}, {r["doc_id"]: [w.decode() for w in (r["text"] or "").encode().lower().split()]
                        for r in docs.collect()}
    for i in sorted(rows):
        for k in range(len(rows[i]) - size + 1):
            places.setdefault(tuple(rows[i][k:k + size]), []).append((i, k))
    repeated, later = {}, {}
    for found in places.values():
        for n, (i, k) in enumerate(sorted(found) if len(found) > 1 else []):
            repeated.setdefault(i, set()).update(range(k, k + size))
            if n:
                later.setdefault(i, set()).update(range(k, k + size))
    covered = lambda spans: {p for s in spans for p in range(s["start"], s["end"])}
    got = {r["id"]: r for r in passages.repeated_passages(docs, passage_words=size, lead_words=lead).collect()}
    assert {i: covered(r["spans"]) for i, r in got.items()} == repeated
    assert {i: covered(r["later_spans"]) for i, r in got.items() if r["later_spans"]} == later
    assert all(r["n_repeated"] == len(repeated[i]) for i, r in got.items())
    assert passages.repeated_passages(no_docs).count() == 0
