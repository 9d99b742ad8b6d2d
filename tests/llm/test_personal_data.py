"""Personal data against a plain search with Python's regular expressions. All values are made up."""

import random
import re

from basketcast.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
ODD = ["a@b.c_d@e.f@g.h", "x@y", "@a.b", "1.2.3.4.5.6.7.8", "0001.2.3.255", "1.2.3.256", "4111 1111-1111 1111",
       "4111111111111112", "+1 (555) 010-9999", "+12", "+1.2.3.4 567 890 12", "\U0001F600 a.b+c@d-e.fr. é x@y.zz",
       "+49 4111 1111 1111 1111", "9" * 30000, "a" * 30000 + "@b.c", None, "", "10.0.0.1, 10.0.0.1"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


def test_patterns(spark, docs):
    rng = random.Random(4)
    mixed = ["".join(rng.choice(["1", "23", ".", "@", "a", "+", " ", "-", "é", "4111111111111111", "(", "%", "_"])
                     for _ in range(60)) for _ in range(300)]
    rows = list(enumerate(ODD + mixed))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["id"]: [tuple(s) for s in r["spans"] if s["kind"] != "term"] for r in found.collect()}
    assert got == {i: plain_spans(t) for i, t in rows}
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(docs.filter("false")).count() == 0


def test_terms_that_reveal_a_value(spark):
    texts = [f"{w} 1 from Zorblax at z@example.org today 2" for w in ("apple", "river", "stone", "cloud", "north", "delta")]
    texts = [t.replace("from", t[:5][::-1]).replace("today", t[:5] * 2).replace(" at ", f" {t[1:4]} ") for t in texts]
    texts += ["today Zorblax was seen", "a note from today"] + ["note from today at noon"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert got[6] == [(6, 13, "term")] and got[7] == []
    assert got[0] == [(14, 21, "term"), (26, 39, "email")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs, found).collect()}
    assert clean[0] == "apple 1 elppa <term> ppl <email> appleapple 2" and clean[6] == "today <term> was seen"
    assert clean[7] == texts[7]
    copies = docs.filter("doc_id = 0").selectExpr("explode(sequence(1, 9)) AS doc_id", "text")
    assert all(s["kind"] == "email" for r in personal_data.find_personal_data(copies).collect() for s in r["spans"])


def test_short_names_reveal_a_value(spark):
    """A made-up person with a name of two letters, beside one with none."""
    rng = random.Random(6)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("dan", "fel", "gor", "hut", "jis", "pam")]
    say = lambda n: " ".join(rng.choice([*words, "of", "to"]) for _ in range(n))
    texts = [f"{say(12)} Bo {say(2)} b@example.org {say(12)}" for _ in range(6)] + ["seen: Bo of"]
    docs = spark.createDataFrame(list(enumerate([*texts, *[say(600) for _ in range(60)]])), "doc_id long, text string")
    found = {r["id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[6] == [(6, 8, "term")]
    assert all([kind for *_, kind in found[i]] == ["term", "email"] for i in range(6))
    assert not any(found[i] for i in range(7, len(found)))


def test_sanitised_tables_keep_their_columns(spark):
    rows = [(1, "to a@b.org now", "x", 2, None, 3), (2, None, None, 1, "y", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _spans int, _wide string, _doc int")
    clean = personal_data.sanitise(docs, personal_data.find_personal_data(docs))
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "to <email> now", *rows[0][2:]), rows[1]]


def test_more_evidence_keeps_a_revealing_term(spark):
    """Many mentions of a made-up person, each in its own words, and many copies of one of them."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("dan", "fel", "gor", "hut", "jis", "pam")]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    mentions = [f"{say(12)} Zorblax {say(2)} z@example.org {say(12)}" for _ in range(400)]
    for texts in (mentions, mentions[:5] + mentions[5:6] * 200):
        docs = spark.createDataFrame(list(enumerate([*texts, "seen: Zorblax", *[say(600) for _ in range(100)]])),
                                     "doc_id long, text string")
        found = {r["id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
        assert [tuple(s) for s in found[len(texts)]] == [(6, 13, "term")]
        assert all([s["kind"] for s in found[i]] == ["term", "email"] for i in range(len(texts)))
        assert not any(found[i] for i in range(len(texts) + 1, len(found)))
