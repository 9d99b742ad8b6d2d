"""Spelling variants against comparing all pairs of words."""

import itertools
import random
import re
from collections import Counter

from basketcast.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def test_composition_finds_all_pairs():
    rng = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(rng.choices("abc", k=rng.randrange(6))) for _ in range(rng.randrange(1, 30))})
        found = {frozenset(p) for p in spelling.one_edit_pairs(words)}
        assert found == {frozenset(p) for p in itertools.combinations(words, 2) if one_edit_apart(*p)}


def test_acceptor_is_minimal():
    states, _ = spelling.acceptor(["ing", "king", "ring", "sing"])
    assert len(states) == 5  # the three letters are read by the same states


def test_words_of_odd_texts(spark):
    rng = random.Random(4)
    stems = ["garden", "gardn", "gaarden", "gardens", "über-Straße", "ÜBER", "colour", "color", "coulor", "word",
             "w" * 3000, "w" * 3001, "naïveté", "naivetéx", "abcde", "abcdx", "abxdx"]  # some are misspelt on purpose
    texts = [None, "", "123 --", *[" ".join(rng.choices(stems, k=40)) for _ in range(8)], "abcde " * 50]
    docs = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string").repartition(3)
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if v != w and one_edit_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form.values())
    assert spelling.spelling_variants(docs.filter("false")).count() == 0


def test_roots_follow_long_chains(spark):
    forms = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(37)], "word string, form string")
    assert {tuple(r) for r in spelling.roots(forms).collect()} == {(f"{i:03}", "037") for i in range(37)}
