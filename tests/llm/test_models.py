"""Language-model scores by hand-kept counts, and language prediction on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import language_id, lm_scoring


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_direct_smoothing(docs, order):
    texts = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter()
    for i, words in texts.items():
        if i % 2:
            padded = [None, *words]
            counts.update(tuple(padded[k - n + 1:k + 1]) for n in range(1, order + 1)
                          for k in range(1, len(padded)) if k - n + 1 >= 0)
    single = {g[0]: c for g, c in counts.items() if len(g) == 1}
    total = sum(single.values())

    def chance(gram):
        if len(gram) == 1:
            return (single.get(gram[0], 0) + 0.1) / (total + 0.1 * (len(single) + 1))
        seen, below = counts[gram[:-1]], chance(gram[1:])
        return (counts[gram] + 50 * below) / (seen + 50) if seen else below

    got = {r["id"]: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 2 == 1, order=order,
                                                      block_bytes=20_000).collect()}
    assert set(got) == set(texts)
    for i, words in texts.items():
        padded = [None, *words]
        grams = [tuple(padded[max(0, k - order + 1):k + 1]) for k in range(1, len(padded))]
        assert got[i]["n_tokens"] == len(words) and got[i]["n_known"] == sum(w in single for w in words)
        assert got[i]["train_tokens"] == total
        assert math.isclose(got[i]["base_score"], sum(math.log10(chance((w,))) for w in words), rel_tol=1e-9)
        assert math.isclose(got[i]["score"], sum(math.log10(chance(g)) for g in grams), rel_tol=1e-9)


def test_two_words_of_history_count(spark):
    """Both endings follow 'over' equally often; only the word before it tells them apart."""
    rows = [(i, t) for i, t in enumerate(["jump over fences", "boil over flames"] * 50 + ["jump over flames"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["score"] for r in lm_scoring.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert got[0] > got[100] + 0.1


def test_scores_without_rows_or_training(docs, no_docs):
    assert lm_scoring.score_texts(no_docs, F.lit(True)).count() == 0
    assert {r["n_known"] for r in lm_scoring.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0}


def test_requests_for_counts_are_short(spark):
    """An n-gram takes well under the eight bytes of a hash, or the five of a packed one."""
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.zipf(1.3, 2000) % 50_000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    blocks = lm_scoring._numbered(lm_scoring._blocks(docs, "doc_id", "text", F.lit(True), 1 << 30), 6)
    rows = lm_scoring._requests(blocks, 3, 6).collect()
    grams = {g for t in texts for w in [["", *t.split(), ""]] for n in (2, 3) for g in zip(*[w[k:] for k in range(n)])}
    assert sum(len(lm_scoring.unpack(c, np.uint32)) for r in rows for c in r["counts"]) == len(grams)
    assert sum(len(v) for r in rows for name in ("histories", "words", "counts") for v in r[name]) < 4.5 * len(grams)


def test_languages_of_held_out_texts(spark):
    """The words are made up from each language's usual syllables."""
    rng = random.Random(3)
    parts = {"a": "the ing er on th re".split(), "b": "sch ung ein ü der ei".split(), "c": "ción ado que ñ el os".split()}
    say = lambda lang, n: " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(n))
    rows = [(i, say(lang, rng.randrange(3, 200)), lang) for i in range(300) for lang in [rng.choice("abc")]]
    odd = [(1000, None, "a"), (1001, "", "a"), (1002, "12 ?!", "b"), (1003, "the", None), (1004, "É" * 70000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 2 = 0"))
    got = {r["id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows if i % 2)
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003]["lang_pred"] == "a" and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.train(docs.filter("false"))
    assert {r["lang_pred"] for r in language_id.predict(docs, nothing).collect()} == {"und"}
    assert language_id.predict(docs.filter("false"), model).count() == 0


def test_code_lengths_are_those_of_a_distribution(docs):
    model = language_id.train(docs)
    chance = np.exp2(-model.costs.astype(float) / language_id.SCALE).reshape(-1, language_id.ALPHABET)
    assert np.allclose(chance.sum(axis=1), 1, atol=0.01)
