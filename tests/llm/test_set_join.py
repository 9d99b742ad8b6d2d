"""The similarity join against comparing all pairs of sets."""

import random

import numpy as np
import pytest

from basketcast.llm import set_join

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size=3):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, similarity):
    sets, smallest = {i: shingles(t) for i, t in rows}, {}
    ids = sorted(sets)
    smallest = {i: i for i in ids}
    changed = True
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return {i: (len(sets[i]), smallest[i]) for i in ids}


def result(docs, **options):
    rows = set_join.similar_documents(docs, **options).collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("similarity", [90, 60])
def test_odd_texts_are_grouped_as_by_comparing_all(docs, similarity):
    assert result(docs, similarity=similarity) == expected([(r["doc_id"], r["text"]) for r in docs.collect()], similarity)


def test_without_documents_there_are_no_groups(no_docs):
    assert result(no_docs) == {}


@pytest.mark.parametrize("tile", [7, 4096])
def test_a_large_group_of_near_copies_and_a_common_passage(spark, monkeypatch, tile):
    """Made-up texts: one group of copies with edits, some just not alike, and others that share a passage."""
    monkeypatch.setattr(set_join, "TILE", tile)
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    base, passage = [word() for _ in range(90)], [word() for _ in range(40)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3])):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(rng.randrange(30))] + passage + [word() for _ in range(rng.randrange(9))]))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert result(docs) == expected(list(enumerate(texts)), 90)


def test_alike_sets_share_an_entry_whatever_is_frequent():
    rng = np.random.default_rng(5)
    for size in (2, 3, 10, 63, 64, 127, 128, 300, 1100):
        for share in (0, 0.5, 1):
            universe = np.unique(rng.integers(0, 2 ** 63, size + size // 9, dtype=np.uint64))
            frequency = np.where(rng.random(len(universe)) < share, rng.integers(1, 50, len(universe)), 0)
            spare = rng.permutation(len(universe))[:len(universe) // 10]  # the union lacks a tenth of either set at most
            cut = rng.integers(0, len(spare) + 1)
            entries = []
            for gone in (spare[:cut], spare[cut:]):
                keep = np.setdiff1d(np.arange(len(universe)), gone)
                entries.append(set_join.index_entries(universe[keep], frequency[keep], 0, 90))
            assert np.intersect1d(*entries).size


def test_parity_bits_never_show_more_differences_than_there_are():
    rng = np.random.default_rng(6)
    shingles_ = np.unique(rng.integers(0, 2 ** 63, 500, dtype=np.uint64))
    a, b = (np.frombuffer(set_join.parity_bits(s), np.uint8) for s in (shingles_[:480], shingles_[10:490]))
    assert 0 < np.bitwise_count(a ^ b).sum() <= 20
