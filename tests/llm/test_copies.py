"""Exact and near duplicates against direct comparison of all pairs."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketcast.llm import exact_dedup, simhash
from basketcast.llm.components import component_labels

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("options", [{}, {"block_bytes": 7}, {"block_bytes": 50, "hasher": lambda b: F.xxhash64(b) % 5}])
def test_equal_texts_share_the_largest_id(docs, options):
    rows = {r["doc_id"]: (r["text"] or "").translate(LOWER) for r in docs.collect()}
    if "hasher" in options:  # hashes that clash often; short texts, so that few blocks take many levels
        docs = docs.filter("length(text) < 600 OR text IS NULL")
        rows = {r["doc_id"]: (r["text"] or "").translate(LOWER) for r in docs.collect()}
    got = {r["id"]: (r["keep_id"], r["group_size"], r["sha256"])
           for r in exact_dedup.duplicate_groups(docs, **options).collect()}
    groups = {}
    for i, text in rows.items():
        groups.setdefault(text, []).append(i)
    assert got == {i: (max(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows.items()}


def test_one_of_each_group_stays(docs, no_docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(r["text"] or "").translate(LOWER) for r in docs.collect()})
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def slow_fingerprint(text):
    words = "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in (text or "").translate(LOWER)).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates(docs, no_docs):
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    edges = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    label = components(prints, edges)
    got = {r["id"]: (r["fingerprint"] % (1 << 64), r["component_id"])
           for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], label[i]) for i in prints}
    assert simhash.drop_near_duplicates(docs).count() == len(set(label.values()))
    assert simhash.drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_trie_join_finds_every_pair_once(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & ((1 << 64) - 1)
              for c in centres for _ in range(30)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    pairs = simhash.near_pairs(spark.createDataFrame(signed, "fingerprint long"), max_bits).collect()
    got = [frozenset((r["a"] % (1 << 64), r["b"] % (1 << 64))) for r in pairs]
    want = {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}
    assert len(got) == len(set(got)) and set(got) == want


def test_trie_join_in_small_steps(monkeypatch):
    monkeypatch.setattr(simhash, "STEP", 16)
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 400).astype(np.uint64))
    got = [(int(a), int(b)) for i, j in simhash.trie_pairs(values, 30, 2) for a, b in zip(i, j)]
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    assert len(got) == len(want) and {tuple(sorted(p)) for p in got} == want


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (205, 203), (204, 203)]
    got = {r["node"]: r["label"] for r in component_labels(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == components({n for e in edges for n in e}, edges)
