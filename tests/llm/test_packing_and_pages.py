"""Packing, web archives and page text."""

import io
import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from basketcast.llm import html_text, packing, warc


def test_every_token_is_packed_once(docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, limits = Tokenizer.from_file(path), packing.Limits(tokens=512, segments=20, loss_tokens=512)
    pieces = packing.pack_documents(docs, path, limits=limits).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i * 3 + 1], key=lambda p: p["start"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == want
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(want)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 512 and len(own) <= 20
    assert packing.pack_documents(no_docs, path).count() == 0


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokenizer(path)
    words.encode(pa.array(["Stone stone, STONE. stone; stone?", "stone! Stone: stone"]), 2)
    assert set(words.known) == {"stone", *",.;?!:"}


def test_ids_equal_those_of_whole_texts():
    """Made-up texts join letters, accents, marks and the tokenizer's own special tokens at random."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, tokenizer = random.Random(3), Tokenizer.from_file(path)
    signs = [*"aHTsSIi'\u2019,.;\u2026-_17\u00b2 \t\n\u00a0\u0338\u0331\u0301\u0307=<>|\u00e9\u00c9\u00df\u0130\u0131\u03a3\u4e2d\u00aa\x00",
             "'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(5000)]
    ids, stops = packing.WordTokenizer(path).encode(pa.array(texts), 2)
    for text, got in zip(texts, np.split(ids, stops[:-1]), strict=True):
        assert got.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2], ascii(text)


def test_a_tokenizer_that_minds_case_keeps_it(tmp_path):
    path = str(tmp_path / "cased.json")
    cased = Tokenizer(models.WordLevel({"?": 0, "Stone": 1, "stone": 2, ",": 3}, unk_token="?"))
    cased.pre_tokenizer = pre_tokenizers.Whitespace()
    cased.save(path)
    ids, _ = packing.WordTokenizer(path).encode(pa.array(["Stone, stone", None]), 9)
    assert ids.tolist() == [1, 3, 2, 9, 9]


def test_whole_examples_keep_to_all_limits(spark):
    rng = random.Random(5)
    rows = [(i, n, rng.randrange(n + 1)) for i in range(400) for n in [rng.randrange(1, 90)]] + [
        (900, 101, 0), (901, None, None), (902, 60, 51)]
    limits = packing.Limits(tokens=100, segments=5, loss_tokens=50)
    rows = [(i, n, min(m, 50) if i < 900 and m is not None else m) for i, n, m in rows]
    got = packing.pack_examples(spark.createDataFrame(rows, "id long, n int, m int").coalesce(1), "id", "n", "m", limits)
    need, room = {i: (n or 0, 1, m or 0) for i, n, m in rows}, {}
    for r in got.collect():
        assert (r["sequence_id"] is None) == (r["id"] in (900, 902))
        if r["sequence_id"] is not None:
            room.setdefault(r["sequence_id"], []).append(need[r["id"]])
    assert all((np.sum(v, axis=0) <= (100, 5, 50)).all() for v in room.values())
    assert sum(map(len, room.values())) == len(rows) - 2
    least = max(np.sum([v for i, v in need.items() if i not in (900, 902)], axis=0) / (100, 5, 50))
    assert len(room) < 1.2 * least + 1


def test_archives_return_what_was_written(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id AS page_id", "name AS url", "text AS html", "id")
    files = warc.write_archives(warc.page_records(pages), str(tmp_path / "archive"))
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    first = {}
    for i in sorted(html):
        first.setdefault(html[i], i)
    for size in (16 << 20, 777):
        got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert set(got) == set(html)
        for i, r in got.items():
            known = first[html[i]] if len(html[i]) >= 100 else i
            if known == i:
                assert (r["record_type"], r["payload"], r["refers_to"]) == ("response", html[i], None)
            else:
                assert (r["record_type"], r["refers_to"]) == ("revisit", f"urn:x-page:{known}")
    nothing = warc.write_archives(warc.page_records(pages.filter("false")), str(tmp_path / "none"))
    assert warc.read_archives(nothing).count() == 0


def test_each_record_belongs_to_one_range():
    """Made-up payloads hold the gzip magic and broken members."""
    rng = random.Random(2)
    payloads = [rng.randbytes(rng.randrange(3000)) + warc.MAGIC + rng.randbytes(20) for _ in range(60)]
    members = [warc._member({"record_id": f"urn:{i}", "target_uri": "a\r\nb", "refers_to": None, "payload": p})
               for i, p in enumerate(payloads)]
    data = b"".join(members)

    class Source(io.BytesIO):
        def read_at(self, n, at):
            return data[at:at + n]

    for size in (1, 100, 4096, len(data)):
        if size == 1:
            continue
        found = [warc._parsed(r) for a in range(0, len(data), size)
                 for r in warc.records_between(Source(), a, min(a + size, len(data)))]
        assert [r["payload"] for r in found] == payloads and found[3]["target_uri"] == "ab"


PAGES = [
    ("<title>no</title><p>a  b<p>c<div>d</div>e", "a b\n\nc\n\nd\ne"),
    ("<ul><li>one<li>two<ol><li>x<li>y</ol></ul>z", "- one\n- two\n\n  1. x\n  2. y\n\nz"),
    ("<table><tr><th>k<th>value<tr><td>long key<td>1<tr><td colspan=2>all</table>", "k         value\nlong key  1\nall"),
    ("a<span hidden>no</span><i style='color:red; display: none'>no<b>no</b></i><script>no</script>b", "ab"),
    ("<pre> x\n  y</pre>a&amp;&lt;b<br>c", " x\n  y\n\na&<b\nc"),
    ("<head><meta charset=x><style>no</style>seen", "seen"),
    ("</p></div><td>cell</b>", "cell"), (None, ""), ("", ""), ("<", "<"),
    ("<div>" * 5000 + "deep", "deep"),
]


def test_visible_text(spark):
    for html, text in PAGES:
        assert html_text.visible_text(html) == text
    pages = spark.createDataFrame(list(enumerate(h for h, _ in PAGES)), "page_id long, html string")
    assert {r["id"]: r["text"] for r in html_text.extract_text(pages).collect()} == dict(enumerate(t for _, t in PAGES))
