"""Document operators against brute force and exact round trips; all texts are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from countylens.llm import golay, html_text, near_duplicates, packing, quality, toxicity, web_archive
from countylens.operators import components
from countylens.operators.components import connected_components


def test_every_word_is_near_one_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    rows, found = golay.decode_around(words)
    assert np.isin(golay.decode(words), found).all() and np.bincount(rows).max() <= 6
    for a, b in ((0, 0), (3, 3), (0, 22), (5, 17)):
        other = words ^ (1 << a) ^ ((1 << b) if a != b else 0)
        others = golay.decode_around(other)
        for row in range(200):
            assert set(found[rows == row]) & set(others[1][others[0] == row])


def test_links_lose_no_pair(spark):
    pick = random.Random(2)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        for bits in (1, 2, 3, 4, 4, 5):
            prints.add(base ^ sum(1 << bit for bit in pick.sample(range(64), bits)))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    assert {tuple(r) for r in near_duplicates.links(table).collect()} == near


def test_near_duplicate_tables_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a text of its own {i}") for i in range(50)], "doc_id long, text string")
    prints = near_duplicates.fingerprints(docs).select("print").distinct()
    chain = spark.range(1, 50).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    found = [near_duplicates.links(prints), near_duplicates.duplicate_groups(docs), near_duplicates.keep_one_each(docs),
             components._larger_to_smallest(chain), components._smaller_to_smallest(chain)]
    for table in found:
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_keep_one_each(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, "something else entirely goes here"), (7, None), (8, ""),
            (None, "a text without an id"), (4, "something else entirely goes here")]
    docs = spark.createDataFrame([(i, t, "p") for i, t in rows], "doc_id long, text string, print string")
    groups = {(r.doc_id, r.component_id) for r in near_duplicates.duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 7), (8, 7), (None, None)}
    kept = near_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "4", "7", "None"]
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    nodes = list(range(2000))
    random.Random(3).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(5000, 5001), (6000, 6000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {found[n] for n in nodes} == {0} and found[5001] == 5000 and 6000 not in found


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rows = [(1, "a  b \n \n c\n "), (2, None), (3, ""), (4, "word " * 5000), (4, "it's <|endoftext|> é ½"), (None, "x\0 y")]
    rows += [(i, f"text number {i} " * (i % 90)) for i in range(10, 400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    pieces = packing.pack_documents(docs, packing.default_ranks()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {}
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.setdefault(doc_id, []).append(ids)
    used, sequences = 0, {}
    for p in pieces:
        assert any(len(ids) == p.doc_tokens and zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
                   for ids in expected[p.doc_id])
        used += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert used == sum(len(ids) for group in expected.values() for ids in group)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(docs.limit(0), packing.default_ranks()).count() == 0


def test_leftovers_fill_their_windows():
    pick = np.random.default_rng(0)
    sizes = [length for i in range(300) for _, length in packing.cuts(int(pick.integers(1, 1024)), 1024, i % 4 == 0)]
    filled = np.bincount(packing.pack(sizes, 1024), sizes)
    assert filled.max() <= 1024 and filled.sum() == sum(sizes) and len(filled) <= 1.03 * sum(sizes) / 1024


def test_quality_counts_and_verdicts(spark):
    counts = quality.text_counts("a b c d e f\na b c d e f\n\n\n# x")
    assert counts == (14, 14, 1, 1, 12)
    good = [(i, f"the committee met on day {i} and agreed that the plan for the town was sound") for i in range(200)]
    bad = [(1000 + i, f"%%{i} $$ ## ** && " * 12) for i in range(40)]
    docs = spark.createDataFrame([(i, t, True) for i, t in [*good, *bad, (5000, None)]], "doc_id long, text string, kept boolean")
    model = quality.fit(docs, docs.where("doc_id < 100").select("doc_id"))
    verdicts = {r.doc_id: r.kept for r in quality.assess(docs, model).collect()}
    assert all(verdicts[i] for i, _ in good) and not any(verdicts[i] for i, _ in bad) and not verdicts[5000]
    kept = quality.keep(docs, model)
    assert kept.columns == docs.columns and kept.count() == 200


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_100).selectExpr("id doc_id", "'abcd' text")
    model = quality.fit(docs.union(spark.createDataFrame([(-1, "wxyz" * 9)], "doc_id long, text string")), docs.select("doc_id"))
    seen = quality.hashed_ngrams("abcd")[0]
    total = 20_100 + 33
    expected = 20_100 * 20_100 / total
    assert np.isclose(model.ratios[seen], np.log((20_100 + quality.PRIOR) / (expected + quality.PRIOR)), rtol=1e-4)


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(4)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = pick.choices(plain, k=60)
        if i % 4 == 0:
            text[pick.randrange(60)] = pick.choice(["Badword!", "awfulword", "nastyword,"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    empty = toxicity.fit(docs, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(docs.limit(5), empty).where("score < 0.5").count() == 5
    assert model.score("") < 0.5


PAGE = """<html><title>T</title><header><a href=/>Home</a></header><div id="cookie-banner">We use cookies here.</div>
<div class="sidebar"><p>Some long sidebar text that goes on and on with many words.</p></div>
<h1>Big &amp; News</h1><p>The first&nbsp;paragraph <b>has</b> enough words to be seen as text.<p>Short.
<script>var t = "</p>";</script><form><label>Name</label></form><section id="comments"><p>I am a reader.</p></section>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p unclosed")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages, html_text.train_tree(spark)).collect()}
    assert found == {1: "Big & News\nThe first paragraph has enough words to be seen as text.\nShort.", 2: "", 3: "", 4: ""}


def test_main_text_beside_and_inside_marked_elements(spark):
    first, second = "The first paragraph has " + "many words " * 20, "The second one has " + "other words " * 15
    article = f"<h1>News of the day</h1><p>{first}<p>{second}</p>"
    menu = "<div class=sidebar><p>" + "Some text beside it " * 6 + "</p></div>"
    pages = [
        f"<body><a class='skip-link' href='#c'>Skip to content</a>{article}",
        f"<article><h1>News of the day</h1><p>{first}<i aria-hidden='true'></i></p><p>{second}</p></article>",
        f"<article><h1>News of the day</h1><p>The first <span class=share>Post <span>it</span> now</span>{first[10:]}</p><p>{second}</article>",
        f"<body class='right-sidebar'>{article}{menu}</body>",
        f"<body><div class='overflow-hidden has-sidebar'>{article}{menu}</div></body>",
        f"<div style='overflow:hidden'>{article}</div><p hidden>Not to be seen by anyone at all</p>",
        f"<form id=page><div class='social'>{article}</div></form><footer>Imprint</footer>",
        f"<p class=notice>We will be closed on Monday for one day<p>{first}<p>{second}<div class=comments>{'<p>I agree with it ' * 90}</div>",
    ]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    found = {r.page_id: r.text for r in html_text.main_text(table, html_text.train_tree(spark)).collect()}
    text = f"{first.strip()}\n{second.strip()}"
    assert found == {i: text if i == 7 else f"News of the day\n{text}" for i in range(len(pages))}


def test_archive_derivatives_are_linked(spark, tmp_path):
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>Caf\xe9 <a href='/x'>more</a>"
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:a>", "WARC-Payload-Digest": "sha1:ABC", "WARC-Target-URI": "http://e.org/"}
    rows = [(headers, answer), ({"WARC-Type": "request"}, b"GET /"), ({}, None)]
    records = web_archive.derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 4
    text, about = found["<urn:a>", "conversion"], found["<urn:a>", "metadata"]
    assert text.block == "Café more" and text.block_digest == web_archive.digest("Café more".encode())
    assert f"conversion: {text.record_id}" in about.block and "source-payload-digest: sha1:ABC" in about.block
    assert "outlink: /x" in about.block and text.source_headers == headers
    web_archive.write_archive(records, str(tmp_path / "archive"))
    read = 0
    for path in (tmp_path / "archive").glob("*.gz"):
        rest = gzip.decompress(path.read_bytes())
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            length = int(head.partition(b"Content-Length: ")[2])
            assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
            read, rest = read + 1, rest[length + 4 :]
    assert read == 4


def test_archived_bodies_are_joined_and_unpacked():
    page = b"".join(b"<p>Line %d of the page</p>" % i for i in range(9000))
    raw = zlib.compressobj(wbits=-15)
    raw = raw.compress(page) + raw.flush()
    members = gzip.compress(page[:1000]) + gzip.compress(page[1000:])
    chunked = lambda body: b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[i : i + 999]), body[i : i + 999])
                                    for i in range(0, len(body), 999)) + b"0\r\nTrailer: x\r\n\r\n"

    def read(body, *headers):
        return web_archive.read_answer(b"\r\n".join([b"HTTP/1.1 200 OK", *headers, b"", body]))[2].encode()

    gzipped, sent = b"Content-Encoding: gzip", b"Transfer-Encoding: chunked"
    assert read(chunked(page), sent) == read(page, sent) == page
    assert read(chunked(members), sent, gzipped) == read(members + b"\0" * 9, gzipped) == page
    assert read(chunked(gzip.compress(page)), b"Transfer-Encoding: gzip, chunked") == page
    assert read(raw, b"Content-Encoding: deflate") == read(zlib.compress(page), b"Content-Encoding: deflate") == page
    assert read(page, gzipped) == page and read(b"Plain text", gzipped) == b"Plain text"
    assert read(gzip.compress(page)[:-8] + b"damaged!", gzipped) == page
    cut = read(gzip.compress(page)[:5000], gzipped)
    assert len(cut) > 1000 and page.startswith(cut)
