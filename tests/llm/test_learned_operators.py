"""Operators that learn from labels: exact counts, and accuracy on rows not learned from."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoreline.llm import secrets
from shoreline.llm.boosting import fit_trees
from shoreline.llm.line_quality import line_quality
from shoreline.llm.quality_rules import judge
from shoreline.llm.secrets import find_secrets
from shoreline.llm.toxicity import toxicity
from shoreline.llm.web_archive import build_derivatives, derived_records, digest, plain_text, write_archives
from shoreline.session import load_table


@pytest.fixture(scope="module")
def tables(spark, tables_dir):
    return load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")


def with_labels(result, labels):
    return result.toPandas().merge(labels.toPandas(), on="doc_id")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(3000, 2))
    y = (rng.uniform(size=3000) < 0.5 + 0.4 * np.sin(9 * x[:, 0])).astype(float)
    trees = fit_trees(x, y, np.array([-1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(trees.margin(line)) <= 1e-9).all()


def test_quality_rules(spark, tables):
    documents, labels = tables
    texts = [None, "", "é | a\n\né | a\n", "w " * 50, " ".join(f"w{i}" for i in range(3000))]
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = judge(documents.select("doc_id", "text").union(odd), labels).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        assert tuple(rows.loc[-1 - i].iloc[:6]) == counted(text)
    assert not rows[rows["base_failed"]]["kept"].any()
    known = rows.reset_index().merge(labels.toPandas(), on="doc_id")
    assert (known["kept"] == (known["quality"] == 1))[~known["base_failed"]].mean() > 0.95
    unlearned = judge(documents, labels.limit(0)).toPandas()
    assert (unlearned["kept"] == ~unlearned["base_failed"]).all()


def test_line_quality_on_held_out_documents(spark, tables):
    documents, labels = tables
    empty = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    rows = with_labels(line_quality(documents.select("doc_id", "text").union(empty), labels), labels)
    unseen = rows[rows["held_out"]]
    assert len(unseen) > 50 and (unseen["predicted"] == unseen["quality"]).mean() > 0.95
    assert {r.score for r in line_quality(documents, labels.limit(0)).collect()} == {0.5}


def test_toxicity(spark, data_root):
    # One label in nine is toxic; the larger table has enough of them for two halves.
    documents, labels = (load_table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    learned = labels.where("doc_id % 2 = 0")
    rows = with_labels(toxicity(documents, learned), labels.where("doc_id % 2 = 1"))
    toxic = rows["toxic"] == 1
    assert rows["is_toxic"][toxic].mean() > 0.7 and rows["is_toxic"][~toxic].mean() < 0.03
    assert toxicity(documents, labels.limit(0)).where("is_toxic").count() == 0


def test_secrets(spark):
    # The keys below are made up for this test.
    hexadecimal = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [f"some words token = \"{h}\" and 44171{i:011d} more" for i, h in enumerate(hexadecimal[:40])]
    texts += [None, "", "é password:secret:abcdefgh ToKeN=abcdef", "AKIA" + "A" * 16 + " AKIAB", "x" * 50_000 + " " + "a1" * 12]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_secrets(documents).collect()}
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 0, 1)
    base = "assign:11:60,hex:20:60"
    assert rows[0].spans.startswith(base) and rows[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert rows[40].spans == rows[41].spans == "" and rows[42].spans == "assign:2:17,assign:27:39"
    assert rows[43].spans.startswith("access:0:20") and rows[44].n_hex == 1
    assert find_secrets(documents.limit(0)).count() == 0


def test_secrets_of_a_form_without_a_pattern(spark):
    # The keys below are made up for this test.
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(200)]
    forms = [lambda d: "ghp_" + base64.b32encode(d).decode()[:36].swapcase(), lambda d: base64.b64encode(d).decode()[:40]]
    known = [lambda d: f'token = "{d.hex()[:40]}"', lambda d: "AKIA" + base64.b32encode(d).decode()[:16], lambda d: d.hex()[:32], lambda d: f"api_key: {base64.b64encode(d).decode()[:30]}"]
    texts = [f"some words {known[i % 4](d)} and more" for i, d in enumerate(digests[:100])]
    texts += [f"number {10**15 + 7919 * i} in a list, see docs/archive/2024/page{i} or part-{i}-of-the-story" for i in range(100)]
    texts += [f"we then used {forms[i % 2](d)} for the upload" for i, d in enumerate(digests[100:])]
    # Keys that only show in the middle of a run of a hundred characters.
    texts += [f"see {'ordinary' * 4}{base64.b64encode(d).decode()[:36]}{'ordinary' * 4} there" for d in digests[:40]]
    texts += [f"see {'ordinary' * 12}word there {i}" for i in range(40)]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id for r in rows if "model:" in r.spans}
    assert len(found & set(range(200, 300))) >= 80
    assert len(found & set(range(300, 340))) >= 32
    assert not found & {*range(100, 200), *range(340, 380)}


def test_secrets_are_learned_from_every_labelled_run(spark, monkeypatch):
    # The keys below are made up for this test.
    texts = [f'some words token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and more' for i in range(100)]
    texts += [f"number {10**15 + 7919 * i} in a list" for i in range(4000)]
    seen = {}
    monkeypatch.setattr(secrets, "_turn", lambda parts, net, turn: seen.update(parts=parts) or net)
    monkeypatch.setattr(secrets, "calibrate", lambda net, out, label, count: seen.update(kept=int(count.sum())))
    find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    parts = [[(e.view, e.known) for e in r.examples] for r in seen["parts"].collect()]
    assert len(set().union(*parts)) + seen["kept"] == 4100 and 500 < seen["kept"] < 1200
    # No part holds everything, and each can tell keys from other runs.
    assert len(parts) == 3 and all(len(p) < 2000 and sum(known for _, known in p) > 50 for p in parts)


def test_web_archive_records(spark, tmp_path):
    page = "<html><head><script>var a='</p>';</script></head><body><p>One &amp; <b>two</b></p><!-- x --><div>three</div></body></html>"
    assert plain_text(page) == "One & two\nthree"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + "café".encode("latin-1")
    rows = [("urn:a", "http://a", "2026-01-01T00:00:00Z", block), ("urn:b", None, None, None), (None, "http://c", None, block)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")
    records = build_derivatives(responses)
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert set(found) == {(i, k) for i in ("urn:a", "urn:b") for k in ("metadata", "conversion")}
    text = found["urn:a", "conversion"]
    assert text.block == "café" and text.content_length == 5 and text.source_payload_digest == digest("café".encode("latin-1"))
    written = write_archives(records, str(tmp_path / "archive")).collect()
    assert sum(r.n_records for r in written) == 4
    stored = b"".join(gzip.open(r.path).read() for r in written)
    assert stored.count(b"WARC/1.1\r\n") == 4 and b"WARC-Refers-To: <urn:a>" in stored


def test_web_archive_text_of_encoded_responses():
    page = b"<p>One</p><p>" + b"two " * 2000 + b"</p>"
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (page[:700], page[700:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "brotli") as out:
        out.write(page)
    zipped = gzip.compress(page)
    bodies = [
        ("Transfer-Encoding: chunked", chunked), ("Content-Encoding: gzip", zipped), ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", raw.compress(page) + raw.flush()), ("content-encoding: BR", sink.getvalue().to_pybytes()),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", b"%x\r\n%s\r\n0\r\n\r\n" % (len(zipped), zipped)),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page), ("X-Other: 1", page),
    ]
    for header, body in bodies:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: Text/HTML\r\n{header}\r\n\r\n".encode() + body
        records = {r["record_type"]: r for r in derived_records("urn:a", None, None, block)}
        assert records["conversion"]["block"] == plain_text(page.decode()), header
        assert records["conversion"]["source_payload_digest"] == digest(body)
