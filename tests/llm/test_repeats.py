"""Repeated passages against a direct look-up of every 50-byte string."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shoreline.llm import repeats
from shoreline.llm.repeats import SuffixArray, remove_repeats
from shoreline.session import load_table

SCHEMA = "doc_id long, text string, place string, spans string"


def cut_directly(rows):
    smallest = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49 if doc_id is not None else 0):
            smallest[raw[i : i + 50]] = min(doc_id, smallest.get(raw[i : i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for i in range(len(raw) - 49 if doc_id is not None else 0):
            if smallest[raw[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), sum(gone), bytes(gone).count(b"\1\0"), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def cut(frame):
    return sorted(map(tuple, remove_repeats(frame).drop("kept").collect()), key=str)


def texts(seed: int) -> list[tuple]:
    """Made-up texts that share passages of around 50 bytes, some of them periodic."""
    rng = np.random.default_rng(seed)
    letters = lambda n: "".join(rng.choice(list("abcdeé \0"), n))
    shared = [letters(n) for n in (45, 48, 50, 51, 52, 90, 400)] + ["x" * 300, "ab" * 60, "Ω" * 40]
    rows = []
    for doc_id in rng.permutation(120).tolist():
        parts = []
        for _ in range(rng.integers(0, 6)):
            passage = shared[rng.integers(len(shared))]
            begin = rng.integers(0, 4)
            parts += [letters(rng.integers(0, 80)), passage[begin : len(passage) - rng.integers(0, 4)]]
        rows.append((doc_id, "".join(parts)))
    return rows


@pytest.mark.parametrize("seed, group_input, crowded", [(1, 8 << 20, 1 << 21), (2, 2_000, 20), (3, 500, 0)])
def test_same_as_looking_up_every_string(spark, monkeypatch, seed, group_input, crowded):
    monkeypatch.setattr(repeats, "GROUP_INPUT", group_input)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = texts(seed)
    rows += [rows[5], (rows[5][0], rows[6][1]), (None, rows[6][1]), (500, None), (501, ""), (502, "y" * 50), (503, "y" * 49), (504, "y" * 70)]
    frame = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(3)
    assert cut(frame) == cut_directly(rows)


def test_table_and_empty_table(spark, data_root):
    documents = load_table(spark, f"{data_root}/sf0.001", "documents")
    assert cut(documents) == cut_directly([(r["doc_id"], r["text"]) for r in documents.collect()])
    assert remove_repeats(documents.where("false")).count() == 0


def test_repeats_are_maximal_and_have_all_occurrences():
    core = bytes(range(60, 115))
    pieces = [b"a" + core + b"x", b"b" + core + b"y", b"a" + core + b"z"]
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    array = SuffixArray(text, sizes)
    found = {(length, tuple(sorted(zip(array.piece[b:e].tolist(), array.offset[b:e].tolist())))) for b, e, length in array.repeats()}
    assert found == {(55, ((0, 1), (1, 1), (2, 1))), (56, ((0, 0), (2, 0)))}
