"""The filter audit against filters applied one after another to each document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from shoreline.llm import filter_audit
from shoreline.llm.filter_audit import audit_filters, term_matrix
from shoreline.llm.tables import RunTables
from shoreline.session import load_table

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audited_directly(documents, labels):
    """``documents``: (doc_id, text, source) with unique ids; ``labels``: {doc_id: (quality, toxic)}."""
    first, judged = {}, []
    for doc_id, text, source in sorted(documents, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first,
        }
        first.setdefault(text, doc_id)
        judged.append((source or "", {k for k, v in fails.items() if v}, labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {source for source, _, _ in judged}:
            left = [d for d in judged if d[0] == part]
            own = list(left)
            for step, letter in enumerate(order, 1):
                lost = [d for d in left if letter in d[1]]
                redundant = sum(letter in d[1] for d in own) - len(lost)
                left = [d for d in left if letter not in d[1]]
                shapley[part, letter] += len(lost)
                out[part, order, step] = [len(left), len(lost), redundant, sum(d[1] == {letter} for d in own),
                                          sum(d[2][0] == 1 for d in lost), sum(d[2][1] == 1 for d in lost)]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def collected(frame):
    rows = frame.collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("size", ["sf0.001"])
def test_same_as_filtering_in_turn(spark, data_root, size):
    tables_dir = f"{data_root}/{size}"
    documents, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    marks = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()}
    rows = [(r["doc_id"], r["text"], r["source"]) for r in documents.collect()]
    assert collected(audit_filters(documents, labels)) == audited_directly(rows, marks)


def test_odd_rows(spark):
    long = " ".join(f"w{i}é" for i in range(250))
    rows = [(1, long, "a"), (2, long, None), (3, long + " $", "a"), (4, None, "a"), (5, "", "b"), (6, "A" * 3, None), (-7, long, "b"),
            (8, "same " * 200_000, "b"), (9, " \n\t", "b")]
    frame = spark.createDataFrame([(*r, "x", None) for r in rows], "doc_id long, text string, source string, word string, n string").repartition(3)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, 1), (None, 1, 1), (3, 0, 1)], "doc_id long, quality int, toxic int")
    assert collected(audit_filters(frame, labels)) == audited_directly(rows, {1: (1, 0), 2: (0, 1), 3: (0, 1)})
    # Repeated rows and rows without an id repeat a text too.
    more = spark.createDataFrame([(1, long, "a"), (1, long, "a"), (None, long, "a"), (None, "x", "a"), (None, "x", "a")], "doc_id long, text string, source string")
    assert collected(audit_filters(more, labels))["a", "EABCD", 1][:2] == (2, 3)
    assert audit_filters(frame.where("false"), labels).count() == 0


@pytest.mark.parametrize("group_words", [1 << 21, 16])
def test_matrix_counts_every_word(spark, monkeypatch, group_words):
    monkeypatch.setattr(filter_audit, "GROUP_WORDS", group_words)
    frame = spark.createDataFrame([(i, f"the {'x ' * i}w{i}", "a") for i in range(40)], "doc_id long, text string, source string").repartition(4)
    matrix = term_matrix(frame, RunTables(spark, "matrix-test"))
    columns = Counter()
    for shard in matrix.collect():
        for i, doc_id in enumerate(shard["doc_id"]):
            entries = slice(shard["first"][i], shard["first"][i + 1])
            assert sorted(shard["counts"][entries]) == sorted([1, 1] + [doc_id] * (doc_id > 0))
            columns.update(shard["codes"][entries])
    assert sorted(columns.values()) == [1] * 40 + [39, 40]
