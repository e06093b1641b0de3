"""Text scan, file inventory, line counts, stored word counts and Parquet round trips."""

from __future__ import annotations

import collections
import io
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoreline.session import load_table
from shoreline.sources import files
from shoreline.sources.files import (
    file_inventory,
    file_line_counts,
    parquet_round_trip,
    stored_words,
    text_lines,
    text_scan,
)
from shoreline.sources.lines import lines_in_range
from tests.conftest import rows_of

# Made-up files: line ends of every kind, hidden files, an empty file, invalid UTF-8
# and a Latin-1 word.
FILES = {
    "/logs/a.log": b"first\r\nsecond\rthird\n\nfifth",
    "/logs/b.txt": b"one line\n",
    "/logs/empty.txt": b"",
    "/logs/_SUCCESS": b"",
    "/logs/.a.log.crc": b"\x00\x01\x02",
    "/_hidden/c.txt": b"never read",
    "/logs/_a=b.txt": b"never read",
    "/logs/_metadata_x.txt": b"never read",
    "/notes/latin1.txt": b"caf\xe9 \xff\xfe  OK ok\tok",
    "/notes/nested/deep/d.csv": b"a,b\r\n1,2\r\n",
    "/space dir/plus+name.txt": b"x\n",
    "/_tmp/.part/b.txt": b"\xef\xbb\xbfmarked\nsecond",
    "/copied._COPYING_": b"kept\n",
}


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "files")
    for path, content in FILES.items():
        full = root + path
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
    return root


def _readable(path):
    return not path.split("/")[-1].startswith(("_", "."))


def _expected_lines():
    out = []
    for path, content in FILES.items():
        if not _readable(path):
            continue
        parts = re.split(rb"\r\n|\r|\n", content)
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        out += [(path, i, p.decode("utf-8", "replace")) for i, p in enumerate(parts, 1)]
    return out


def test_text_scan_lines_and_numbers(spark, tree):
    got = sorted(tuple(r) for r in text_scan(spark, tree).collect())
    assert got == sorted(_expected_lines())
    assert ("/logs/a.log", 4, "") in got
    assert ("/_tmp/.part/b.txt", 1, "\ufeffmarked") in got
    assert ("/notes/latin1.txt", 1, "caf� ��  OK ok\tok") in got


def test_line_numbers_continue_across_file_ranges(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "big")
    os.makedirs(root)
    lines = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    with open(os.path.join(root, "big.log"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    monkeypatch.setattr(files, "RANGE_BYTES", 4096)
    assert text_lines(spark, root).select("block_start").distinct().count() > 1
    scanned = text_scan(spark, root)
    got = sorted((r.line_number, r.line) for r in scanned.collect())
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_inventory_lists_every_file_including_hidden_and_empty(spark, tree):
    got = {r.path: r.size_bytes for r in file_inventory(spark, tree).collect()}
    assert got == {path: len(content) for path, content in FILES.items()}
    assert all(r.modified_at is not None for r in file_inventory(spark, tree).collect())


def test_inventory_of_deep_wide_and_empty_folders(spark, scratch):
    root = os.path.join(scratch, "files")
    os.makedirs(f"{root}/empty")
    assert file_inventory(spark, root).count() == 0
    names = ["/a/b/c/d/e/f/deep.txt", *(f"/flat/{i}.txt" for i in range(300))]
    for name in names:
        os.makedirs(os.path.dirname(root + name), exist_ok=True)
        with open(root + name, "w") as out:
            out.write("x")
    assert sorted(r.path for r in file_inventory(spark, root).collect()) == sorted(names)


def test_csv_keeps_private_use_characters_apart_from_null(spark, scratch):
    from shoreline.sources.files import csv_export, csv_read_text

    rows = [("1", "\ue000"), ("2", None), ("3", "")]
    csv_export(spark.createDataFrame(rows, "id string, name string"), f"{scratch}/csv", ["id"])
    assert [tuple(r) for r in csv_read_text(spark, f"{scratch}/csv", ["id", "name"]).collect()] == rows


def test_line_counts_include_empty_files(spark, tree):
    expected = {}
    for path, content in FILES.items():
        if _readable(path):
            expected[path] = (sum(1 for p in _expected_lines() if p[0] == path), len(content))
    got = {r.path: (r.lines, r.size_bytes) for r in file_line_counts(spark, tree).collect()}
    assert got == expected
    assert got["/logs/empty.txt"] == (0, 0)


def test_stored_words_count_tokens(spark, tree):
    expected = collections.Counter()
    for _, _, line in _expected_lines():
        expected.update(w for w in re.split(r"[ \t\n\r\x0b\x0c]+", line) if w)
    got = {r.word: r["count"] for r in stored_words(spark, tree).collect()}
    assert got == dict(expected)
    assert got["ok"] == 2 and got["OK"] == 1


def test_parquet_round_trip_keeps_repeats_and_text(spark, tables_dir, scratch):
    residents = load_table(spark, tables_dir, "residents")
    back = parquet_round_trip(residents, os.path.join(scratch, "residents"))
    assert back.schema == residents.schema
    assert rows_of(back) == rows_of(residents)
    again = parquet_round_trip(residents.limit(3), os.path.join(scratch, "residents"))
    assert again.count() == 3


def test_storage_locations_map_to_arrow_file_systems():
    from shoreline.sources.files import _arrow_location

    assert _arrow_location("/data/x y") == (None, "/data/x y")
    assert _arrow_location("file:/data/x") == (None, "/data/x")
    assert _arrow_location("file:///data/x") == (None, "/data/x")
    assert _arrow_location("s3a://bucket/landing/a b") == ("s3://bucket/", "landing/a b")
    assert _arrow_location("hdfs://namenode:8020/landing") == ("hdfs://namenode:8020/", "landing")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"bc", b"\r", b"\n", b"\r\n"]), max_size=30), st.integers(1, 12))
def test_ranges_give_every_line_once(parts, size):
    content = b"".join(parts)
    got = [line for start in range(0, len(content), size) for line in lines_in_range(io.BytesIO(content), start, start + size)]
    assert got == content.splitlines()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=600).map(
    lambda b: bytes(b"ab\r\n \xff"[x % 6] for x in b)), min_size=1, max_size=3))
def test_line_numbers_match_a_direct_reading_for_any_line_ends(spark, contents):
    import tempfile

    root = tempfile.mkdtemp(prefix="shoreline-lines-")
    expected = []
    for i, content in enumerate(contents):
        with open(os.path.join(root, f"f{i}.txt"), "wb") as fh:
            fh.write(content)
        parts = re.split(rb"\r\n|\r|\n", content)
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        expected += [(f"/f{i}.txt", n, p.decode("utf-8", "replace")) for n, p in enumerate(parts, 1)]
    with pytest.MonkeyPatch.context() as small:
        small.setattr(files, "RANGE_BYTES", 64)
        got = sorted(tuple(r) for r in text_scan(spark, root).collect())
    assert got == sorted(expected)


def test_paths_with_special_characters_come_back_as_stored(spark, scratch):
    root = os.path.join(scratch, "odd names")
    # Made-up file names with characters that URIs escape.
    names = ["/a%20b/x.txt", "/percent%/y.txt", "/hash#/z.txt", "/ünïcode/ø.txt", "/plus+and space/w.txt"]
    for name in names:
        full = root + name
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write("one\ntwo\n")
    got = {(r.path, r.lines) for r in file_line_counts(spark, root).collect()}
    assert got == {(n, 2) for n in names}
    assert {r.path for r in text_scan(spark, root).collect()} == set(names)
