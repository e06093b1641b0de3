"""Passages that stand in several documents, found in suffix arrays.

Every 50-byte string of a text has an anchor: the 16 bytes in it whose hash is smallest.
Neighbouring strings mostly share their anchor, so texts fall into short overlapping pieces,
one for each run of strings with the same anchor, and equal strings of any two documents are
in pieces with equal anchors. Texts are stored in blocks. First only the anchors of each
block are compared, to find those of more than one document; then their pieces are dealt out
by anchor to groups of bounded size.

A group sorts the suffixes of its pieces and measures the common prefix of neighbours (an
enhanced suffix array). A scan with a stack walks the tree of common-prefix intervals. An
interval whose suffixes are all preceded by the same byte is part of a longer repeat and
passed over; the others are the maximal repeats, each with all its occurrences. A longer
passage comes as several overlapping repeats, which are joined when a text is put together.

Equal pieces are settled first, within a block and then within a group: only that of the
smallest document is compared further. So a passage that very many documents share costs a
group one piece per block. Around it the pieces still differ; where an anchor has too many of
them for one task, they are cut into single 50-byte strings, each dealt out by its own bytes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.packing import packed, packed_steps, unpacked, unpacked_steps
from shoreline.llm.tables import RunTables
from shoreline.llm.words import mix, span_hashes, text_groups
from shoreline.session import load_table

LEAST = 50
ANCHOR = 16
#: Anchors within one string of the least length, and the most strings in a piece.
PLACES = LEAST - ANCHOR + 1
LONGEST = LEAST + PLACES - 1
#: Bytes of text for each group; those with a shared anchor come to it four times over.
GROUP_INPUT = 16 << 20
#: Bytes hashed at a time; the arrays of one step stay in the processor's cache.
CHUNK = 1 << 15
#: Suffixes sorted at a time.
SORTED = 1 << 18
#: The pieces of an anchor in more documents than this are dealt out as single strings.
CROWDED = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BLOCKS = "block string, doc_id array<long>, sizes array<int>, text binary"
_SPANS = "block string, place int, length int"


def _short_hashes(data: np.ndarray) -> np.ndarray:
    hashes, width, factor = _BYTES[data], 1, np.full(1, _BASE)
    while width < ANCHOR:
        hashes = hashes[:-width] * factor + hashes[width:]
        width, factor = 2 * width, factor * factor
    return mix(hashes)


def hashed_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From every position on: a hash of 16 bytes, and the smallest one within 50 bytes."""
    hashes, anchors = np.zeros(len(data) - ANCHOR + 1, np.uint64), np.zeros(len(data) - LEAST + 1, np.uint64)
    for begin in range(0, len(anchors), CHUNK):
        part = _short_hashes(data[begin : begin + CHUNK + LEAST - 1])
        hashes[begin : begin + len(part)] = part
        anchors[begin : begin + CHUNK] = _lowest(part, PLACES)
    return hashes, anchors


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if size > width else values


class Pieces:
    """The pieces of a block of texts: where each starts, its size, anchor, text and name."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths)
        data = np.concatenate([data, np.zeros(LONGEST, np.uint8)])
        self.hashes, anchors = hashed_places(data)
        anchors = anchors[: ends[-1]]
        whole = np.ones(len(anchors), bool)
        for begin, end in zip((ends - lengths).tolist(), ends.tolist()):
            whole[max(begin, end - LEAST + 1) : end] = False
        changes = np.ones(len(anchors) + 1, bool)
        changes[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
        changes[ends] = True
        edges = np.flatnonzero(changes)
        starts, counts = edges[:-1], np.diff(edges)
        starts, counts = starts[whole[starts]], counts[whole[starts]]
        # Periodic text keeps one anchor for long; it is cut.
        self.starts, counts = _cut(starts, counts, PLACES)
        self.sizes = counts + LEAST - 1
        self.anchors = mix(anchors[self.starts])
        self.text = np.searchsorted(ends, self.starts, "right")

    def keep(self, chosen: np.ndarray) -> None:
        self.starts, self.sizes, self.anchors, self.text = (a[chosen] for a in (self.starts, self.sizes, self.anchors, self.text))

    def cut_singly(self, crowded: np.ndarray) -> None:
        """Turn some pieces into strings of the least length, anchored by their own bytes."""
        starts, counts = _cut(self.starts[crowded], self.sizes[crowded] - LEAST + 1, 1)
        text = np.repeat(self.text[crowded], self.sizes[crowded] - LEAST + 1)
        self.keep(~crowded)
        single = np.arange(len(self.starts) + len(starts)) >= len(self.starts)
        self.starts, self.text = np.append(self.starts, starts), np.append(self.text, text)
        self.sizes = np.append(self.sizes, counts + LEAST - 1)
        self.anchors = np.append(self.anchors, self.names()[single])

    def names(self) -> np.ndarray:
        """A hash of each piece's bytes."""
        names = self.sizes.astype(np.uint64)
        for place in range(0, LONGEST, ANCHOR):
            names = mix(names + self.hashes[self.starts + np.minimum(place, self.sizes - ANCHOR)])
        return names


def _cut(starts: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at most ``most`` in place of longer ones."""
    parts = -(-counts // most)
    within = most * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return np.repeat(starts, parts) + within, np.minimum(np.repeat(counts, parts) - within, most)


def _settled(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which pieces repeat an equal one of a smaller document."""
    order = np.argsort(names, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], np.diff(names[order]) != 0])[: len(names)])
    smallest = np.empty_like(docs)
    if len(begins):
        smallest[order] = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(np.append(begins, len(names))))
    return docs > smallest


def _runs(begin: np.ndarray, length: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs of positions below ``total`` that any of the spans covers."""
    depth = np.bincount(begin, minlength=total + 2) - np.bincount(begin + length, minlength=total + 2)
    inside = np.concatenate([[False], np.cumsum(depth) > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2] - edges[::2]


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _row(**values) -> pa.RecordBatch:
    kinds = {str: pa.string(), bytes: pa.binary(), int: pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[type(v)]) for v in values.values()], list(values))


def _text_blocks(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, raw in text_groups(batch.column(1)):
                ids = batch.column(0)[begin : begin + len(raw)]
                values = [uuid.uuid4().hex, ids, [len(text) for text in raw], pa.compress(b"".join(raw), codec="zstd", asbytes=True)]
                kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["block", "doc_id", "sizes", "text"])

    return documents.mapInArrow(read, _BLOCKS)


def _stored_pieces(block: dict) -> tuple[np.ndarray, Pieces, np.ndarray]:
    """Bytes and pieces of a block, and the doc_id of each piece; rows without one have none."""
    sizes = np.array(block["sizes"])
    data = unpacked(block["text"], int(sizes.sum()), np.uint8)
    pieces = Pieces(data, sizes)
    known = np.array([i is not None for i in block["doc_id"]])
    pieces.keep(known[pieces.text])
    return data, pieces, np.array([i or 0 for i in block["doc_id"]], np.int64)[pieces.text]


def _by_group(anchors: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places in ``anchors`` that each group gets, in order."""
    group = (anchors >> np.uint64(32)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part):
            yield int(group[part[0]]), part


def _block_anchors(blocks: DataFrame, groups: int) -> DataFrame:
    """The distinct anchors of each block, with the number of its documents that have them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                _, pieces, docs = _stored_pieces(block)
                order = np.lexsort((docs, pieces.anchors))
                anchors, docs = pieces.anchors[order], docs[order]
                fresh = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])])[: len(anchors)]
                anchors, counts = np.unique(anchors[fresh], return_counts=True)
                for group, part in _by_group(anchors, groups):
                    yield _row(group=group, block=block["block"], count=len(part),
                               anchors=packed(anchors[part].astype(np.uint32)), documents=packed(counts[part].astype(np.int32)))

    return blocks.mapInArrow(read, "group int, block string, count int, anchors binary, documents binary")


def _shared_anchors(group: pa.Table, most: int) -> pa.Table:
    """For each block its anchors that other documents have too, those of more than ``most`` apart."""
    rows = group.to_pylist()
    anchors = np.concatenate([unpacked(row["anchors"], row["count"], np.uint32) for row in rows])
    documents = np.concatenate([unpacked(row["documents"], row["count"], np.int32) for row in rows]).astype(np.int64)
    _, same = np.unique(anchors, return_inverse=True)
    total = np.bincount(same, documents)[same]
    out, begin = [], 0
    for row in rows:
        own, many = anchors[begin : begin + row["count"]], total[begin : begin + row["count"]]
        begin += row["count"]
        parts = [own[(many > 1) & (many <= most)], own[many > max(most, 1)]]
        if len(parts[0]) or len(parts[1]):
            out.append({"block": row["block"], "group": row["group"], "shared": parts[0].tobytes(), "crowded": parts[1].tobytes()})
    return pa.Table.from_pylist(out, pa.schema([("block", pa.string()), ("group", pa.int32()), ("shared", pa.binary()), ("crowded", pa.binary())]))


def _dealt_pieces(blocks: DataFrame, groups: int) -> DataFrame:
    """The pieces at shared anchors by group, and the spans that a block settles alone, without text."""

    def anchored(pieces: Pieces, found: list[dict], kind: str) -> np.ndarray:
        own = (pieces.anchors >> np.uint64(32)) % np.uint64(groups) << np.uint64(32) | pieces.anchors & np.uint64(0xFFFFFFFF)
        keys = [np.frombuffer(row[kind], np.uint32).astype(np.uint64) | np.uint64(row["group"] << 32) for row in found]
        return np.isin(own, np.concatenate(keys))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                data, pieces, docs = _stored_pieces(block)
                by_text = np.zeros(len(block["sizes"]), np.int64)
                by_text[pieces.text] = docs
                crowded = anchored(pieces, block["found"], "crowded")
                chosen = anchored(pieces, block["found"], "shared") | crowded
                pieces.keep(chosen)
                pieces.cut_singly(crowded[chosen])
                docs = by_text[pieces.text]
                settled = _settled(pieces.names(), docs)
                # Texts stand one position apart, so that no run reaches from one into the next.
                begins, sizes = _runs(pieces.starts[settled] + pieces.text[settled], pieces.sizes[settled], len(data) + len(by_text))
                begins -= np.searchsorted(np.cumsum(block["sizes"]) + np.arange(len(by_text)), begins, "right")
                name = block["block"]
                if len(begins):
                    yield _row(group=int(docs[0] % groups), block=name, count=len(begins), text=b"", sizes=packed(sizes.astype(np.int32)),
                               anchors=b"", docs=b"", places=packed_steps(begins.astype(np.int32)))
                pieces.keep(~settled)
                docs = docs[~settled]
                for group, part in _by_group(pieces.anchors, groups):
                    starts, sizes = pieces.starts[part], pieces.sizes[part]
                    yield _row(group=group, block=name, count=len(part), text=packed(_gathered(data, starts, sizes)), sizes=packed(sizes.astype(np.int32)),
                               anchors=packed(pieces.anchors[part].astype(np.uint32)), docs=packed_steps(docs[part]), places=packed_steps(starts.astype(np.int32)))

    return blocks.mapInArrow(read, "group int, block string, count int, text binary, sizes binary, anchors binary, docs binary, places binary")


def _found_twice(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the 50-byte strings from ``starts`` on are there more than once."""
    hashes, _ = hashed_places(text)
    names = hashes[starts]
    for place in (*range(ANCHOR, LEAST - ANCHOR, ANCHOR), LEAST - ANCHOR):
        names = mix(names + hashes[starts + place])
    order = np.argsort(names)
    equal = np.diff(names[order]) == 0
    twice = np.zeros(len(names), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    return twice


class SuffixArray:
    """The sorted suffixes of some pieces, which stand one after another, with common prefixes.

    Only suffixes whose first 50 bytes are there more than once take part.
    """

    def __init__(self, text: np.ndarray, sizes: np.ndarray):
        text = np.concatenate([text, np.zeros(LONGEST, np.uint8)])
        starts = np.cumsum(sizes) - sizes
        counts = sizes - LEAST + 1
        piece = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        twice = _found_twice(text, starts[piece] + offset)
        piece, offset = piece[twice], offset[twice]
        # Of suffixes that differ in NUL bytes at the end only, the shorter comes first.
        order = np.argsort(sizes[piece] - offset, kind="stable")
        piece, offset = piece[order], offset[order]
        length = sizes[piece] - offset
        suffixes = np.lib.stride_tricks.sliding_window_view(text, LONGEST)[starts[piece] + offset]
        suffixes[np.arange(LONGEST) >= length[:, None]] = 0
        order = np.argsort(suffixes.view(f"S{LONGEST}").ravel(), kind="stable")
        self.piece, self.offset, self.length = piece[order], offset[order], length[order]
        suffixes = suffixes[order]
        differs = np.ones((max(len(order) - 1, 0), LONGEST + 1), bool)
        np.not_equal(suffixes[1:], suffixes[:-1], out=differs[:, :-1])
        self.common = np.minimum(differs.argmax(1), np.minimum(self.length[1:], self.length[:-1]))
        #: The byte before each suffix; a piece's start, where it is not known, has -1.
        self.left = np.where(self.offset > 0, text[starts[self.piece] + self.offset - 1].astype(np.int64), -1)

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Maximal repeats: first suffix, end and length, for each all suffixes that begin with it.

        Equal suffixes are one leaf of the interval tree.
        """
        if not len(self.piece):
            return
        ends_leaf = np.append((self.common < self.length[1:]) | (self.common < self.length[:-1]), True)
        ends = np.flatnonzero(ends_leaf) + 1
        begins = np.concatenate([[0], ends[:-1]])
        lowest, highest = np.minimum.reduceat(self.left, begins), np.maximum.reduceat(self.left, begins)
        diverse = (lowest != highest) | (lowest < 0)
        chosen = diverse & (ends - begins > 1)
        yield from zip(begins[chosen].tolist(), ends[chosen].tolist(), self.length[begins[chosen]].tolist())

        after = np.append(self.common, 0)[ends - 1]
        after[after < LEAST] = 0
        joined = (after > 0) | (np.concatenate([[0], after[:-1]]) > 0)
        stack: list[list[int]] = []
        rows = (column[joined].tolist() for column in (begins, ends, after, lowest, highest))
        for begin, end, common, low, high in zip(*rows):
            while stack and stack[-1][0] > common:
                depth, first, its_low, its_high = stack.pop()
                its_low, its_high = min(its_low, low), max(its_high, high)
                if its_low != its_high or its_low < 0:
                    yield first, end, depth
                begin, low, high = first, its_low, its_high
            if stack and stack[-1][0] == common:
                stack[-1][2:] = min(stack[-1][2], low), max(stack[-1][3], high)
            elif common:
                stack.append([common, begin, low, high])


def _repeated_spans(suffixes: SuffixArray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, offset and length of every run that repeats a smaller document."""
    doc = docs[suffixes.piece]
    covered = np.zeros(len(doc), np.int64)
    for begin, end, length in suffixes.repeats():
        own = doc[begin:end]
        np.maximum(covered[begin:end], length, out=covered[begin:end], where=own > own.min())
    found = covered > 0
    # Pieces stand one position apart, so that no run reaches from one into the next.
    first = np.cumsum(sizes + 1) - sizes - 1
    begins, lengths = _runs(first[suffixes.piece[found]] + suffixes.offset[found], covered[found], int(sizes.sum() + len(sizes)))
    piece = np.searchsorted(first, begins, "right") - 1
    return piece, begins - first[piece], lengths


def _compare_group(group: pa.Table) -> pa.Table:
    blocks, spans, parts = [], [], []
    for row in group.to_pylist():
        number = len(blocks)
        blocks.append(row["block"])
        sizes, places = unpacked(row["sizes"], row["count"], np.int32), unpacked_steps(row["places"], row["count"], np.int32)
        if row["text"]:
            parts.append((unpacked(row["text"], int(sizes.sum()), np.uint8), sizes.astype(np.int64), unpacked(row["anchors"], row["count"], np.uint32),
                          unpacked_steps(row["docs"], row["count"], np.int64), places, np.full(len(sizes), number)))
        else:
            spans.append((np.full(len(sizes), number), places, sizes))
    if parts:
        text, sizes, anchors, docs, places, block = map(np.concatenate, zip(*parts))
        starts = np.cumsum(sizes) - sizes
        settled = _settled(span_hashes(text, starts, starts + sizes), docs)
        spans.append((block[settled], places[settled], sizes[settled]))
        left = np.flatnonzero(~settled)
        order = left[np.argsort(anchors[left], kind="stable")]
        begins = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
        shared = np.minimum.reduceat(docs[order], begins) < np.maximum.reduceat(docs[order], begins)
        counts = np.diff(np.append(begins, len(order)))
        order, ends = order[np.repeat(shared, counts)], np.cumsum(counts[shared])
        # Anchors are compared apart from each other, many at a time.
        work = np.cumsum(sizes[order] - LEAST + 1)[ends - 1] // SORTED if len(ends) else ends
        for part in np.split(order, ends[:-1][np.diff(work) > 0]):
            if len(part):
                piece, offset, length = _repeated_spans(SuffixArray(_gathered(text, starts[part], sizes[part]), sizes[part]), sizes[part], docs[part])
                spans.append((block[part][piece], places[part][piece] + offset, length))
    number, places, lengths = map(np.concatenate, zip(*spans))
    columns = [pa.array(blocks, pa.string()).take(pa.array(number)), pa.array(places.astype(np.int32)), pa.array(lengths.astype(np.int32))]
    return pa.table(columns, ["block", "place", "length"])


def _without_spans(blocks: DataFrame, with_text: bool) -> DataFrame:
    """Cut the ``spans`` out of each block's texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, text, spans = (batch.column(name)[i] for name in ("doc_id", "sizes", "text", "spans"))
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                data = pa.decompress(text.as_py(), int(ends[-1]), "zstd", asbytes=True)
                places, sizes = (spans.values.field(name).to_numpy() if spans.is_valid else ends[:0] for name in ("place", "length"))
                # Texts stand one position apart, so that no run reaches from one into the next.
                begins, sizes = _runs(places + np.searchsorted(ends, places, "right"), sizes, len(data) + len(ends))
                firsts = ends - lengths + np.arange(len(ends))
                runs = np.append(np.searchsorted(begins, firsts), len(begins))
                kept = []
                for k, (first, end) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
                    own = slice(runs[k], runs[k + 1])
                    edges = np.column_stack([begins[own], begins[own] + sizes[own]]).ravel() - k
                    edges = [first, *edges.tolist(), end]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed = lengths - [len(text) for text in kept]
                columns = {"doc_id": ids.values, "n_bytes": lengths, "n_removed": removed, "n_spans": np.diff(runs),
                           "kept_sha256": [hashlib.sha256(text).hexdigest() for text in kept]}
                yield pa.RecordBatch.from_pydict(columns | ({"kept": kept} if with_text else {}))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return blocks.mapInArrow(read, schema + (", kept binary" if with_text else ""))


def repeated_spans(blocks: DataFrame, tables: RunTables) -> DataFrame:
    """Spans of 50 bytes or more that also stand in a document with a smaller doc_id.

    ``place`` counts from the start of the ``block``. Spans may overlap or touch.
    """
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    groups = total // GROUP_INPUT + 1
    most = CROWDED
    found = _block_anchors(blocks, groups).groupBy("group").applyInArrow(
        lambda group: _shared_anchors(group, most), "block string, group int, shared binary, crowded binary")
    found = found.groupBy(F.col("block").alias("found_in")).agg(F.collect_list(F.struct("group", "shared", "crowded")).alias("found"))
    chosen = blocks.join(found, blocks["block"] == found["found_in"]).drop("found_in")
    return tables.store(_dealt_pieces(chosen, groups).groupBy("group").applyInArrow(_compare_group, _SPANS), "spans")


def remove_repeats(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Take out of each text what a document with a smaller doc_id has too, from 50 bytes on.

    Returns per row ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and, ``with_text``, ``kept``: the remaining bytes,
    which may begin or end within a character. Texts are compared as given, not as cut. NULL is an empty text.
    Rows that repeat a doc_id do not count against each other; a row without one is kept
    whole and not compared. Other columns are not read; an empty table gives no rows.
    """
    tables = RunTables(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = tables.store(_text_blocks(texts), "blocks")
    spans = repeated_spans(blocks, tables).groupBy(F.col("block").alias("found_in")).agg(F.collect_list(F.struct("place", "length")).alias("spans"))
    return _without_spans(blocks.join(spans, blocks["block"] == spans["found_in"], "left").drop("found_in"), with_text)


def repeats_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the documents table keeps without passages of smaller documents; the bytes by digest."""
    return remove_repeats(load_table(spark, tables_dir, "documents"), with_text=False)
