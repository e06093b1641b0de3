"""Find benchmark passages in training documents with a positional inverted index.

The index is divided by documents: each row of its table covers some documents and holds,
for every term in them, the sorted positions at which it occurs. A phrase is looked up in
every row on its own, so no term's postings are ever brought together from all documents.
Within a row, a phrase starts from the positions of its rarest term and is intersected with
the positions of the next rarest, shifted by their distance in the phrase, until all terms
agree. With some ``slack``, terms may also lie a few words beside their expected place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables
from shoreline.llm.words import ALPHANUMERIC, read_texts
from shoreline.session import load_table

WINDOW_WORDS = 13
#: Benchmark words that are sent to the executors at a time, 8 bytes each; a larger
#: benchmark takes several passes over the index.
BLOCK_WORDS = 1_000_000
#: Candidate positions that are intersected at a time.
CANDIDATES = 1_000_000

INDEX_SCHEMA = "row_keys array<long>, doc_ids array<long>, first array<int>, terms binary, term_first binary, positions binary"


def build_index(documents: DataFrame) -> DataFrame:
    """Positional postings of every word of every document, some documents to a row.

    Each document gets a key of its own, as a doc_id can be missing or repeated.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1), ALPHANUMERIC, lower=True):
                order = np.argsort(group.hashes, kind="stable").astype(np.int32)
                terms, term_first = np.unique(group.hashes[order], return_index=True)
                own = slice(group.begin, group.begin + len(group))
                yield pa.RecordBatch.from_arrays([
                    *(pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), batch.column(i)[own]) for i in (2, 0)),
                    pa.array([group.first.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([terms.tobytes()], pa.binary()),
                    pa.array([term_first.astype(np.int32).tobytes()], pa.binary()),
                    pa.array([order.tobytes()], pa.binary()),
                ], ["row_keys", "doc_ids", "first", "terms", "term_first", "positions"])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row_key")]
    return documents.select(*columns).mapInArrow(read, INDEX_SCHEMA)


class Phrases:
    """Every window of ``size`` words of the given items; a shorter item is one window."""

    def __init__(self, words: list[np.ndarray], size: int):
        self.terms, places = np.unique(np.concatenate(words), return_inverse=True)
        rows, items, at = [], [], 0
        for item, own in enumerate(words):
            length = min(size, len(own))
            windows = np.full((len(own) - length + 1, size), -1, np.int64)
            windows[:, :length] = np.lib.stride_tricks.sliding_window_view(places[at : at + len(own)], length)
            rows.append(windows)
            items.append(np.full(len(windows), item))
            at += len(own)
        self.windows, self.items = np.concatenate(rows), np.concatenate(items)
        self.lengths = (self.windows >= 0).sum(1)


class Postings:
    """One row of the index, ready for lookups."""

    def __init__(self, first: list[int], terms: bytes, term_first: bytes, positions: bytes):
        self.first = np.array(first, np.int64)
        self.terms = np.frombuffer(terms, np.uint64)
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.term_first = np.append(np.frombuffer(term_first, np.int32), len(self.positions)).astype(np.int64)
        ranks = np.repeat(np.arange(len(self.terms)), np.diff(self.term_first))
        self.keys = np.append((ranks << 32) + self.positions, np.iinfo(np.int64).max)

    def find(self, phrases: Phrases, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a phrase and the position of its first word, in bounded blocks."""
        if not len(self.terms):
            return
        rank = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        known = self.terms[rank] == phrases.terms
        counts = np.append(np.where(known, np.diff(self.term_first)[rank], 0), np.iinfo(np.int64).max)
        possible = np.flatnonzero((counts[phrases.windows] > 0).all(1))
        order = np.argsort(counts[phrases.windows[possible]], axis=1, kind="stable")
        rarest = phrases.windows[possible, order[:, 0]]
        blocks = np.cumsum(counts[rarest]) // CANDIDATES
        for block in np.unique(blocks):
            chosen = blocks == block
            yield self._find(phrases, possible[chosen], order[chosen], rank, counts, slack)

    def _find(self, phrases, chosen, order, rank, counts, slack) -> tuple[np.ndarray, np.ndarray]:
        rarest = phrases.windows[chosen, order[:, 0]]
        many = counts[rarest]
        row = np.repeat(np.arange(len(chosen)), many)
        within = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        start = self.positions[self.term_first[rank[rarest]][row] + within] - order[row, 0]
        document = np.searchsorted(self.first, start, "right")
        last = start + phrases.lengths[chosen[row]]
        inside = (start >= 0) & (last <= self.first[np.minimum(document, len(self.first) - 1)])
        row, start = row[inside], start[inside]
        for k in range(1, order.shape[1]):
            place = order[row, k]
            term = phrases.windows[chosen[row], place]
            base = rank[term] << 32
            lowest = base + np.maximum(start + place - slack, 0)
            agrees = (term < 0) | (self.keys[np.searchsorted(self.keys, lowest)] <= base + start + place + slack)
            row, start = row[agrees], start[agrees]
        return chosen[row], start


def search(index: DataFrame, item_ids: list[int | None], words: list[np.ndarray], size: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Documents that hold a window of an item, with the words inside such windows.

    Returns ``row_key``, ``words`` (numbers of the words that are hit) and ``items``, the ids
    of the items that have one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(words, size)
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row["first"], row["terms"], row["term_first"], row["positions"])
                first = postings.first
                change, pairs = np.zeros(first[-1] + 1, np.int64), [np.zeros((0, 2), np.int64)]
                for phrase, start in postings.find(phrases, slack):
                    np.add.at(change, start, 1)
                    np.add.at(change, start + phrases.lengths[phrase], -1)
                    document = np.searchsorted(first, start, "right") - 1
                    pairs.append(np.unique(np.stack([document, phrases.items[phrase]], 1), axis=0))
                hit = np.flatnonzero(np.cumsum(change) > 0)
                pairs = np.unique(np.concatenate(pairs), axis=0)
                found = np.unique(pairs[:, 0])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["row_keys"][d] for d in found], pa.int64()),
                    pa.array([hit[slice(*np.searchsorted(hit, first[d : d + 2]))] - first[d] for d in found], pa.list_(pa.int64())),
                    pa.array([[item_ids[i] for i in pairs[pairs[:, 0] == d, 1] if item_ids[i] is not None] for d in found], pa.list_(pa.int64())),
                ], ["row_key", "words", "items"])

    return index.mapInArrow(read, "row_key long, words array<long>, items array<long>")


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Item ids and the words of their texts, a bounded number of words at a time."""
    ids, words, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for item_id, text in rows.toLocalIterator():
        own = next(read_texts(pa.array([text], pa.string()), ALPHANUMERIC, lower=True)).hashes
        if len(own):
            ids.append(item_id)
            words.append(own)
            size += len(own)
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark.

    Words are runs of letters and digits, without case. A window is 13 consecutive words of
    an item, or the whole of a shorter item. Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256`` (of the item ids, sorted as text and comma-joined) and
    ``contaminated``: at least one word in twenty is hit. A NULL text has no words. Passages
    of items without an id count as hits, but not among the items. Every row is judged by its
    own text, also where rows repeat a doc_id or have none.
    """
    spark = documents.sparkSession
    index = RunTables(spark, "contamination").store(build_index(documents), "index")
    rows = index.select(F.arrays_zip("row_keys", "doc_ids", F.slice("first", 1, F.size("doc_ids")).alias("begin"), F.slice("first", 2, F.size("doc_ids")).alias("end")).alias("docs"))
    rows = rows.select(F.inline("docs").alias("row_key", "doc_id", "begin", "end")).select("row_key", "doc_id", (F.col("end") - F.col("begin")).cast("long").alias("n_words"))
    found = spark.createDataFrame([], "row_key long, words array<long>, items array<long>")
    for item_ids, words in _blocks(benchmark):
        found = found.union(search(index, item_ids, words))
    found = found.groupBy("row_key").agg(
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")).cast("array<string>"))).alias("items"),
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(F.size("words"), F.lit(0)).cast("long")
    return rows.join(found, "row_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contamination_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth lies in benchmark passages."""
    found = contamination(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("found_id"))
    return documents.join(found, documents["doc_id"] == found["found_id"], "left_anti")
