"""How filters interact: what each one removes in every order in which they could be applied.

The texts become a sparse document-term matrix. Tasks cut the documents into shards in
compressed sparse row form, first with a dictionary of their own; the words of all these
dictionaries get one global code each, and the shards are rewritten with it. Row sums are word
counts and the nonzero entries of a row its distinct words, which decide the first two
filters. Only a shard's distinct words are shuffled, packed by ranges of their hashes, so a
word that stands in every document costs eight bytes per shard.

Documents with the same failures behave alike in every order. They are counted together once,
and the orders are worked out on these counts.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.packing import packed, packed_steps, unpacked, unpacked_steps
from shoreline.llm.tables import RunTables
from shoreline.llm.words import Texts, read_texts
from shoreline.session import load_table

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: repeats another text.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"

_CAPITAL, _SYMBOL, _POINT = (np.zeros(256, np.int64) for _ in range(3))
_CAPITAL[list(range(65, 91))] = 1
_SYMBOL[list(SYMBOLS)] = 1
# Every code point has one byte outside 80-BF.
_POINT[[*range(0x80), *range(0xC0, 256)]] = 1

#: Words (a word counts once per shard) that are given codes together.
GROUP_WORDS = 1 << 21

_ROWS = {"doc_id": "long", "source": "string", "text_name": "binary", "points": "long", "capitals": "long", "symbols": "long"}
_SHARD = ", ".join(["shard string", *(f"{name} array<{kind}>" for name, kind in _ROWS.items()), "first array<int>"])


def _lists(**values) -> pa.RecordBatch:
    """One row; columns are lists of integers unless they are named here."""
    kinds = {"shard": pa.string(), "source": pa.list_(pa.string()), "text_name": pa.list_(pa.binary()), "first": pa.list_(pa.int32()),
             "group": pa.int32(), "n_entries": pa.int32(), "n_terms": pa.int32()}
    columns = [pa.array([v], pa.binary() if isinstance(v, bytes) else kinds.get(name, pa.list_(pa.int64()))) for name, v in values.items()]
    return pa.RecordBatch.from_arrays(columns, list(values))


def _totals(texts: Texts, worth: np.ndarray) -> np.ndarray:
    """Per text the sum of what its bytes are worth."""
    lengths = np.array([len(raw) for raw in texts.raw])
    starts = np.cumsum(lengths + 1) - lengths - 1
    running = np.concatenate([[0], np.cumsum(worth[texts.data])])
    return running[starts + lengths] - running[starts]


def _local_shards(documents: DataFrame) -> DataFrame:
    """Blocks of documents in sparse rows, each with a dictionary of its own words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column(2)):
                words, places = np.unique(texts.hashes, return_inverse=True)
                row = np.repeat(np.arange(len(texts)), np.diff(texts.first))
                entries, counts = np.unique(row * len(words) + places, return_counts=True)
                rows = slice(texts.begin, texts.begin + len(texts))
                yield _lists(
                    shard=uuid.uuid4().hex, doc_id=batch.column(0)[rows], source=batch.column(1)[rows],
                    text_name=[hashlib.blake2b(raw, digest_size=16).digest() for raw in texts.raw],
                    points=_totals(texts, _POINT), capitals=_totals(texts, _CAPITAL), symbols=_totals(texts, _SYMBOL),
                    first=np.searchsorted(entries, np.arange(len(texts) + 1) * len(words)), n_entries=len(entries), n_terms=len(words),
                    counts=packed(counts.astype(np.int32)), terms=packed_steps((entries % max(len(words), 1)).astype(np.int32)), words=packed(words),
                )

    return documents.mapInArrow(read, f"{_SHARD}, n_entries int, n_terms int, counts binary, terms binary, words binary")


def _words_by_group(shards: DataFrame, groups: int) -> DataFrame:
    """A shard's words, in the order of their hashes, cut into equal ranges of hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = unpacked(row["words"], row["n_terms"], np.uint64)
                group = ((words >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                edges = np.searchsorted(group, np.arange(groups + 1))
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    part = words[edges[k] : edges[k + 1]]
                    yield _lists(group=k, shard=row["shard"], n_terms=len(part), words=packed(part))

    return shards.select("shard", "n_terms", "words").mapInArrow(read, "group int, shard string, n_terms int, words binary")


def _numbered_words(group: pa.Table) -> pa.Table:
    """The number of each shard's words among all distinct words of the group."""
    rows = group.to_pylist()
    words = [unpacked(row["words"], row["n_terms"], np.uint64) for row in rows]
    distinct = np.unique(np.concatenate(words))
    numbers = [packed_steps(np.searchsorted(distinct, own).astype(np.int32)) for own in words]
    return group.select(["shard", "group", "n_terms"]).append_column("numbers", pa.array(numbers, pa.binary()))


def _with_codes(shards: DataFrame) -> DataFrame:
    """The shards with global codes as column numbers, and the row sums and nonzero counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n_entries, groups = row["n_entries"].as_py(), sorted(row["coded"].as_py() or [], key=lambda g: g["group"])
                codes = np.concatenate([np.zeros(0, np.int64), *(
                    (g["group"] << 32) + unpacked_steps(g["numbers"], g["n_terms"], np.int32).astype(np.int64) for g in groups)])
                first = row["first"].values.to_numpy()
                counts = unpacked(row["counts"].as_py(), n_entries, np.int32)
                terms = unpacked_steps(row["terms"].as_py(), n_entries, np.int32)
                running = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield _lists(shard=row["shard"].as_py(), **{name: row[name].values for name in _ROWS}, first=first, counts=counts,
                             codes=codes[terms], n_words=np.diff(running[first]), n_distinct=np.diff(first))

    return shards.mapInArrow(read, f"{_SHARD}, counts array<long>, codes array<long>, n_words array<long>, n_distinct array<long>")


def term_matrix(documents: DataFrame, tables: RunTables) -> DataFrame:
    """The sparse document-term matrix of ``documents``, in shards.

    The entries of a shard's i-th document are ``first[i]`` to ``first[i + 1]`` of ``codes``
    and ``counts``. A code stands for the same word in all shards; words are told apart by a
    64-bit hash. Texts are read whole; NULL is empty.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.col("text").cast("string").alias("text"))
    shards = tables.store(_local_shards(texts), "shards")
    groups = (shards.agg(F.sum("n_terms")).first()[0] or 0) // GROUP_WORDS + 1
    numbered = _words_by_group(shards, groups).groupBy("group").applyInArrow(_numbered_words, "shard string, group int, n_terms int, numbers binary")
    coded = numbered.groupBy(F.col("shard").alias("coded_shard")).agg(F.collect_list(F.struct("group", "n_terms", "numbers")).alias("coded"))
    return _with_codes(shards.drop("words").join(coded, shards["shard"] == coded["coded_shard"], "left").drop("coded_shard"))


def _failures(matrix: DataFrame, min_words: int) -> DataFrame:
    """Each document with the letters of the first four filters that it fails."""
    fields = [*_ROWS, "n_words", "n_distinct"]
    rows = matrix.select(F.inline(F.arrays_zip(*fields)))
    failing = {
        "A": F.col("n_words") < min_words,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("capitals") > 2 * F.col("points"),
        "D": F.col("symbols") > 0,
    }
    letters = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in failing.items()))
    return rows.select("doc_id", "source", "text_name", letters.alias("failures"))


def _orders(counts: DataFrame) -> DataFrame:
    """What every step of every order removes, from documents counted by source and failures."""
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("own", F.expr("substring(filter_order, step, 1)"))
    fails = F.contains("failures", "own")
    gone = F.expr("translate(failures, substring(filter_order, 1, step - 1), '') <> failures")

    def total(what: str, when: Column, name: str) -> Column:
        return F.sum(F.when(when, F.col(what)).otherwise(0)).alias(name)

    results = steps.groupBy("source", "filter_order", "step", "own").agg(
        total("n", ~fails & ~gone, "kept"), total("n", fails & ~gone, "removed"), total("n", fails & gone, "redundant"),
        total("n", F.col("failures") == F.col("own"), "unique_fails"),
        total("good", fails & ~gone, "good_lost"), total("toxic", fails & ~gone, "toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("source", "own")).alias("shapley")
    return results.select(
        F.col("source").alias("part"), "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley)


def audit_filters(documents: DataFrame, labels: DataFrame, min_words: int = 200) -> DataFrame:
    """Apply five filters in each of their 120 orders and count what every step does.

    A document fails A with fewer than ``min_words`` words, B if under half of its words are
    distinct, C if over 2% of its characters are capitals A-Z, D if it holds one of
    ``#$%&*|``, and E if a smaller doc_id has the same text. Returns one row per ``part`` (a
    source; NULL gives ''), ``filter_order`` and ``step``, with the documents of the part that
    are ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but
    went earlier), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``, what the filter removes
    summed over all orders.

    NULL is an empty text. Of equal texts one row passes E: that of the smallest doc_id, one
    without a doc_id only where no other has the text, and a single one of rows that repeat
    the doc_id too. Repeated labels count as set if any of them is. Other columns are not
    read; an empty table gives no rows.
    """
    tables = RunTables(documents.sparkSession, "filter-audit")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    judged = _failures(term_matrix(documents, tables), min_words)
    judged = judged.join(marks, judged["doc_id"] == marks["labelled"], "left").fillna(0, ["good", "toxic"]).drop("labelled")
    judged = tables.store(judged, "judged")

    group = ["source", "failures", "good", "toxic"]
    repeats = F.concat("failures", F.lit("E")).alias("failures")
    everything = judged.select("source", repeats, "good", "toxic").groupBy(*group).agg(F.count("*").alias("n"))
    # The first row of every text passes: it moves from the failures with E to those without.
    first = judged.groupBy("text_name").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *group)).alias("first")).select("first.*")
    moves = F.explode(F.array(F.struct(repeats, F.lit(-1).alias("n")), F.struct("failures", F.lit(1).alias("n"))))
    first = first.groupBy(*group).agg(F.count("*").alias("firsts")).select("source", "good", "toxic", "firsts", moves.alias("move"))
    first = first.select("source", "move.failures", "good", "toxic", (F.col("firsts") * F.col("move.n")).alias("n"))
    counts = everything.union(first).groupBy("source", "failures").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return _orders(counts)


def filter_audit_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interaction over the documents table and its labels."""
    return audit_filters(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
