"""Near-duplicate documents: banded MinHash, odd sketches, and an exact check of every link.

Each text becomes a set of word shingles. 512 MinHash samples of the set serve twice: groups
of eight make 64 band keys, which bring similar sets together (a pair at similarity 0.8
shares no band with a probability below 0.00001), and all of them are folded into an odd
sketch, a bitmap that keeps the parity of the samples hashed to each bit. The number of bits
in which two sketches differ estimates a high similarity closely, so most pairs that only
share a passage are refused without reading their sets. What remains is confirmed on the
full sets.

Equal sets are one class from the start. Within a band, classes are first compared with the
band's smallest class only, so a group of very many copies costs about one comparison per copy.
Of the documents in bands that still hold several components, those are then compared that share
one of their rare shingles: two sets that overlap by 80% cannot have only common ones, such as
those of a page template, in common. Pages of one template with a text of their own are therefore
not compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables, connected_components
from shoreline.llm.words import mix, read_texts, shingles
from shoreline.session import load_table

BANDS = 64
BAND_ROWS = 8
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
#: Estimates spread by 0.02 around a similarity of 0.8; six times that is let through.
ESTIMATE_MARGIN = 0.12

_rng = np.random.default_rng(20_240_607)
_FACTORS = (_rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_OFFSETS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_SAMPLE_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32))


def minhash(shingle_hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sampled hash functions."""
    values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(values), 512):
        part = values[begin : begin + 512] * _FACTORS
        part += _OFFSETS
        np.minimum(lowest, part.min(1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = _BAND_SEEDS.copy()
    for column in samples.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """1,024 bits in 16 integers: bit i tells whether an odd number of samples hash to i."""
    places = mix(samples.astype(np.uint64) + _SAMPLE_SEEDS) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Sketches of sets at this similarity are expected to differ in this many bits."""
    return round(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _differing_bits(a: str, b: str) -> Column:
    words = [F.bit_count(F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0])


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]), kind))


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set's size, a 128-bit name of the set, band keys and odd sketch."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1), lower=True):
                sets = [shingles(group.words(i), size) for i in range(len(group))]
                samples = [minhash(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[group.begin : group.begin + len(group)],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    _lists([band_keys(m) if len(s) else m[:0] for s, m in zip(sets, samples)], pa.int64()),
                    _lists([odd_sketch(m) for m in samples], pa.int64()),
                ], ["id", "n", "name_a", "name_b", "bands", "sketch"])

    schema = "id long, n long, name_a long, name_b long, bands array<long>, sketch array<long>"
    return documents.mapInArrow(read, schema)


def _sets(documents: DataFrame, size: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1), lower=True):
                sets = [shingles(group.words(i), size).view(np.int64) for i in range(len(group))]
                ids = batch.column(0)[group.begin : group.begin + len(group)]
                yield pa.RecordBatch.from_arrays([ids, _lists(sets, pa.int64())], ["id", "members"])

    return documents.mapInArrow(read, "id long, members array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.select("a", "b").join(left, "a").join(right, "b")
        .select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), common.alias("common"))
        .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
        .select("a", "b")
    )


def _best_per_node(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose word-shingle sets overlap by ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest doc_id reachable over links) and ``kept`` (this is that
    document). A text of fewer words than a shingle is one shingle; a text without words, or
    NULL, is linked with nothing. Rows that repeat a doc_id are one document, linked through
    any of their texts. A row without a doc_id cannot be linked: it has no component_id and
    is kept. Other columns are not read.
    """
    spark = documents.sparkSession
    tables = RunTables(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signatures = tables.store(_signatures(texts, shingle_words), "signatures")

    set_name = ["n", "name_a", "name_b"]
    filled = signatures.where("n > 0 and id is not null")
    classes = filled.groupBy(*set_name).agg(F.min("id").alias("first_id"))
    copies = tables.store(filled.select("id", *set_name).join(classes, set_name).select("id", "first_id"), "copies")
    firsts = copies.where("id = first_id").select("id").distinct()

    keys = filled.join(firsts, "id", "left_semi").select("id", "n", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = tables.store(keys.join(shared.select("key", "low"), "key"), "bands")

    members = shared.select("id").distinct()
    sets = tables.store(_sets(texts.join(members, "id", "left_semi"), shingle_words), "sets")
    sketches = tables.store(filled.select("id", "sketch").join(members, "id", "left_semi"), "sketches")

    most_bits = most_differing_bits(percent / 100 - ESTIMATE_MARGIN)
    with_low = (
        shared.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
        .join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .select("a", "b", _differing_bits("sketch_a", "sketch_b").alias("bits")).where(F.col("bits") <= most_bits)
    )
    links = copies.where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    with_low = tables.store(with_low, "with-low")
    found = _confirmed(_best_per_node(with_low), sets, percent)
    roots = connected_components(found, tables)
    found = _confirmed(_still_apart(with_low, roots), sets, percent)
    roots = connected_components(_edges(roots).union(found), tables)

    rare = tables.store(_rare_shingles(_in_mixed_bands(shared, roots), sets, percent), "rare-shingles")
    apart = tables.store(_apart(rare, sketches, most_bits, percent), "apart")
    found = _confirmed(_best_per_node(apart), sets, percent)
    roots = connected_components(_edges(roots).union(found), tables)

    found = _confirmed(_still_apart(apart, roots), sets, percent)
    roots = connected_components(_edges(roots).union(found).union(links), tables)

    return (
        signatures.select("id", "n").join(roots, signatures["id"] == roots["node"], "left")
        .select(
            F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
            F.coalesce("root", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("root", "id"), F.lit(True)).alias("kept"),
        )
    )


def _edges(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _with_root(rows: DataFrame, roots: DataFrame, column: str, name: str) -> DataFrame:
    found = roots.select(F.col("node").alias(column), F.col("root").alias("found"))
    return rows.join(found, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")


def _in_mixed_bands(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents of bands that hold several components, with the size of the smallest set there."""
    placed = _with_root(shared.select("id", "n", "key"), roots, "id", "root")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least")).where("low < high")
    rows = placed.join(mixed.select("key", "least"), "key")
    return rows.groupBy("id", "root").agg(F.min("n").alias("n"), F.min("least").alias("least"))


def _can_link(left: str, n: str, other: Column, percent: int) -> Column:
    """Whether ``left`` common shingles are enough for sets of these sizes."""
    return F.col(left) * (100 + percent) >= percent * (F.col(n) + other)


def _rare_shingles(documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per document the shingles one of which any similar set of another component must share.

    Shingles are put in order from rare to common; those of a single component come first, as no
    pair needs them. If the first shingle that two sets share comes late in that order, what
    follows is too little for a link. ``n_left`` counts the shingles from this one to the end.
    """
    rows = documents.join(sets, "id").select("id", "root", "n", "least", F.explode("members").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("documents"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    from_common = Window.partitionBy("id").orderBy(F.desc("documents"), F.desc("shingle"))
    rows = rows.join(spread.select("shingle", "documents"), "shingle").withColumn("n_left", F.row_number().over(from_common))
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * percent / 100))
    return rows.where(_can_link("n_left", "n", smallest, percent)).select("id", "root", "n", "n_left", "shingle")


def _apart(rare: DataFrame, sketches: DataFrame, most_bits: int, percent: int) -> DataFrame:
    """Pairs of different components that share a rare shingle and have similar sketches.

    The comparison of sketches is part of the join, which puts out similar pairs only.
    """
    rows = rare.join(sketches, "id")
    a, b = (rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "root", "n", "n_left", "sketch"))) for side in "ab")
    bits = _differing_bits("sketch_a", "sketch_b")
    possible = _can_link("n_left_a", "n_a", F.col("n_b"), percent) & _can_link("n_left_b", "n_b", F.col("n_a"), percent)
    return (
        a.join(b, (a["shingle"] == b["shingle"]) & (F.col("root_a") > F.col("root_b")) & possible & (bits <= most_bits))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), bits.alias("bits")).distinct()
    )


def _still_apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    return _with_root(_with_root(pairs, roots, "a", "root_a"), roots, "b", "root_b").where("root_a <> root_b")


def near_duplicates_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, by sets of four-word shingles."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=4)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those that repeat another one; the smallest doc_id stays.

    Of rows that share a doc_id, one stays. Rows without a doc_id all stay.
    """
    repeated = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias("other_id"))
    kept = documents.join(repeated, documents["doc_id"] == repeated["other_id"], "left_anti")
    shared = documents.where("doc_id is not null").groupBy(F.col("doc_id").alias("other_id")).count().where("count > 1")
    same_id = kept["doc_id"] == shared["other_id"]
    return kept.join(shared, same_id, "left_anti").union(kept.join(shared, same_id, "left_semi").dropDuplicates(["doc_id"]))
