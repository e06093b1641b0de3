"""Document quality from its lines, labelled good or bad by a linear-chain random field.

Every line with a word has a few statistics, and sees those of the lines before and after
it. The field joins them with how often good and bad lines follow each other; the chance of
a line being good comes from all lines of the document (forward-backward). A document's score
is the mean of these chances, weighted by line length and calibrated against the labels.
Scoring needs the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.words import Texts, mix, read_texts, span_hashes
from shoreline.session import load_table

#: Labelled documents of each kind that the field is fitted on, at most.
TRAINING_ROWS = 2_000
STEPS = 150
OWN_FEATURES = 8


def _classes() -> np.ndarray:
    """For each byte: symbol, upper case, letter, digit, mark."""
    table = np.zeros((5, 256), bool)
    for row, characters in enumerate([b"#*$%&|<>", bytes(range(65, 91)), bytes(range(65, 91)) + bytes(range(97, 123)), b"0123456789", b"!?=~^_+@\\/{}[]"]):
        table[row, list(characters)] = True
    return table


CLASSES = _classes()


@dataclass
class Lines:
    """Lines of some documents: features, lengths, and the first line of each document."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def read_lines(texts: Texts) -> Lines:
    data = texts.data
    breaks = np.flatnonzero(data == 10)
    begin, end = np.append(0, breaks + 1), np.append(breaks, len(data))
    word_line = np.searchsorted(begin, texts.starts, "right") - 1
    words = np.bincount(word_line, minlength=len(begin))
    kept = words > 0
    counts = []
    for row in CLASSES:
        running = np.cumsum(np.append(0, row[data]))
        counts.append((running[end] - running[begin])[kept])
    symbols, upper, letters, digits, marks = counts
    _, at = np.unique(mix(texts.hashes + word_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(word_line[at], minlength=len(begin))[kept]
    document_bytes = np.cumsum([0, *(len(text) + 1 for text in texts.raw)])
    document = np.searchsorted(document_bytes, begin[kept], "right") - 1
    name = mix(span_hashes(data, begin[kept], end[kept]) + document.astype(np.uint64))
    again = np.ones(len(name))
    again[np.unique(name, return_index=True)[1]] = 0
    words, length = words[kept], (end - begin)[kept]
    own = np.stack([
        np.log1p(words) / 5, np.minimum(symbols / words, 4), upper / np.maximum(letters, 1), digits / length,
        np.minimum(marks / words, 4), 1 - distinct / words, np.minimum(length / words, 20) / 10, again,
    ], 1)
    first = np.searchsorted(document, np.arange(len(texts) + 1))
    return Lines(with_neighbours(own, document), length, first)


def with_neighbours(own: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the previous and next line of its document."""
    same = (document[1:] == document[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.concatenate([own, before, after, np.ones((len(own), 1))], 1)


def forward_backward(emission: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of both labels per line, and how often each pair of labels is expected.

    ``emission`` and ``step`` are positive factors. All documents advance together by one
    line at a time; the longer ones stand first, so those still running are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    ahead, behind = emission.copy(), np.ones_like(emission)
    for t, n in enumerate(running):
        at = begin[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begin[: running[t]] + t
        value = (emission[at] * behind[at]) @ step.T
        behind[at - 1] = value / value.sum(1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    inner = np.ones(len(emission), bool)
    inner[begin[lengths > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step * (emission[at] * behind[at])[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return chance, pairs.sum(0)


@dataclass
class LineField:
    weights: np.ndarray
    steps: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def chances(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        emission = np.ones((len(lines.features), 2))
        emission[:, 1] = np.exp(np.clip(lines.features @ self.weights, -20, 20))
        return forward_backward(emission, np.exp(self.steps), lines.first)

    def good_share(self, lines: Lines) -> np.ndarray:
        """Per document the length-weighted mean chance of a good line; 0 without lines."""
        good = np.append(0, np.cumsum(self.chances(lines)[0][:, 1] * lines.length))
        total = np.append(0, np.cumsum(lines.length))
        return np.diff(good[lines.first]) / np.maximum(np.diff(total[lines.first]), 1)

    def score(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * _logit(self.good_share(lines)) + self.shift, -30, 30)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def fit_field(lines: Lines, good: np.ndarray) -> LineField:
    """Maximum likelihood with every line labelled as its document, then the calibration."""
    label = np.repeat(good, np.diff(lines.first))
    inner = np.ones(len(label), bool)
    inner[lines.first[:-1][np.diff(lines.first) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * label[at - 1] + label[at], minlength=4).reshape(2, 2)
    field = LineField(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    values = np.zeros(len(field.weights) + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, STEPS + 1):
        chance, pairs = field.chances(lines)
        slope = np.concatenate([lines.features.T @ (label - chance[:, 1]), (seen - pairs).ravel()]) / len(label) - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values += 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        field.weights, field.steps = values[:-4], values[-4:].reshape(2, 2)
    share = _logit(field.good_share(lines))
    centre = (share[good == 1].mean() + share[good == 0].mean()) / 2
    field.scale, field.shift = 1.0, -centre
    for _ in range(500):
        error = good - 1 / (1 + np.exp(-np.clip(field.scale * share + field.shift, -30, 30)))
        field.scale = max(field.scale + 0.1 * float((error * share).mean()), 0.01)
        field.shift += 0.1 * float(error.mean())
    return field


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by checksum of the id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _fitted(documents: DataFrame, labels: DataFrame) -> LineField | None:
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
    known = known.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
    kinds = [known.where(F.col("quality") == q).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_ROWS) for q in (0, 1)]
    # The sample is bounded by TRAINING_ROWS of each kind, so it may be broadcast.
    sample = documents.join(F.broadcast(kinds[0].union(kinds[1])), F.col("doc_id") == F.col("labelled_id")).select("text", "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(0)):
                lines = read_lines(group)
                for i in range(len(group)):
                    own = slice(*lines.first[i : i + 2])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lines.features[own].astype(np.float32).tobytes()], pa.binary()), pa.array([lines.length[own].astype(np.int64).tobytes()], pa.binary()),
                        batch.column(1)[group.begin + i : group.begin + i + 1],
                    ], ["features", "length", "quality"])

    rows = sample.mapInArrow(read, "features binary, length binary, quality int").toPandas()
    rows = rows[rows["length"].map(len) > 0].sort_values(["quality", "length", "features"])
    if rows["quality"].nunique() < 2:
        return None
    lengths = [np.frombuffer(b, np.int64) for b in rows["length"]]
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, 3 * OWN_FEATURES + 1).astype(float)
    return fit_field(Lines(features, np.concatenate(lengths), np.cumsum([0, *map(len, lengths)])), rows["quality"].to_numpy())


def line_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    A text without words, or NULL, has no good line and gets the lowest score. When the
    labels do not hold both kinds there is nothing to learn, and every score is 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    field = _fitted(texts, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1)):
                values = field.score(read_lines(group)) if field else np.full(len(group), 0.5)
                own = slice(group.begin, group.begin + len(group))
                yield pa.RecordBatch.from_arrays([batch.column(0)[own], batch.column(2)[own], pa.array(values), pa.array((values >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return texts.withColumn("held_out", held_out()).mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def line_quality_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return line_quality(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
