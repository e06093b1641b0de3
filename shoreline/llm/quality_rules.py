"""Quality rules: fixed limits on a document's statistics, then boosted trees over them.

Statistics are counted over whole texts. Two limits reject a document outright: too few
words, and too many words in passages that the text repeats. The trees learn the rest from
labelled documents; features of which more is never better are constrained to lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.boosting import Trees, fit_trees
from shoreline.llm.tables import RunTables
from shoreline.llm.words import read_texts, window_hashes
from shoreline.session import load_table

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Labelled documents that the trees are fitted on, at most; taken by a hash of their content.
TRAINING_ROWS = 20_000
#: A document is rejected when the trees give it less than this chance of being good.
LEAST_SCORE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_lines", "n_upper", "n_letters", "n_digits", "n_marks", "n_distinct"]
#: Of these, more is never better.
FALLING = {"symbols", "dup_lines", "repeats", "upper", "marks"}
FEATURES = ["words", "word_length", "symbols", "dup_lines", "repeats", "upper", "digits", "marks", "distinct", "line_words"]


def _byte_class(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


SYMBOLS = _byte_class(b"#*$%&|<>")
UPPER = _byte_class(bytes(range(65, 91)))
LETTERS = _byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(194, 245)))
DIGITS = _byte_class(b"0123456789")
MARKS = _byte_class(b"!?=~^_+@\\/{}[]")
CONTINUATION = _byte_class(bytes(range(128, 192)))


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words which the text has twice or more."""
    windows = window_hashes(words, size)
    _, inverse, count = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(count[inverse] > 1)
    change[again] += 1
    np.add.at(change, again + size, -1)
    return int((np.cumsum(change) > 0).sum())


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document: counts over its whole text, and a hash shared by most near copies."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1)):
                begin = np.cumsum([0, *(len(text) + 1 for text in group.raw)])
                # Continuation bytes lie in words only, so leaving them out counts characters.
                def per_text(chosen: np.ndarray) -> np.ndarray:
                    running = np.cumsum(np.append(0, chosen[group.data]))
                    return np.diff(running[np.minimum(begin, len(group.data))])

                lengths = np.append(0, np.cumsum(group.ends - group.starts))
                rows = []
                for i, text in enumerate(group.raw):
                    words = group.words(i)
                    lines = [line for line in text.split(b"\n") if line.strip()]
                    near = window_hashes(words, min(REPEAT_WINDOW, len(words))).min() if len(words) else 0
                    rows.append((len(lines) - len(set(lines)), repeated_words(words), len(lines), len(np.unique(words)), near))
                dup_lines, repeats, lines, distinct, near = zip(*rows)
                columns = [
                    np.diff(group.first), np.diff(lengths[group.first]) - per_text(CONTINUATION), per_text(SYMBOLS), dup_lines, repeats,
                    lines, per_text(UPPER), per_text(LETTERS), per_text(DIGITS), per_text(MARKS), distinct, np.array(near, np.uint64).view(np.int64),
                ]
                ids = batch.column(0)[group.begin : group.begin + len(group)]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *COUNTS, *MORE_COUNTS, "near"])

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return documents.select(*columns).mapInArrow(read, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS, *MORE_COUNTS, "near"]))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    n = {name: np.asarray(values, float) for name, values in counts.items()}
    words, characters, lines = (np.maximum(n[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / words, n["n_dup_lines"] / lines, n["n_repeat_words"] / words,
        n["n_upper"] / np.maximum(n["n_letters"], 1), n["n_digits"] / characters, n["n_marks"] / words, n["n_distinct"] / words,
        np.log1p(n["n_words"] / lines),
    ], 1)


def fit_rules(statistics: DataFrame, labels: DataFrame) -> Trees | None:
    """Trees fitted to ``labels.quality``; None where the labels do not hold both kinds.

    Of documents that share their smallest window hash, as near copies do, one is used, so
    that a much-copied text does not outweigh the others.
    """
    labels = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality"))
    rows = statistics.where("n_words > 0").join(labels, F.col("doc_id") == F.col("labelled_id"))
    rows = rows.groupBy("near").agg(F.min_by(F.struct(*COUNTS, *MORE_COUNTS, "quality"), F.struct("doc_id", "quality")).alias("row"))
    sample = rows.orderBy(F.xxhash64("near"), "near").limit(TRAINING_ROWS).select("row.*").toPandas()
    if sample["quality"].nunique() < 2:
        return None
    monotonic = np.array([-1 if name in FALLING else 0 for name in FEATURES])
    return fit_trees(features(sample), sample["quality"].to_numpy(float), monotonic)


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, the trees' ``score``, and whether it is kept.

    A document that fails a fixed limit is not kept; the trees decide on the others. A NULL
    or empty text has no words and fails. Without labels of both kinds only the limits count.
    """
    statistics = RunTables(documents.sparkSession, "quality-rules").store(text_statistics(documents), "statistics")
    trees = fit_rules(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = {name: batch.column(name).to_numpy() for name in [*COUNTS, *MORE_COUNTS]}
            failed = (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > MOST_REPEATED_PERCENT * n["n_words"])
            chance = trees.score(features(n)) if trees else np.ones(len(failed))
            columns = [batch.column("doc_id"), *(batch.column(name) for name in COUNTS), pa.array(failed), pa.array(~failed & (chance >= LEAST_SCORE)), pa.array(chance)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return statistics.mapInArrow(score, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def judge_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over the documents table, with the trees fitted to the labels table."""
    return judge(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep. One without a doc_id cannot be named, and stays."""
    rejected = judge(documents, labels).where("not kept").select(F.col("doc_id").alias("rejected_id"))
    return documents.join(rejected, documents["doc_id"] == rejected["rejected_id"], "left_anti")
