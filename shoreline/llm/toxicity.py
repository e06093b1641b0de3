"""Toxicity by a chain of linear classifiers, one category after the other.

The first classifiers predict kinds of abuse, the last one whether the document is toxic at
all. Each sees which telling words a text holds and the chances that the earlier classifiers
gave. In training these chances come from models fitted without the row in question
(out-of-fold), so a later classifier learns how far to trust them on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.words import ALPHANUMERIC, Texts, read_texts, window_hashes
from shoreline.session import load_table

#: Words that place a toxic document in a category; the labels only say that it is toxic.
CATEGORY_WORDS = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser", "fool", "dumb"],
    "contempt": ["pathetic", "worthless", "disgusting", "useless", "hate"],
    "dehumanising": ["scum", "trash", "vermin", "garbage", "filth"],
}
#: Labelled documents that the chain is fitted on, at most.
TRAINING_ROWS = 12_000
FOLDS = 5
#: A word is telling when its share among positive and negative texts differs by this many
#: standard errors; at most this many words are used.
LEAST_Z = 6.0
MOST_WORDS = 200


@dataclass
class Rows:
    """Distinct words of some texts as (row, word) pairs."""

    count: int
    row: np.ndarray
    word: np.ndarray

    def holds(self, words: np.ndarray) -> np.ndarray:
        """A 0/1 matrix: does the row hold the word? ``words`` are sorted."""
        found = np.zeros((self.count, len(words)))
        if len(words):
            place = np.minimum(np.searchsorted(words, self.word), len(words) - 1)
            match = words[place] == self.word
            found[self.row[match], place[match]] = 1
        return found


@dataclass
class Linear:
    words: np.ndarray
    weights: np.ndarray

    def chance(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(np.concatenate([rows.holds(self.words), earlier, np.ones((rows.count, 1))], 1) @ self.weights)


@dataclass
class Chain:
    names: list[str]
    models: list[Linear]
    threshold: float

    def chances(self, rows: Rows) -> np.ndarray:
        found = np.zeros((rows.count, 0))
        for model in self.models:
            found = np.column_stack([found, model.chance(rows, found)])
        return found


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def telling_words(rows: Rows, label: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Words much more frequent in positive than in negative texts, among the rows used."""
    chosen = used[rows.row]
    words, inverse = np.unique(rows.word[chosen], return_inverse=True)
    positive = np.bincount(inverse, label[rows.row[chosen]], len(words))
    everywhere = np.bincount(inverse, minlength=len(words))
    n, n_positive = used.sum(), label[used].sum()
    share = everywhere / n
    error = np.sqrt(share * (1 - share) * (1 / max(n_positive, 1) + 1 / max(n - n_positive, 1))) + 1e-9
    z = (positive / max(n_positive, 1) - (everywhere - positive) / max(n - n_positive, 1)) / error
    z[everywhere < 4] = 0
    best = np.argsort(-z, kind="stable")[:MOST_WORDS]
    return np.sort(words[best[z[best] >= LEAST_Z]])


def fit_linear(rows: Rows, earlier: np.ndarray, label: np.ndarray, used: np.ndarray, penalty: float = 1.0) -> Linear:
    """Logistic regression by Newton steps with a quadratic penalty, free for the constant."""
    words = telling_words(rows, label, used)
    x = np.concatenate([rows.holds(words), earlier, np.ones((rows.count, 1))], 1)[used]
    y, weights = label[used], np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        chance = _sigmoid(x @ weights)
        slope = x.T @ (y - chance) - ridge * weights
        curve = (x.T * (chance * (1 - chance))) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    return Linear(words, weights)


def fit_chain(rows: Rows, labels: dict[str, np.ndarray], fold: np.ndarray) -> Chain:
    """Fit the labels in their order; the last one's out-of-fold chances set the threshold."""
    earlier, models = np.zeros((rows.count, 0)), []
    for label in labels.values():
        unseen = np.zeros(rows.count)
        for f in range(FOLDS):
            out = fold == f
            part = fit_linear(rows, earlier, label, ~out).chance(rows, earlier)
            unseen[out] = part[out]
        models.append(fit_linear(rows, earlier, label, np.ones(rows.count, bool)))
        earlier = np.column_stack([earlier, unseen])
    options = np.linspace(0.2, 0.9, 29)
    hits = [((earlier[:, -1] >= t) & (label > 0)).sum() / max((earlier[:, -1] >= t).sum() + label.sum(), 1) for t in options]
    best = np.flatnonzero(np.isclose(hits, max(hits)))
    return Chain(list(labels), models, float(options[best[len(best) // 2]]))


def _rows(texts: Texts) -> Rows:
    return Rows(len(texts), np.repeat(np.arange(len(texts)), np.diff(texts.first)), texts.hashes)


def _hash(words: list[str]) -> np.ndarray:
    return next(read_texts(pa.array([" ".join(words)]), ALPHANUMERIC, lower=True)).hashes


def _fitted(documents: DataFrame, labels: DataFrame) -> Chain | None:
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_ROWS)
    # The sample is bounded by TRAINING_ROWS, so it may be broadcast.
    sample = documents.join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(0), ALPHANUMERIC, lower=True):
                for i in range(len(group)):
                    words = group.words(i)
                    near = window_hashes(words, min(4, len(words))).min() if len(words) else np.uint64(0)
                    toxic = batch.column(1)[group.begin + i].as_py()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([np.unique(words).tobytes()], pa.binary()), pa.array([int(near.view(np.int64))]), pa.array([toxic], pa.int32()),
                    ], ["words", "near", "toxic"])

    table = sample.mapInArrow(read, "words binary, near long, toxic int").toPandas()
    # Near copies mostly share their smallest window hash; one of them is enough.
    table = table.sort_values(["near", "toxic", "words"]).drop_duplicates("near")
    if table["toxic"].nunique() < 2:
        return None
    words = [np.frombuffer(b, np.uint64) for b in table["words"]]
    rows = Rows(len(words), np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words))
    toxic = table["toxic"].to_numpy(float)
    categories = {name: toxic * rows.holds(np.sort(_hash(seeds))).any(1) for name, seeds in CATEGORY_WORDS.items()}
    return fit_chain(rows, categories | {"toxic": toxic}, (table["near"].to_numpy().view(np.uint64) % np.uint64(FOLDS)).astype(int))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the chance of each category and of being toxic, and the verdict.

    Whole texts are read; case and marks do not matter. A text without words, or NULL, gets
    the chances of a text without telling words. Without labels of both kinds nothing can be
    learned: the chances are 0 and no document is toxic.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chain = _fitted(texts, labels)
    names = [*CATEGORY_WORDS, "toxic"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read_texts(batch.column(1), ALPHANUMERIC, lower=True):
                chances = chain.chances(_rows(group)) if chain else np.zeros((len(group), len(names)))
                verdict = chances[:, -1] >= (chain.threshold if chain else 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[group.begin : group.begin + len(group)], pa.array(verdict), *(pa.array(c) for c in chances.T)],
                    ["doc_id", "is_toxic", *(f"{n}_chance" for n in names)],
                )

    return texts.mapInArrow(score, "doc_id long, is_toxic boolean, " + ", ".join(f"{n}_chance double" for n in names))


def toxicity_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from the labels table."""
    return toxicity(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
