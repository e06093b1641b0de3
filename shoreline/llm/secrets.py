"""Secrets in texts: fixed patterns, and a character network for what they miss.

Three patterns find assigned, access and hexadecimal keys. Every other long run of letters,
digits and key characters is a candidate. A small convolutional network reads all of it, a
window at a time with the characters around it, and the most suspicious window decides. The
network learns from labelled runs: findings of the patterns against runs that are plainly
harmless, such as numbers, dates, paths, and words or names made of them. All other runs may be
keys of a form without a pattern; they are never learned from. Every labelled run is used: the
examples are dealt to parts, each part trains the network on its own, and the mean of these
networks is where the next turn begins. Half of the examples get the surroundings of another one
and letters drawn anew, so that a key is also known by its own look and in other alphabets than
the hexadecimal one. A calibration on all runs kept out of the training, a fifth of the labelled
ones, turns outputs into chances. The threshold finds the wanted share of those and, where
harmless runs lie well below them, is halfway between the two: keys of other forms look less
certain than those learned from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables
from shoreline.session import load_table

KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SEPARATOR = re.compile(r"[/_-]")
#: What stands between separators in numbers, dates, paths and names: a number, or a word with a few digits.
PLAIN_PART = re.compile(r"[0-9]*|(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}")
PLAIN_WORD = re.compile(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+")

BEFORE, INSIDE, AFTER = 20, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
#: Examples of the more frequent kind that a task trains on at a time; more of them make more parts.
PART_ROWS = 1_500
LEAST_ROWS = 20
#: The parts' networks are averaged after this many passes over the examples, and so many times.
PASSES, TURNS = 4, 5
WIDTH = 16
WANTED_RECALL = 0.98

#: Characters that the network tells apart: letters by case and hexadecimal use, digits, marks.
GROUPS = ["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-", "=:", "\"'", " \t\n\r", ".,;!?()"]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings of the patterns as (start, kind, end), in order."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def harmless(run: str) -> bool:
    """Whether the run is a number or word, or several with separators between them."""
    parts = SEPARATOR.split(run)
    return bool(PLAIN_WORD.fullmatch(run)) or len(parts) > 1 and all(PLAIN_PART.fullmatch(part) for part in parts)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Long runs: start, end, and whether a pattern's finding overlaps them."""
    at = 0
    for match in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][2] <= match.start():
            at += 1
        yield match.start(), match.end(), at < len(spans) and spans[at][0] < match.end()


def views(text: str, start: int, end: int) -> list[str]:
    """The run in overlapping windows, each with a fixed number of characters before and behind it."""
    last = max(start, end - INSIDE)
    out = []
    for begin in [*range(start, last, INSIDE // 2), last]:
        stop = min(begin + INSIDE, end)
        inside = text[begin:stop].ljust(INSIDE, "\0")
        out.append(text[max(0, begin - BEFORE) : begin].rjust(BEFORE, "\0") + inside + text[stop : stop + AFTER].ljust(AFTER, "\0"))
    return out


def _encode(views: list[str]) -> np.ndarray:
    """Group numbers of all characters; 0 is padding, the last group everything else."""
    table = np.full(128, len(GROUPS) + 1)
    table[0] = 0
    for number, group in enumerate(GROUPS, 1):
        table[[ord(c) for c in group]] = number
    codes = np.array([[min(ord(c), 127) for c in view] for view in views], np.int64).reshape(-1, LENGTH)
    return table[codes]


@dataclass
class CharacterNetwork:
    """Character groups, a convolution of width 5, the maximum per part, and a linear output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    PARTS = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE, LENGTH - 4))

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linear output, pooled values, and the places that they come from."""
        count = codes.shape[1] - 4
        hidden = sum(self.filters[k][codes[:, k : k + count]] for k in range(5)) + self.bias
        places = np.stack([hidden[:, a:b].argmax(1) + a for a, b in self.PARTS], 1)
        pooled = np.maximum(np.take_along_axis(hidden, places, 1), 0)
        return pooled.reshape(len(codes), -1) @ self.output[:-1] + self.output[-1], pooled, places

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        parts = [self.forward(codes[i : i + 2000])[0] for i in range(0, len(codes), 2000)]
        return np.concatenate([np.zeros(0), *parts])

    def chance(self, codes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.outputs(codes) + self.shift)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def trained(net: CharacterNetwork, views: list[str], label: np.ndarray, rng: np.random.Generator) -> CharacterNetwork:
    """A copy of the network after a few passes over the examples and as many mixed ones."""
    codes = _encode(views)
    other = codes[rng.permutation(len(codes))]
    mixed = codes.copy()
    mixed[:, :BEFORE], mixed[:, BEFORE + INSIDE :] = other[:, :BEFORE], other[:, BEFORE + INSIDE :]
    inside = mixed[:, BEFORE : BEFORE + INSIDE]
    for early in (1, 3):
        letters = (inside == early) | (inside == early + 1)
        inside[letters] = early + (rng.random(letters.sum()) < 20 / 26)
    x, y = np.concatenate([codes, mixed]), np.tile(label, 2)
    values = [net.filters.copy(), net.bias.copy(), net.output.copy()]
    net = CharacterNetwork(*values)
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    turn = 0
    for _ in range(PASSES):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            turn += 1
            out, pooled, places = net.forward(x[rows])
            error = (_sigmoid(out) - y[rows]) / len(rows)
            back = (error[:, None] * net.output[:-1]).reshape(pooled.shape) * (pooled > 0)
            slopes = [np.zeros_like(net.filters), back.sum((0, 1)), np.append(pooled.reshape(len(rows), -1).T @ error, error.sum())]
            for k in range(5):
                seen = np.take_along_axis(x[rows][:, :, None], places + k, 1)
                np.add.at(slopes[0][k], (seen, np.arange(WIDTH)), back)
            for v, s, m, q in zip(values, slopes, mean, spread):
                m += 0.1 * (s - m)
                q += 0.01 * (s**2 - q)
                v -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(q / (1 - 0.99**turn)) + 1e-8)
    return net


def calibrate(net: CharacterNetwork, out: np.ndarray, label: np.ndarray, count: np.ndarray, recall: float = WANTED_RECALL) -> None:
    """Set scale, shift and threshold by how often findings and harmless runs have each output, in rising order."""
    for _ in range(300):
        error = label - _sigmoid(net.scale * out + net.shift)
        net.scale = max(0.05, net.scale + 0.05 * float(np.average(error * out, weights=count)))
        net.shift += 0.1 * float(np.average(error, weights=count))
    keys, others = label == 1, label == 0
    limit = -net.shift / net.scale
    if keys.any() and others.any():
        below = np.cumsum(count[keys])
        least = out[keys][np.searchsorted(below, int((1 - recall) * below[-1]), "right")]
        limit = min(least, (least + out[others].max()) / 2)
    net.threshold = float(_sigmoid(net.scale * limit + net.shift))


def _scanned(documents: DataFrame) -> DataFrame:
    """Pattern findings and candidates of every whole text, in one pass."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                spans, runs = [], []
                for value in part.column(1):
                    text = value.as_py() or ""
                    own = pattern_spans(text)
                    spans.append([{"start": s, "kind": k, "end": e} for s, k, e in own])
                    runs.append([{"start": s, "end": e, "known": known, "harmless": not known and harmless(text[s:e]), "views": views(text, s, e)} for s, e, known in candidates(text, own)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, SPANS), pa.array(runs, RUNS)], ["doc_id", "spans", "runs"])

    kind = "array<struct<start: long, kind: int, end: long>>"
    runs = "array<struct<start: long, end: long, known: boolean, harmless: boolean, views: array<string>>>"
    return documents.mapInArrow(read, f"doc_id long, spans {kind}, runs {runs}")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()), ("harmless", pa.bool_()), ("views", pa.list_(pa.string()))]))


def dealt(examples: DataFrame, parts: int, rarer: bool, copies: int) -> DataFrame:
    """All examples in parts that a task can train on, one row per part.

    Each example of the rarer kind goes to ``copies`` parts, so that every part has enough of both.
    """
    copies = F.when(F.col("known") == rarer, copies).otherwise(1)
    rows = examples.select("view", "known", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    rows = rows.select("view", "known", F.expr(f"pmod(pmod(xxhash64(view, 'part'), {parts}L) + copy, {parts}L)").alias("part"))
    return rows.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("view", "known"))).alias("examples"))


def _turn(parts: DataFrame, net: CharacterNetwork, turn: int) -> CharacterNetwork:
    """The mean of the networks that training on each part leads to."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, examples in zip(batch.column(0), batch.column(1)):
                rows = examples.as_py()
                label = np.array([r["known"] for r in rows], float)
                own = trained(net, [r["view"] for r in rows], label, np.random.default_rng([turn, part.as_py()]))
                weights = np.concatenate([own.filters.ravel(), own.bias, own.output])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights)], ["place", "weight"])

    # Decimals add up to the same sum in any order.
    mean = F.avg(F.col("weight").cast("decimal(24,12)")).cast("double").alias("weight")
    weights = parts.mapInArrow(train, "place long, weight double").groupBy("place").agg(mean).toPandas().sort_values("place")["weight"].to_numpy()
    filters, bias, output = np.split(weights, [net.filters.size, net.filters.size + WIDTH])
    return CharacterNetwork(filters.reshape(net.filters.shape), bias, output)


def _outputs(examples: DataFrame, net: CharacterNetwork) -> DataFrame:
    """How many examples of each kind have each output, in hundredths."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = net.outputs(_encode(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.floor(100 * np.clip(out, -30, 30)).astype(np.int64))], ["known", "output"])

    return examples.select("view", "known").mapInArrow(read, "known boolean, output long").groupBy("known", "output").count()


def _fitted(scanned: DataFrame, tables: RunTables) -> CharacterNetwork | None:
    """The network trained on four fifths of all labelled runs and calibrated on the rest."""
    runs = scanned.select(F.inline("runs")).where("known or harmless").select("known", F.explode("views").alias("view"))
    examples = runs.groupBy("view").agg(F.max("known").alias("known")).withColumn("kept", F.expr("pmod(xxhash64(view), 5) = 0"))
    examples = tables.store(examples, "examples")
    counts = {True: 0, False: 0} | {r["known"]: r["count"] for r in examples.groupBy("known").count().collect()}
    few, many = sorted(counts.values())
    if few < LEAST_ROWS:
        return None
    count = -(-many // PART_ROWS)
    parts = tables.store(dealt(examples.where("not kept"), count, counts[True] < counts[False], min(count, many // few)), "parts")
    # The parts are few bytes and much work: read as they are stored, most would share a task.
    parts = parts.repartition(min(count, 64 + count // 4), "part")
    rng = np.random.default_rng(7)
    net = CharacterNetwork(rng.normal(0, 0.2, (5, len(GROUPS) + 2, WIDTH)), np.zeros(WIDTH), np.append(rng.normal(0, 0.2, 3 * WIDTH), 0))
    for turn in range(TURNS):
        net = _turn(parts, net, turn)
    outputs = _outputs(examples.where("kept"), net).toPandas().sort_values("output")
    if len(outputs):
        calibrate(net, outputs["output"].to_numpy() / 100, outputs["known"].to_numpy(float), outputs["count"].to_numpy())
    return net


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document the number of findings of each pattern, and all findings.

    ``spans`` lists kind:start:end in characters, the end exclusive, by start and kind;
    ``base_sha256`` is the hash of this list with the patterns' findings only. The network
    adds findings of kind ``model`` and removes none. A NULL text is an empty one. With fewer
    than 20 different keys or harmless runs to learn from, the network is not fitted and adds nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tables = RunTables(documents.sparkSession, "secrets")
    scanned = tables.store(_scanned(texts), "scanned")
    network = _fitted(scanned, tables)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, spans, runs in zip(*(column.to_pylist() for column in batch.columns)):
                base = [(s["start"], s["kind"], s["end"]) for s in spans]
                new = [r for r in runs if not r["known"]] if network else []
                first = np.cumsum([0, *(len(r["views"]) for r in new)])[:-1]
                chance = np.maximum.reduceat(network.chance(_encode([v for r in new for v in r["views"]])), first) if new else []
                more = [(r["start"], 3, r["end"]) for r, c in zip(new, chance) if c >= network.threshold]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((doc_id, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + more))))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.string()] * 2)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scanned.mapInArrow(judge, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def find_secrets_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table."""
    return find_secrets(load_table(spark, tables_dir, "documents"))
