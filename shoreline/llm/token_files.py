"""Token ids of documents in flat binary files, and reading them back.

Documents are range-partitioned by doc_id, and each partition writes three files: ``.tokens``
with all ids one after another as unsigned 16- or 32-bit integers, ``.offsets`` with the
64-bit place of each document's first id in it (and the end), and ``.docs`` with the 64-bit
doc_ids. A manifest row names the files; the running sum of the partitions' sizes gives each
partition its base, so every document has a place in the sequence of all ids.

A task writes under names of its own, and only a finished task's names reach the manifest:
a repeated task after a lost executor leaves no half-written or doubled data in the result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables
from shoreline.llm.words import read_texts
from shoreline.session import load_table

END_ID = 2
#: Different words whose ids a task keeps; when there are more, it starts over.
KEPT_WORDS = 3_000_000

MANIFEST = "part int, path string, n_docs long, n_tokens long, width int"

#: Latin letters with at most some marks behind them; these need no Unicode normalisation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|]*)")


class WordEncoder:
    """Token ids of texts, each different word encoded once by the ``tokenizers`` library.

    For tokenizers that drop white space and never join two words in one token. Letters are
    split off from marks here when the tokenizer does the same, which a probe confirms; the
    library then needs no pattern matching for them.
    """

    def __init__(self, tokenizer_path: str):
        # Spark already gives every core a task; threads of the library would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(tokenizer_path)
        self.width = 2 if self.full.get_vocab_size() <= 1 << 16 else 4
        self.light = Tokenizer.from_file(tokenizer_path)
        self.light.normalizer = normalizers.Sequence([])
        self.light.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        probe = ["Letters", "ÀÖØ", "àßöøÿ", "straße,", "Año|", "the...", "été!?", "x&&&", "y%$#*;:"]
        if self._encode_plain(probe) != [e.ids for e in self.full.encode_batch(probe, add_special_tokens=False)]:
            self.light = None
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.width == 2 else np.uint32)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        parts = [PLAIN_WORD.fullmatch(word).groups() for word in words]
        letters = self.light.encode_batch_fast([p[0].lower() for p in parts], add_special_tokens=False)
        marks = {m: self.light.encode(m, add_special_tokens=False).ids if m else [] for m in {p[1] for p in parts}}
        return [e.ids + marks[p[1]] for e, p in zip(letters, parts)]

    def _encode(self, words: list[str]) -> Iterator[list[int]]:
        """Some thousand words at a time, as the library's results are large."""
        for begin in range(0, len(words), 4000):
            yield from self._encode_some(words[begin : begin + 4000])

    def _encode_some(self, words: list[str]) -> list[list[int]]:
        plain = [self.light is not None and PLAIN_WORD.fullmatch(word) is not None for word in words]
        light = iter(self._encode_plain([w for w, p in zip(words, plain) if p]))
        others = self.full.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        full = iter(others)
        return [next(light) if p else next(full).ids for p in plain]

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        words, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(words, self.known, assume_unique=True))
        if len(self.known) + len(new) > KEPT_WORDS:
            self._forget()
            new = np.arange(len(words))
        if len(new):
            raw = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in index[new]]
            encoded = [np.array(ids, np.uint16 if self.width == 2 else np.uint32) for ids in self._encode(raw)]
            length = np.array([len(ids) for ids in encoded], np.int64)
            first = len(self.ids) + np.cumsum(length) - length
            self.ids = np.concatenate([self.ids, *encoded])
            place = np.searchsorted(self.known, words[new])
            self.known = np.insert(self.known, place, words[new])
            self.first, self.length = np.insert(self.first, place, first), np.insert(self.length, place, length)
        row = np.searchsorted(self.known, words)[inverse]
        length = self.length[row]
        within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return self.ids[np.repeat(self.first[row], length) + within], length


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_path)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the files of all documents and return the manifest, one row per partition.

    ``folder`` is a path or URI that every executor reaches. A NULL text is an empty one and
    gives the end id only; a document without a doc_id is stored under -1, ahead of the others.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{part:06d}-{uuid4().hex}"
        lengths, ids = [np.zeros(1, np.int64)], []
        stream = None
        for batch in batches:
            ids.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            for group in read_texts(batch.column(1)):
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{path}.tokens")
                tokens, per_word = encoder.encode(group.data, group.starts, group.ends, group.hashes)
                ends = np.append(0, np.cumsum(per_word))[group.first[1:]]
                stream.write(np.insert(tokens, ends, end_id).astype(f"<u{encoder.width}").tobytes())
                lengths.append(np.diff(ends, prepend=0) + 1)
        if stream is not None:
            stream.close()
            offsets = np.cumsum(np.concatenate(lengths))
            for name, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
                with store.open_output_stream(f"{path}.{name}") as out:
                    out.write(values.astype("<i8").tobytes())
            relative = path.removeprefix(root)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "path": relative, "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1]), "width": encoder.width,
            }], pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id")
    rows = documents.select(doc_id, F.col("text").cast("string").alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST)


def _read(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """A memory map where the file is local, else a file that is read by ranges."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            path, width = root + row["path"], row["width"]
            with _read(store, f"{path}.offsets") as f:
                offsets = np.frombuffer(f.read(), "<i8")
            with _read(store, f"{path}.docs") as f:
                ids = np.frombuffer(f.read(), "<i8")
            with _read(store, f"{path}.tokens") as f:
                for begin in range(0, len(ids), 1000):
                    ends = offsets[begin : begin + 1001]
                    f.seek(int(ends[0]) * width)
                    sums = [zlib.crc32(np.frombuffer(f.read(int(n) * width), f"<u{width}").astype("<u4").tobytes()) for n in np.diff(ends)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[begin : begin + 1000]), pa.array(ends[:-1] + row["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # One file to a task: the window has one row per file and leaves them in one partition.
    placed = placed.repartition(max(1, manifest.count()))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents under the cluster's shared folder and read them back."""
    tables = RunTables(documents.sparkSession, "token-files")
    folder = f"{tables.folder}/files"
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace(":/", ":///", 1)
    manifest = tables.store(write_token_files(documents, folder, tokenizer_path, end_id), "manifest")
    return read_token_files(manifest, folder)


def token_files_of_tables(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The documents table as token files; the tokenizer defaults to ``$TOKENIZER_DIR``'s word BPE."""
    return token_files(load_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
