"""Rewrite a landed dataset of many small files into few larger ones.

The visible rows are written once more, as the next batch, and the commit record of that batch
makes it the first that readers see. Writing the record is one atomic rename: before it
readers see the old files, after it the new ones. A compaction that stops half-way leaves a
batch without a record, which stays invisible and is replaced by the next run.

The replaced files are left where they are, for readers that still use them; nothing reads
them for new queries. ``replaced_folders`` names them for the storage's own clean-up.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoreline.plans.ingest import BATCH_COLUMN, WHOLE_BATCH, Commit, CommitLog, PathSink
from shoreline.sources import storage


def data_files(landed: DataFrame) -> tuple[int, int]:
    """Number and total bytes of the files that hold rows of ``landed``; only footers are read."""
    files = landed.select("_metadata.file_path", "_metadata.file_size").distinct()
    count, size = files.agg(F.count("*"), F.sum("file_size")).first()
    return count, size or 0


def compact_landed(spark: SparkSession, target: str, state_path: str, file_bytes: int = 256 << 20) -> bool:
    """Rewrite the committed rows of ``target`` into files of about ``file_bytes``.

    Rows, columns and the stored mark stay as they are. Returns whether anything was written:
    a dataset that already has no more files than it needs is left alone. One writer per
    dataset is assumed, as for the ingest itself.
    """
    log = CommitLog(spark, state_path)
    last = log.last()
    if last is None:
        return False
    sink = PathSink(target)
    landed = sink.read(spark, last)
    count, size = data_files(landed)
    needed = math.ceil(size / file_bytes)
    if count <= max(needed, 1):
        return False
    batch = last.batch + 1
    seen = Observation(f"compact-{uuid.uuid4().hex[:8]}")
    # Whole scan tasks are joined, so the rows are not shuffled.
    rows = landed.coalesce(needed).observe(seen, F.count(F.lit(1)).alias("rows"))
    sink.write(rows, batch, full=False)
    expected = landed.count()
    if seen.get["rows"] != expected:
        raise RuntimeError(f"wrote {seen.get['rows']} of {expected} landed rows; the old files stay in use")
    storage.write_text_atomically(spark, f"{target}/{BATCH_COLUMN}={batch}/{WHOLE_BATCH}", "")
    log.append(Commit(batch, last.mark, 0, last.schema, batch))
    return True


def replaced_folders(spark: SparkSession, target: str, state_path: str) -> list[str]:
    """Batch folders that a compaction has replaced, which may be removed once no reader uses them."""
    last = CommitLog(spark, state_path).last()
    if last is None:
        return []
    numbered = {name: int(name.split("=")[1]) for name in storage.list_names(spark, target) if name.startswith(f"{BATCH_COLUMN}=")}
    return sorted(f"{target}/{name}" for name, batch in numbered.items() if batch < last.first)
