"""Parquet, CSV and plain-file sources and sinks.

Reads are lazy DataFrames, so filters and column choices made later still reach the
file scan. Writers are the only functions here with side effects.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.functions.text import valid_utf8
from shoreline.sources.lines import lines_in_range

#: Text files are read in ranges of this many bytes, each of which is held in memory.
RANGE_BYTES = 8 << 20

# CSV settings that keep every value intact through a round trip: quotes are doubled
# rather than backslash-escaped, outer white space is kept, a NULL is an empty field and
# an empty text is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def from_rows(spark: SparkSession, rows, schema: T.StructType | str, repeat: int = 1) -> DataFrame:
    """A table from local tuples with a declared schema; ``repeat`` copies every row that
    many times on the executors (a generator per row, not a join), so a large sample
    never has to exist on the driver."""
    df = spark.createDataFrame(rows, schema)
    if repeat == 1:
        return df
    if repeat < 1:
        return df.where(F.lit(False))
    columns = df.columns
    return df.select(*columns, F.explode(F.sequence(F.lit(1), F.lit(repeat))).alias("_copy")).select(*columns)


def parquet_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the dataset at ``path``; an empty ``df`` still replaces it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_append(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Add files to the dataset; nothing is removed or merged."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_export(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> None:
    """Replace ``path`` with a single CSV part file that has a header.

    The sort (if any) runs distributed; only the final write is one task, so this is
    meant for results of report size.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_export_small(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> None:
    """``csv_export`` for results of a few rows: the one writer task also sorts, which
    skips the sampling pass a distributed sort needs."""
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_read_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export back with every column as text; NULL and empty text stay apart.

    The writer leaves a NULL as an unquoted empty field and quotes an empty text. The parser
    gives the null marker for unquoted empty fields only, and Spark nulls every field equal
    to it, so each read takes a new random marker, which no stored text holds.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )


def parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing ``path``, and return the data read back."""
    parquet_overwrite(df, path)
    return df.sparkSession.read.parquet(path)


def text_lines(spark: SparkSession, root: str, positions: bool = True) -> DataFrame:
    """Lines of every readable file below ``root``, with where each came from.

    Columns: ``path`` (relative to ``root``, with a leading '/'), ``block_start`` (the
    byte offset of the range in which the line begins), ``pos`` (the line's place among those of
    its range) and ``line``. Lines end at LF, CRLF or a lone CR; a final line end adds no line;
    empty files give no rows. Files whose own name starts with '_' or '.' are skipped, whatever
    their folders are called. A byte-order mark is part of the text, and invalid UTF-8 bytes
    become U+FFFD. Without ``positions`` only ``path`` and ``line`` are returned.

    Files are cut into ranges of ``RANGE_BYTES``, which are dealt to all tasks.
    """
    location, range_bytes = _arrow_location(root), RANGE_BYTES
    files = file_inventory(spark, root).where(is_readable_path("path") & (F.col("size_bytes") > 0))
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", begins.alias("block_start"))

    # Runs on the executors.
    def read(batches):
        import pyarrow as pa

        fs, base = _arrow_fs(location)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_file(base + path) as file:
                    lines = lines_in_range(file, start, start + range_bytes)
                for first in range(0, len(lines), 100_000):
                    part = lines[first : first + 100_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path] * len(part), pa.string()),
                        pa.array([start] * len(part), pa.int64()),
                        pa.array(range(first, first + len(part)), pa.int64()),
                        pa.array(part, pa.binary()),
                    ], ["path", "block_start", "pos", "line"])

    dealt = ranges.repartition("path", "block_start")
    rows = dealt.mapInArrow(read, "path string, block_start long, pos long, line binary")
    line = valid_utf8(F.col("line").cast("string")).alias("line")
    return rows.select("path", "block_start", "pos", line) if positions else rows.select("path", line)


def text_scan(spark: SparkSession, root: str, work_path: str | None = None) -> DataFrame:
    """``(path, line_number, line)`` for every line of the readable files below ``root``.

    Large files are read as several byte ranges in parallel. The lines are read once and
    written with their range and position to ``work_path`` (a new folder under the shared
    root by default). A line's number is its place within its range plus the lines of the file's
    earlier ranges; those counts form a small table of one row per range, which is joined to the
    lines. No file is ever gathered into a single task.
    """
    from shoreline.session import run_folder

    base = (work_path or run_folder(spark, "text_scan")).rstrip("/")
    text_lines(spark, root).write.mode("overwrite").parquet(f"{base}/positions")
    lines = spark.read.parquet(f"{base}/positions")
    splits = lines.groupBy("path", "block_start").agg(F.count(F.lit(1)).alias("split_lines"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits.select(
        "path", "block_start",
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("lines_before"),
    ).write.mode("overwrite").parquet(f"{base}/splits")
    splits = spark.read.parquet(f"{base}/splits")
    return lines.join(splits, ["path", "block_start"]).select(
        "path",
        (F.col("lines_before") + F.col("pos") + F.lit(1)).alias("line_number"),
        "line",
    )


def is_readable_path(path: str | Column) -> Column:
    """True when ``text_lines`` reads the file: its own name does not start with '_' or '.'."""
    name = F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
    return ~(name.startswith("_") | name.startswith("."))


# Hadoop connector schemes and the pyarrow file system that serves the same storage.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "abfss": "abfs"}


def _arrow_location(root: str) -> tuple[str | None, str]:
    """``(file system URI, path)`` for pyarrow: no URI for local paths, else the storage's
    ``scheme://authority/``; the path is kept as written, so names with spaces or other
    characters that URIs escape need no quoting."""
    if "://" not in root or root.startswith("file:"):
        if root.startswith("file://"):
            return None, root[len("file://"):]
        if root.startswith("file:"):
            return None, root[len("file:"):]
        return None, root
    scheme, rest = root.split("://", 1)
    authority, _, path = rest.partition("/")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/", path


def _arrow_fs(location: tuple[str | None, str]):
    """pyarrow file system and base path for a location from ``_arrow_location``."""
    from pyarrow import fs as pafs

    fs_uri, path = location
    if fs_uri is None:
        return pafs.LocalFileSystem(), path.rstrip("/") or "/"
    fs, base = pafs.FileSystem.from_uri(fs_uri)
    base = base.rstrip("/")
    return fs, (f"{base}/{path}" if base else f"/{path}").rstrip("/")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``(path, size_bytes, modified_at)``.

    Unlike Spark's file sources this includes empty files and names starting with '_'
    or '.'; folders are not rows. ``path`` is relative to ``root`` with a leading '/'.
    The executors list the tree one folder level at a time, and each level is kept as a
    table under the shared root, so no listing passes through the driver.
    """
    from shoreline.session import run_folder

    location = _arrow_location(root)

    # Runs on the executors.
    def list_folders(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        fs, base = _arrow_fs(location)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                entries = fs.get_file_info(pafs.FileSelector(base + folder, recursive=False))
                for begin in range(0, len(entries), 10_000):
                    part = entries[begin : begin + 10_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([e.path[len(base):] for e in part], pa.string()),
                        pa.array([e.size or 0 for e in part], pa.int64()),
                        pa.array([(e.mtime_ns or 0) // 1000 for e in part], pa.int64()),
                        pa.array([e.type == pafs.FileType.Directory for e in part], pa.bool_()),
                    ], ["path", "size_bytes", "modified", "is_folder"])

    schema = "path string, size_bytes long, modified long, is_folder boolean"
    listing = run_folder(spark, "file_inventory")
    tasks = spark.sparkContext.defaultParallelism
    folders, level = spark.createDataFrame([("",)], "path string"), 0
    while level == 0 or not folders.isEmpty():
        path = f"{listing}/level={level}"
        (folders.repartition(tasks) if level else folders).mapInArrow(list_folders, schema).write.parquet(path)
        folders, level = spark.read.schema(schema).parquet(path).where("is_folder").select("path"), level + 1
    return spark.read.schema(schema).parquet(listing).where("not is_folder").select(
        "path", "size_bytes", F.timestamp_micros("modified").alias("modified_at")
    )


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(path, lines, size_bytes)`` for each readable file, empty ones with 0."""
    counts = text_lines(spark, root, positions=False).groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    files = file_inventory(spark, root).where(is_readable_path("path"))
    return files.join(counts, "path", "left").select(
        "path", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"), "size_bytes"
    )


def stored_words(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the lines of the readable files below ``root``."""
    from shoreline.operators.aggregates import word_count

    return word_count(text_lines(spark, root, positions=False), "line")
