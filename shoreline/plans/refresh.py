"""Keep the customer figures of a growing landed dataset up to date from its new rows alone.

Each refresh reads the batches that landed since the last one, stores their part of the segment
and their counts per age band, and publishes the histogram as the sum of all stored counts. A
commit record names the newest landed batch that the stored parts cover. It is written last, so
a refresh that stopped is repeated over the same rows and replaces what it had stored. Where the
landed dataset was loaded in full again or compacted, its rows are read once more.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.functions.bands import AGE_BAND_LABELS
from shoreline.operators.customers import age_histogram, customer_segment
from shoreline.operators.ordering import order_by_labels
from shoreline.plans.analysis import AnalysisOutputs, publish_counts
from shoreline.plans.ingest import BATCH_COLUMN, Commit, CommitLog, PathSink

_COUNTS = T.StructType([T.StructField("age_group", T.StringType()), T.StructField("customer_count", T.LongType())])


def refresh_analysis(spark: SparkSession, landed: str, landed_state: str, outputs: AnalysisOutputs, parts: str) -> int:
    """Bring the published figures up to the newest committed landed rows.

    ``parts`` is a folder for the stored counts and the commit records. Returns how many landed
    rows were read: 0 when nothing has landed since the last refresh. The segment is read with
    ``refreshed_segment``.
    """
    newest = CommitLog(spark, landed_state).last()
    if newest is None:
        return 0
    log = CommitLog(spark, f"{parts}/state")
    done = log.last()
    if done is not None and done.mark > newest.batch:
        raise ValueError(f"{parts} covers batch {done.mark}, but {landed} ends at batch {newest.batch}; use a new folder")
    if done is not None and done.mark == newest.batch:
        return 0
    anew = done is None or done.mark < newest.first
    rows = PathSink(landed).read_batches(spark, newest)
    rows = rows if anew else rows.where(F.col(BATCH_COLUMN) > done.mark)

    number = 1 if done is None else done.batch + 1
    segment = customer_segment(rows)
    PathSink(outputs.segment).write(segment, number, full=False)
    seen = Observation(f"refresh-{uuid.uuid4().hex[:8]}")
    counted = age_histogram(rows).observe(seen, F.sum("customer_count").alias("rows"))
    PathSink(f"{parts}/age_counts").write(counted, number, full=False)

    read = int(seen.get["rows"] or 0)
    commit = Commit(number, newest.batch, read, segment.schema.json(), number if anew else done.first)
    stored = PathSink(f"{parts}/age_counts").read(spark, replace(commit, schema=_COUNTS.json()))
    merged = stored.groupBy("age_group").agg(F.sum("customer_count").alias("customer_count"))
    publish_counts(order_by_labels(merged, "age_group", AGE_BAND_LABELS), outputs.histogram, outputs.histogram_csv)
    log.append(commit)
    return read


def refreshed_segment(spark: SparkSession, outputs: AnalysisOutputs, parts: str) -> DataFrame:
    """The customer segment over all landed rows that the last refresh covers."""
    return PathSink(outputs.segment).read(spark, CommitLog(spark, f"{parts}/state").last())
