"""Mix sources to target weights: which documents a training mix takes, and how often.

A source's target may lie below or above its size. Whole repeats of the source cover what
they can; the rest is a part of its documents, chosen by a fixed hash: every document has a
place from 0 to 2**36, and the part is all documents below a threshold. The threshold comes
from histograms of words by source and hash bucket. The running sum finds the bucket in
which the budget ends; only that bucket is divided further, 4,096 ways each time. Documents
are filtered by comparing their place with the threshold; nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.llm.tables import RunTables
from shoreline.session import load_table

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
LEVELS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _place() -> Column:
    """A document's fixed place in 0 .. 2**36 - 1, the same in every run."""
    return F.xxhash64(F.lit("mix"), F.col("doc_id")).bitwiseAND((1 << LEVEL_BITS * LEVELS) - 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Words that each source gives to the mix, from its size (``source``, ``source_size``).

    Sources in code-point order, the NULL source last, take the weights in turn and share
    the total of all sizes. A target stops at ``most_repeats`` times its source's size; the
    excess goes to the others by weight. The share of one weight unit that results is the
    largest of (total - full sources) / (weights of the others), with the sources ordered by
    the share that fills them. One row per source passes through these windows.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    rows = rows.withColumn("share", left / F.sum("weight").over(later))
    rows = rows.withColumn("share", F.max("share").over(everything))
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.col("share")).alias("target"))


def mix_plan(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``repeats``, ``below``.

    A document is taken ``repeats`` times, and once more when its place is below ``below``.
    """
    tables = RunTables(documents.sparkSession, "mixing")
    rows = documents.select(F.col("source").cast("string").alias("source"), _place().alias("place"), word_count().alias("size"))
    rows = tables.store(rows, "sizes")
    plan = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("repeats", repeats.cast("long"))
    plan = plan.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    plan = tables.store(plan, "plan")
    for level in reversed(range(LEVELS)):
        plan = tables.store(_refined(rows, plan, level), "plan")
    return plan.select("source", "source_size", "target", "repeats", "below")


def _refined(rows: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Move every source's threshold up to the bucket of this level in which its budget ends."""
    shift = LEVEL_BITS * level
    cut = plan.select(F.col("source").alias("cut_source"), F.col("below").alias("cut_below"))
    inside = F.shiftright("place", shift + LEVEL_BITS) == F.shiftright("cut_below", shift + LEVEL_BITS)
    sums = (
        rows.join(cut, rows["source"].eqNullSafe(F.col("cut_source")) & inside)
        .groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    )
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sums = sums.select(F.col("source").alias("sum_source"), "bucket", "words", running.alias("up_to"))
    ends = sums.join(plan.select(F.col("source").alias("cut_source"), "budget"), F.col("sum_source").eqNullSafe(F.col("cut_source")))
    # Buckets that fit are taken whole; at the last level, so is one that fits for more than half.
    spare = F.col("words") / 2 if level == 0 else F.lit(0)
    fits = F.col("up_to") - spare <= F.col("budget")
    ends = ends.groupBy("sum_source").agg(
        F.max(F.when(fits, F.col("bucket"))).alias("last"), F.max(F.when(fits, F.col("up_to"))).alias("used"),
        F.min(F.when(~fits, F.col("bucket"))).alias("next"),
    )
    bucket = F.coalesce("next", F.col("last") + 1) if level else F.coalesce(F.col("last") + 1, "next")
    return plan.join(ends, plan["source"].eqNullSafe(F.col("sum_source")), "left").select(
        "source", "source_size", "target", "repeats",
        (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
        F.coalesce(F.shiftleft(bucket, shift), "below").alias("below"),
    )


def _with_plan(documents: DataFrame, plan: DataFrame) -> tuple[DataFrame, Column]:
    """The documents beside their source's plan, and how many times each is taken."""
    plan = plan.select(*(F.col(c).alias(f"__{c}") for c in plan.columns))
    joined = documents.join(plan, documents["source"].cast("string").eqNullSafe(F.col("__source")), "left")
    return joined, F.col("__repeats") + (_place() < F.col("__below")).cast("long")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken.

    ``taken`` counts repeats. NULL and empty texts have size 0; documents without a source
    form one source. Rows with equal doc_id are taken or left together.
    """
    rows = documents.select("doc_id", "source", word_count().alias("size"))
    rows, times = _with_plan(rows, mix_plan(documents, weights, most_repeats))
    return rows.select(
        "doc_id", "size", F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        (F.col("size") * times).alias("taken"), times.alias("times"),
    )


def take_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    rows, times = _with_plan(documents, mix_plan(documents, weights, most_repeats))
    columns = [documents[c] for c in documents.columns]
    return rows.where(times > 0).select(*columns, F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("__turn")).drop("__turn")


def mixed_documents_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all sources of the documents table."""
    return mixed_documents(load_table(spark, tables_dir, "documents"))
