"""From raw documents to token files: the training-data pipeline.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before it
kept, and returns a DataFrame; ``run`` writes it as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.llm.decontamination import drop_contaminated
from shoreline.llm.mixing import take_mix
from shoreline.llm.near_dedup import drop_near_duplicates
from shoreline.llm.quality_rules import drop_rejected
from shoreline.llm.tables import RunTables
from shoreline.llm.token_files import default_tokenizer, token_files
from shoreline.session import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return drop_rejected(docs, load_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each source gives its share of words; repeated documents come as repeated rows."""
    return take_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Binary token files of the mix, and where in them each document lies."""
    return token_files(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one does."""
    tables = RunTables(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
