"""Word counts over the shared documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.operators.aggregates import word_count
from shoreline.session import load_table

# Reference SQL over documents, for tests.
DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\x0B\f]+')) AS word FROM documents) w
WHERE word <> ''
GROUP BY word
"""


def document_word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(load_table(spark, tables_dir, "documents"), "text")
