"""Catalog tables as an ingest sink: ``namespace.table`` instead of a storage path."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str, what: str) -> str:
    if not _NAME.match(name or ""):
        raise ValueError(f"invalid {what} name {name!r}")
    return name


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when it is absent."""
    ns = _checked(namespace, "namespace")
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}`")


def table_name(table: str, namespace: str = "raw") -> str:
    return f"`{_checked(namespace, 'namespace')}`.`{_checked(table, 'table')}`"


def table_sink(
    df: DataFrame,
    table: str,
    mode: str,
    namespace: str = "raw",
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """Write ``df`` to ``namespace.table``: 'overwrite' creates or replaces the table,
    'append' creates it on first write and afterwards only adds rows.

    ``fmt`` names the table format (Parquet in the session catalog; a lakehouse format
    when its catalog is configured). ``location`` makes the table's data live at a
    chosen path rather than under the warehouse folder.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("table_sink mode must be 'overwrite' or 'append'")
    ensure_namespace(df.sparkSession, namespace)
    writer = df.write.format(fmt).mode(mode)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table_name(table, namespace))


def read_table(spark: SparkSession, table: str, namespace: str = "raw") -> DataFrame:
    return spark.table(table_name(table, namespace))


def is_batched(spark: SparkSession, table: str, namespace: str, batch_column: str) -> bool:
    """Whether the table exists with one partition per batch."""
    name = table_name(table, namespace)
    return spark.catalog.tableExists(name) and any(c.name == batch_column and c.isPartition for c in spark.catalog.listColumns(name))


def create_batched(df: DataFrame, table: str, namespace: str, batch_column: str, location: str | None = None) -> None:
    """An empty Parquet table with the columns of ``df`` and one partition per batch."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    place = f"LOCATION '{location}'" if location else ""
    df.sparkSession.sql(
        f"CREATE TABLE {table_name(table, namespace)} ({columns}, `{batch_column}` BIGINT) USING parquet PARTITIONED BY (`{batch_column}`) {place}")


def add_batch(df: DataFrame, table: str, namespace: str, batch_column: str) -> int:
    """Write ``df`` beside the table's other batches, then add it to the catalog as the next one.

    Readers find data through the catalog's partitions, so adding the partition is the commit: a write that
    stopped leaves files that nobody reads, and of two writers of one batch the second fails.
    """
    spark, name = df.sparkSession, table_name(table, namespace)
    described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    batches = [int(row["partition"].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    batch = max(batches, default=0) + 1
    folder = f"{described['Location'].rstrip('/')}/batch-{batch}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{batch_column}` = {batch}) LOCATION '{folder}'")
    return batch
