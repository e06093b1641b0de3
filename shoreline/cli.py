"""Command-line jobs for spark-submit.

    spark-submit --py-files shoreline.zip shoreline/cli.py <job> [options]

Jobs:
  snapshot      copy a database table (or a Parquet dataset) to Parquet, replacing the copy
  incremental   land new rows above the stored mark in a folder or a catalog table,
                optionally validating each batch
  schedule      load the new rows of several sources into catalog tables, every five minutes
  stream        keep a dataset current with the files that arrive in a folder
  analysis      publish the customer segment and the age histogram from landed profiles
  refresh       incremental ingest of profiles, then the analysis over everything committed
  validate      run a saved suite over a dataset and append the results to a results table

Database passwords are read from the environment variable named by --password-env and
are never printed.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession


def _connection(args):
    from shoreline.sources.jdbc import JdbcConnection

    password = os.environ.get(args.password_env) if args.password_env else None
    return JdbcConnection(args.jdbc_url, user=args.user, password=password, driver=args.driver)


def _source(spark: SparkSession, args) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.parquet)
    from shoreline.sources.jdbc import jdbc_scan

    return jdbc_scan(spark, _connection(args), args.table, split_on=args.split_on, num_partitions=args.partitions)


def _add_source(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--parquet", help="read the source from this Parquet dataset")
    group.add_argument("--jdbc-url", help="read the source table over JDBC")
    parser.add_argument("--table", help="source table name (JDBC)")
    parser.add_argument("--user")
    parser.add_argument("--password-env", help="environment variable holding the password")
    parser.add_argument("--driver", help="JDBC driver class")
    parser.add_argument("--split-on", help="integer column to split the JDBC read on")
    parser.add_argument("--partitions", type=int, help="parallel JDBC readers")


def _suite(spark: SparkSession, suites_path: str | None, name: str | None):
    if not suites_path or not name:
        return None
    from shoreline.operators.quality import load_suite

    return load_suite(spark.read.parquet(suites_path), name)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoreline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)

    snap = jobs.add_parser("snapshot", help="replace a landed copy with the source's rows")
    _add_source(snap)
    snap.add_argument("--target", required=True)
    snap.add_argument("--partition-by-date", metavar="TIME_COLUMN",
                      help="write one folder per UTC date of this column")

    inc = jobs.add_parser("incremental", help="land rows above the stored mark")
    _add_source(inc)
    inc.add_argument("--key", required=True)
    target = inc.add_mutually_exclusive_group(required=True)
    target.add_argument("--target", help="land in this folder")
    target.add_argument("--target-table", metavar="NAMESPACE.TABLE", help="land in this catalog table")
    inc.add_argument("--state", required=True, help="commit-log folder, outside the dataset")
    inc.add_argument("--suites", help="saved suites table (Parquet)")
    inc.add_argument("--suite", help="suite to validate each batch with")
    inc.add_argument("--staging", help="staging folder for validated batches")

    late = jobs.add_parser("late-commits", help="land every row whose key has not landed yet, however small it is")
    _add_source(late)
    late.add_argument("--key", required=True)
    late.add_argument("--target", required=True)
    late.add_argument("--state", required=True, help="commit-log folder, outside the dataset")

    comp = jobs.add_parser("compact", help="rewrite a landed dataset of many small files into few larger ones")
    comp.add_argument("--target", required=True)
    comp.add_argument("--state", required=True)
    comp.add_argument("--file-mb", type=int, default=256, help="size of the new files")

    sched = jobs.add_parser("schedule", help="load new rows into catalog tables at a set interval")
    sched.add_argument("--load", action="append", required=True, metavar="SOURCE=NAMESPACE.TABLE",
                       help="a Parquet dataset, or a database table with --jdbc-url, and its target; repeatable")
    sched.add_argument("--key", default="id", help="growing integer key of the sources")
    sched.add_argument("--every-minutes", type=float, default=5.0)
    sched.add_argument("--once", action="store_true", help="load what is there and stop")
    sched.add_argument("--jdbc-url")
    sched.add_argument("--user")
    sched.add_argument("--password-env", help="environment variable holding the password")
    sched.add_argument("--driver", help="JDBC driver class")
    sched.add_argument("--partitions", type=int, help="parallel JDBC readers")

    stream = jobs.add_parser("stream", help="land files as they arrive")
    stream.add_argument("--folder", required=True, help="watched folder of Parquet files")
    stream.add_argument("--schema", required=True, help="the files' columns, such as 'id bigint, name string'")
    stream.add_argument("--target", required=True)
    stream.add_argument("--checkpoint", required=True, help="folder that keeps the job's progress")
    stream.add_argument("--every", metavar="INTERVAL",
                        help="keep running and look for files this often, such as '5 minutes'; "
                             "without it, land what has arrived and stop")

    ana = jobs.add_parser("analysis", help="publish the customer segment and age histogram")
    ana.add_argument("--input", required=True, help="landed profiles (Parquet)")
    ana.add_argument("--state", help="commit log of the landed profiles: read committed batches only")
    ana.add_argument("--output-base", required=True)

    ref = jobs.add_parser("refresh", help="ingest new profiles, then publish the analysis")
    _add_source(ref)
    ref.add_argument("--key", required=True)
    ref.add_argument("--target", required=True)
    ref.add_argument("--state", required=True)
    ref.add_argument("--output-base", required=True)

    val = jobs.add_parser("validate", help="run a saved suite and record its results")
    val.add_argument("--input", required=True)
    val.add_argument("--suites", required=True)
    val.add_argument("--suite", required=True)
    val.add_argument("--split-col")
    val.add_argument("--results", required=True, help="results table to append to")
    val.add_argument("--run-id", type=int, required=True)
    return parser


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one job in ``spark`` and return a summary of what it did."""
    args = build_parser().parse_args(argv)
    if args.job == "snapshot":
        from shoreline.plans.ingest import partitioned_snapshot_ingest, snapshot_ingest

        source = _source(spark, args)
        if args.partition_by_date:
            partitioned_snapshot_ingest(source, args.target, args.partition_by_date)
        else:
            snapshot_ingest(source, args.target)
        return {"job": "snapshot", "target": args.target}
    if args.job == "incremental":
        from shoreline.plans.ingest import TableSink, incremental_ingest, incremental_ingest_jdbc

        suite = _suite(spark, args.suites, args.suite)
        sink = args.target or TableSink(*reversed(args.target_table.split(".", 1)))
        if args.jdbc_url:
            result = incremental_ingest_jdbc(spark, _connection(args), args.table, args.key, sink, args.state,
                                             num_partitions=args.partitions, suite=suite, staging_path=args.staging)
        else:
            result = incremental_ingest(_source(spark, args), args.key, sink, args.state,
                                        suite=suite, staging_path=args.staging)
        return {"job": "incremental", "batch": result.batch, "rows": result.rows, "mark": result.high,
                "published": result.published}
    if args.job == "late-commits":
        from shoreline.plans.landed_keys import late_commit_ingest

        return {"job": args.job, "rows": late_commit_ingest(_source(spark, args), args.key, args.target, args.state)}
    if args.job == "compact":
        from shoreline.plans.compact import compact_landed, replaced_folders

        written = compact_landed(spark, args.target, args.state, args.file_mb << 20)
        return {"job": "compact", "written": written, "replaced": replaced_folders(spark, args.target, args.state)}
    if args.job == "schedule":
        from shoreline.plans.schedule import load_new_rows, repeat
        from shoreline.sources.jdbc import jdbc_scan

        loads = [load.rsplit("=", 1) for load in args.load]

        def load_all() -> dict:
            rows = {}
            for name, target in loads:
                source = (jdbc_scan(spark, _connection(args), name, split_on=args.key, num_partitions=args.partitions)
                          if args.jdbc_url else spark.read.parquet(name))
                namespace, table = target.split(".", 1)
                rows[target] = load_new_rows(source, args.key, table, namespace)
            return {"job": "schedule", "rows": rows}

        return repeat(load_all, None if args.once else args.every_minutes * 60)
    if args.job == "stream":
        from pyspark.sql.types import StructType

        from shoreline.streaming.jobs import stream_ingest

        query = stream_ingest(spark, args.folder, StructType.fromDDL(args.schema), args.target, args.checkpoint,
                              available_now=args.every is None, interval=args.every)
        query.awaitTermination()
        return {"job": "stream", "target": args.target}
    if args.job == "refresh":
        from shoreline.plans.analysis import AnalysisOutputs, customer_analysis
        from shoreline.plans.ingest import committed_read, incremental_ingest, incremental_ingest_jdbc

        if args.jdbc_url:
            result = incremental_ingest_jdbc(spark, _connection(args), args.table, args.key, args.target, args.state,
                                             num_partitions=args.partitions)
        else:
            result = incremental_ingest(_source(spark, args), args.key, args.target, args.state)
        rows = customer_analysis(committed_read(spark, args.target, args.state),
                                 AnalysisOutputs.under(args.output_base))
        return {"job": "refresh", "batch": result.batch, "rows": result.rows, "segment_rows": rows}
    if args.job == "analysis":
        from shoreline.plans.analysis import AnalysisOutputs, customer_analysis
        from shoreline.plans.ingest import committed_read

        profiles = committed_read(spark, args.input, args.state) if args.state else spark.read.parquet(args.input)
        rows = customer_analysis(profiles, AnalysisOutputs.under(args.output_base))
        return {"job": "analysis", "segment_rows": rows}
    from shoreline.operators.quality import record_results, validate_by, validate_suite

    data = spark.read.parquet(args.input)
    suite = _suite(spark, args.suites, args.suite)
    results = validate_by(data, suite, args.split_col) if args.split_col else validate_suite(data, suite)
    rows = results.collect()
    record_results(spark.createDataFrame(rows, results.schema), args.results, args.run_id)
    return {"job": "validate", "checks": len(rows), "failed": sum(1 for r in rows if not r["success"])}


def main(argv: list[str] | None = None) -> int:
    from shoreline.session import build_session

    spark = build_session("shoreline")
    summary = run(spark, sys.argv[1:] if argv is None else argv)
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
