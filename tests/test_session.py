"""Session settings and the shared folder for job state."""

from __future__ import annotations

import pytest

from shoreline.cli import build_parser
from shoreline.session import SESSION_DEFAULTS, cluster_settings, run_folder, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/shoreline/job-") and second.startswith(f"{root}/shoreline/job-")


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 1000 * int(small["spark.sql.shuffle.partitions"])
    assert large["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert SESSION_DEFAULTS["spark.sql.session.timeZone"] == "UTC"


def test_command_line_requires_a_source_and_a_job():
    parser = build_parser()
    with pytest.raises(SystemExit):
        parser.parse_args([])
    with pytest.raises(SystemExit):
        parser.parse_args(["incremental", "--key", "id", "--target", "t", "--state", "s"])
    args = parser.parse_args(["validate", "--input", "i", "--suites", "s", "--suite", "x", "--results", "r",
                              "--run-id", "3"])
    assert args.run_id == 3 and args.split_col is None
