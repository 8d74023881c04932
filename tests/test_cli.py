"""The command-line runner writes a job's result where asked."""

import os
import tempfile

from curata.__main__ import  main

from .conftest import data_dir


def test_cli_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["dataset_split_counts", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
