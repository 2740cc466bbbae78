"""The command-line runner finds every job and runs one by name."""

from __future__ import annotations

import inspect
import os
import tempfile

from adplan.__main__ import main


def test_runner_writes_the_result(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "segment_reach")
    assert main(["segment_reach", odd, "--show", "0", "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(odd, "seg_reach.parquet")).select(
        "user_segment"
    ).distinct().count()
