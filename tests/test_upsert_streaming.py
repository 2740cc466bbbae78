"""Latest-setup merges and streaming jobs: order independence, idempotence, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adplan.operators.upsert import merge_latest
from adplan.plans import history, reach
from adplan.sources import read_table
from adplan.sources.schemas import KW_TARGETING, SEG_REACH
from adplan.streaming import jobs
from tests.compare import rows_of


def _setup(li, day, kws):
    return (li, 1, "food", kws, dt.datetime(2026, 1, day))


def test_merge_keeps_the_latest_whatever_the_arrival_order(spark):
    table = tempfile.mkdtemp(prefix="merge-")
    first = spark.createDataFrame([_setup("a", 5, ["x"]), _setup("b", 1, None)], KW_TARGETING)
    late = spark.createDataFrame([_setup("a", 2, ["old"]), _setup("b", 3, ["new", None, "new"])], KW_TARGETING)
    merge_latest(spark, first, table, KW_TARGETING)
    merged = merge_latest(spark, late, table, KW_TARGETING)
    got = {r.line_item_id: r.keywords for r in merged.collect()}
    assert got == {"a": ["x"], "b": ["new", None, "new"]}
    again = merge_latest(spark, late, table, KW_TARGETING)
    assert rows_of(again.collect()) == rows_of(merged.collect())


def _split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` files in stored row order, returning their paths in order."""
    indexed = df.withColumn("_row", F.monotonically_increasing_id())
    paths = []
    bounds = indexed.agg(F.min("_row"), F.max("_row")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n + 1
    for i in range(n):
        part = indexed.where((F.col("_row") >= lo + i * step) & (F.col("_row") < lo + (i + 1) * step)).drop("_row")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    """Expose the first ``upto`` files in the watched folder."""
    for p in paths[:upto]:
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        for f in files:
            target = os.path.join(folder, os.path.basename(p) + "-" + f)
            if not os.path.exists(target):
                os.link(os.path.join(p, f), target)


def test_keyword_history_stream_survives_a_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-kw-")
    setups = read_table(spark, odd, "kw_targeting")
    parts = _split_into_files(spark, setups, os.path.join(scratch, "parts"), 4)
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _stage(parts, watched, 2)
    jobs.run_keyword_history(spark, watched, sink, ck)
    _stage(parts, watched, 4)
    final = jobs.run_keyword_history(spark, watched, sink, ck)
    expected = history.load_keyword_history(spark, odd)
    assert rows_of(final.collect()) == rows_of(expected.collect())


def test_many_small_files_arrive_in_one_batch(spark, tmp_path):
    rows = [_setup(f"li{i % 6}", i % 6 + 1, ["Pizza!", None]) for i in range(12)]
    spark.createDataFrame(rows, KW_TARGETING).repartition(4).write.parquet(str(tmp_path / "in"))
    for name, limit, batches in (("default", {}, 1), ("limited", {"max_files": 1}, 4)):
        found = jobs.run_keyword_history(spark, str(tmp_path / "in"), str(tmp_path / name), str(tmp_path / f"{name}-progress"), **limit)
        assert found.count() == 12
        assert len([f for f in os.listdir(tmp_path / f"{name}-progress" / "commits") if f.isdigit()]) == batches


def test_segment_reach_stream_survives_a_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-seg-")
    measurements = read_table(spark, odd, "seg_reach").orderBy(F.col("measured_at").desc())
    parts = _split_into_files(spark, measurements, os.path.join(scratch, "parts"), 3)
    watched = os.path.join(scratch, "in")
    os.makedirs(watched)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _stage(parts, watched, 1)
    jobs.run_segment_reach_latest(spark, watched, table, ck)
    _stage(parts, watched, 3)
    final = jobs.run_segment_reach_latest(spark, watched, table, ck)
    expected = reach.segment_reach(spark, odd)
    assert rows_of(final.collect()) == rows_of(expected.collect())
    assert SEG_REACH.fieldNames()[0] == "user_segment"
