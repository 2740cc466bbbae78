"""Stored tables, fits and stream progress last across failures and applications."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from adplan.operators.candidates import CandidateSettings, fit_candidates
from adplan.operators.upsert import current_table, merge_latest
from adplan.plans import history
from adplan.plans.candidates import candidate_model
from adplan.sources import write_table
from adplan.sources.schemas import KW_TARGETING
from adplan.sources.versions import live_version

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

STREAM = """
import sys
from pyspark.sql import SparkSession
from adplan.streaming.jobs import stream_keyword_history
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
print("ROWS", stream_keyword_history(spark, sys.argv[2]).count())
"""


def test_failed_write_leaves_the_table_and_earlier_results(spark, tmp_path):
    table = str(tmp_path / "t")
    first = write_table(spark.range(3), table)
    live = live_version(spark, table)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")), table)
    assert live_version(spark, table) == live
    second = write_table(spark.range(7), table, partition_by=None)
    assert (first.count(), second.count()) == (3, 7)


def test_partition_columns_keep_empty_and_null_apart(spark, tmp_path):
    rows = [("", 1), (None, 2), ("none", 3), ("food ", 4), ("a=b/c", 5)]
    stored = write_table(spark.createDataFrame(rows, "camp_category string, n int"), str(tmp_path / "t"), partition_by=["camp_category"])
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    at = dt.datetime(2026, 1, 5)
    rows = [(f"li{i}", 1, "food", ["x"], at) for i in range(200)]
    table = str(tmp_path / "t")
    merge_latest(spark, spark.createDataFrame(rows, KW_TARGETING), table, KW_TARGETING, buckets=8)
    before = set(current_table(spark, table, KW_TARGETING).inputFiles())
    late = spark.createDataFrame([("li3", 1, "food", ["y"], at + dt.timedelta(1))], KW_TARGETING)
    after = merge_latest(spark, late, table, KW_TARGETING)
    assert len({os.path.dirname(f) for f in before - set(after.inputFiles())}) == 1
    assert {r.line_item_id: r.keywords[0] for r in after.collect()} == {f"li{i}": "xy"[i == 3] for i in range(200)}
    assert after.count() == current_table(spark, table, KW_TARGETING).count() == 200


def test_damaged_pointer_is_an_error_not_an_empty_table(spark, tmp_path):
    table = tmp_path / "t"
    rows = spark.createDataFrame([], KW_TARGETING)
    merge_latest(spark, rows, str(table), KW_TARGETING)
    for name in ("_CURRENT", "._CURRENT.crc"):
        if (table / name).exists():
            (table / name).unlink()
    (table / "_CURRENT").write_text("")
    with pytest.raises(RuntimeError, match="empty"):
        merge_latest(spark, rows, str(table), KW_TARGETING)


def test_stream_takes_new_files_in_a_second_application(spark, odd, tmp_path):
    setups = spark.read.parquet(f"{odd}/kw_targeting.parquet").where("size(keywords) > 0")
    source = tmp_path / "data" / "kw_targeting.parquet"
    env = os.environ | {"PYTHONPATH": ROOT}

    def rows_after_run() -> int:
        done = subprocess.run([sys.executable, "-c", STREAM, str(tmp_path / "shared"), str(tmp_path / "data")], env=env, capture_output=True, text=True, timeout=300)
        assert "ROWS" in done.stdout, done.stderr[-3000:]
        return int(done.stdout.split("ROWS")[1])

    expected = setups.dropDuplicates(["line_item_id", "setup_at"]).select(F.explode("keywords"), F.xxhash64("line_item_id") % 2 == 0)
    setups.where(F.xxhash64("line_item_id") % 2 == 0).coalesce(1).write.parquet(str(source))
    assert rows_after_run() == expected.where(expected[1]).count()
    setups.where(F.xxhash64("line_item_id") % 2 != 0).coalesce(1).write.mode("append").parquet(str(source))
    assert rows_after_run() == expected.count()


def test_candidates_do_not_depend_on_shuffle_partitions(spark):
    pairs = spark.range(42_000).select(
        F.concat(F.lit("li-"), F.col("id") % 21_000).alias("line_item_id"), F.concat(F.lit("t"), F.pmod(F.hash("id"), F.lit(40))).alias("tactic"), F.lit(1.0).alias("rating")
    ).distinct()
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("4", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        fit = fit_candidates(pairs, "warm", CandidateSettings(k=3, rank=4, max_iter=1))
        found.append({(r.line_item_id, r.tactic) for r in fit.candidates.collect()})
        fit.release()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found[0] & found[1]) > 0.999 * len(found[0])


def test_new_reach_shows_without_a_new_fit(spark, odd, tmp_path):
    for table in ("kw_targeting", "seg_targeting", "seg_reach"):
        shutil.copyfile(f"{odd}/{table}.parquet", tmp_path / f"{table}.parquet")
    fits = []
    for reach in (5, 6):
        rows = spark.read.parquet(f"{odd}/seg_reach.parquet").withColumn("user_reach", F.lit(reach).cast("long"))
        target = tmp_path / "seg_reach.parquet"
        rows.toPandas().to_parquet(target, coerce_timestamps="us")
        spark.catalog.refreshByPath(str(target))
        fits.append(candidate_model(spark, str(tmp_path), "segment", "cold", CandidateSettings(rank=3, max_iter=1)))
        assert {r.user_reach for r in fits[-1].candidates.select("user_reach").distinct().collect()} <= {reach, None}
    assert fits[0].folder == fits[1].folder
