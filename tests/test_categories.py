"""Plans by campaign category, tuning of the keyword model, and predictions on a stream."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from adplan.operators.candidates import fit_candidates_by_scope
from adplan.plans import candidates
from adplan.settings import checkpoint_dir


def test_a_fit_by_scope_checkpoints_ids_but_not_pairs(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    sides = F.concat(F.lit("li-"), F.col("id") % 200).alias("line_item_id"), F.concat(F.lit("tactic "), F.floor(F.col("id") / 200)).alias("tactic")
    pairs = spark.range(20_000).select(F.lit("travel").alias("camp_category"), *sides, F.lit(1.0).alias("rating"))
    before = size()
    found = fit_candidates_by_scope(pairs, "warm", "camp_category")
    assert size() - before < 3 * 20_000
    assert found.groupBy("line_item_id").count().where("count = 15").count() == 200


def test_a_fit_by_scope_without_training_pairs_is_empty(spark):
    pairs = spark.createDataFrame([], "camp_category string, advertiser_id bigint, tactic string, rating double")
    found = fit_candidates_by_scope(pairs, "cold", "camp_category")
    assert found.columns == ["camp_category", "advertiser_id", "tactic", "score"] and found.isEmpty()


def test_tuning_counts_servable_pairs_and_chooses_the_best(spark, odd):
    rows = candidates.tune_keyword_model(spark, odd).collect()
    assert len(rows) == 4 and len({r.n_scored for r in rows}) == 1
    assert all(0 <= r.n_hits <= r.n_scored for r in rows)
    best = max(rows, key=lambda r: (r.hit_rate or 0, r.rank, r.regularisation))
    assert [r for r in rows if r.chosen] == [best]
