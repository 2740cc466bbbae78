"""Invariants of the ALS candidate models that hold for any fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adplan.operators.candidates import CandidateSettings
from adplan.plans import candidates, features, reach
from adplan.plans.candidates import candidate_model

MODELS = [("keyword", "warm"), ("keyword", "cold"), ("segment", "warm"), ("segment", "cold")]


def _training_pairs(spark, data_dir, kind, path):
    marks = features.split_interactions(spark, data_dir).where(
        (F.col("kind") == kind) & (F.col("path") == path)
    )
    return marks.where(~F.col("is_test")).select("entity", "tactic").collect()


@pytest.mark.parametrize("kind,path", MODELS)
def test_candidates_are_the_brute_force_top_k(spark, odd, kind, path):
    fit = candidate_model(spark, odd, kind, path)
    entity_col = "line_item_id" if path == "warm" else "advertiser_id"
    cands = fit.candidates.collect()
    train = _training_pairs(spark, odd, kind, path)
    trained_entities = {e for e, _ in train}
    trained_tactics = {t for _, t in train}
    factors = {(r.side, r.id): np.array(r.factors, dtype=np.float64) for r in fit.factors.collect()}
    assert {k[1] for k in factors if k[0] == "entity"} == trained_entities
    assert {k[1] for k in factors if k[0] == "tactic"} == trained_tactics
    for vec in factors.values():
        assert vec.shape == (25,) and (vec >= 0).all()

    by_entity: dict[str, list] = {}
    for r in cands:
        by_entity.setdefault(str(r[entity_col]), []).append(r)
    assert set(by_entity) == trained_entities
    tactic_names = sorted(trained_tactics)
    item_matrix = np.stack([factors[("tactic", t)] for t in tactic_names])
    k = min(15, len(tactic_names))
    for entity, rows in by_entity.items():
        assert len(rows) == k
        assert len({r.tactic for r in rows}) == k
        scores = item_matrix @ factors[("entity", entity)]
        for r in rows:
            assert r.score >= 0
            assert r.score == pytest.approx(scores[tactic_names.index(r.tactic)], rel=1e-4, abs=1e-5)
        kth_best = np.sort(scores)[-k]
        assert min(r.score for r in rows) >= kth_best - 1e-4


def test_candidate_reach_comes_from_keyword_reach(spark, odd):
    cands = candidates.keyword_candidates_warm(spark, odd)
    kr = {r.tactic: r.user_reach for r in reach.keyword_reach(spark, odd).collect()}
    for r in cands.collect():
        assert r.user_reach == kr.get(r.tactic)


def test_metrics_count_the_split(spark, odd):
    metrics = {(r.kind, r.path): r for r in candidates.candidate_model_metrics(spark, odd).collect()}
    marks = features.split_interactions(spark, odd)
    counts = marks.groupBy("kind", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_test")).alias("t")
    ).collect()
    for c in counts:
        m = metrics[(c.kind, c.path)]
        assert (m.n_pairs, m.n_test, m.n_train) == (c.n, c.t, c.n - c.t)
        assert m.n_scored <= m.n_test
        assert m.rmse is None or m.rmse >= 0


def test_holdout_scores_only_servable_pairs(spark, odd):
    held = candidates.als_score_holdout(spark, odd).collect()
    train = _training_pairs(spark, odd, "keyword", "warm")
    ents = {e for e, _ in train}
    tacs = {t for _, t in train}
    test_pairs = {
        (r.entity, r.tactic)
        for r in features.split_interactions(spark, odd)
        .where("kind = 'keyword' AND path = 'warm' AND is_test")
        .collect()
    }
    assert {(r.line_item_id, r.tactic) for r in held} == {p for p in test_pairs if p[0] in ents and p[1] in tacs}
    assert all(r.rating == 1.0 and r.score >= 0 for r in held)


def test_als_fit_fits_the_training_ratings(spark, odd):
    factors = candidates.als_fit(spark, odd).collect()
    vec = {(r.side, r.id): np.array(r.factors) for r in factors}
    train = _training_pairs(spark, odd, "keyword", "warm")
    err = [(1.0 - vec[("line_item", e)] @ vec[("tactic", t)]) ** 2 for e, t in train]
    assert float(np.mean(err)) <= 0.25


def test_refit_serves_every_line_item(spark, odd):
    refit = candidates.keyword_candidates_refit(spark, odd).select("line_item_id").distinct().count()
    pairs = features.model_pairs(spark, odd, "keyword", "warm").select("line_item_id").distinct().count()
    assert refit == pairs


def test_implicit_scores_are_bounded(spark, odd):
    scores = [r.score for r in candidates.keyword_candidates_implicit(spark, odd).collect()]
    assert scores and min(scores) >= 0 and max(scores) < 1.5


def test_stored_fit_is_reused(spark, odd):
    first = candidate_model(spark, odd, "segment", "cold")
    marker = first.fingerprint
    assert marker
    again = candidate_model(spark, odd, "segment", "cold")
    assert again.fingerprint == marker
    other = candidate_model(spark, odd, "segment", "cold", CandidateSettings(k=3))
    assert other.candidates.groupBy("advertiser_id").count().agg(F.max("count")).first()[0] <= 3


def test_entities_without_candidates_match_sql(spark, odd):
    from tests.compare import assert_same
    from tests.conftest import duck

    assert_same(
        candidates.entities_without_candidates(spark, odd), duck(odd), candidates.ENTITIES_WITHOUT_CANDIDATES_SQL
    )


def test_hit_rate_counts_servable_held_out_pairs(spark, odd):
    rates = {(r.kind, r.path, r.feedback): r for r in candidates.candidate_hit_rate(spark, odd).collect()}
    assert len(rates) == 5
    metrics = {(r.kind, r.path): r for r in candidates.candidate_model_metrics(spark, odd).collect()}
    for (kind, path, _), r in rates.items():
        assert 0 <= r.n_hits <= r.n_test <= metrics[(kind, path)].n_test
        assert r.hit_rate is None or 0.0 <= r.hit_rate <= 1.0
    assert rates[("keyword", "warm", "explicit")].n_test == rates[("keyword", "warm", "implicit")].n_test
