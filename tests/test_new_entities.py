"""Factors of unseen line items, and the search for their best tactics."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adplan.operators import scoring
from adplan.operators.candidates import CandidateSettings, fit_candidates
from adplan.operators.folding import fold_in, non_negative_solutions
from adplan.operators.scoring import top_tactics


def by_trying_all_supports(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The solution whose positive components solve the plain equations and whose others can't help."""
    n = len(target)
    for support in product([False, True], repeat=n):
        on, x = np.flatnonzero(support), np.zeros(n)
        x[on] = np.linalg.solve(gram[np.ix_(on, on)], target[on])
        if (x >= 0).all() and (gram @ x - target >= -1e-9)[~np.array(support)].all():
            return x
    raise AssertionError("no solution")


def test_solutions_equal_a_direct_solver():
    draw = np.random.default_rng(3)
    roots, targets = draw.normal(size=(40, 6, 6)), draw.normal(size=(40, 6))
    grams = roots @ roots.transpose(0, 2, 1) + 0.1 * np.eye(6)
    want = np.array([by_trying_all_supports(g, t) for g, t in zip(grams, targets, strict=True)])
    assert (want == 0).any() and np.allclose(non_negative_solutions(grams, targets), want, atol=1e-7)


@pytest.mark.parametrize("implicit", [False, True])
def test_folded_factors_equal_a_direct_solver(spark, implicit):
    settings = CandidateSettings(rank=4, implicit_prefs=implicit, reg_param=0.05, alpha=2.0)
    draw = np.random.default_rng(4)
    known = {f"t{i}": draw.random(4).astype(np.float32).astype(float) for i in range(9)}
    uses = {"a": ["t1", "t2", "t7"], "b": ["t7", "t2", "t1"], "c": ["t3", "unknown"], "d": ["unknown"]}
    tactics = spark.createDataFrame([(t, y.tolist()) for t, y in known.items()], "tactic string, factors array<float>")
    pairs = spark.createDataFrame([(u, t) for u, ts in uses.items() for t in ts], "line_item_id string, tactic string")
    got = {r["line_item_id"]: r["factors"] for r in fold_in(pairs, tactics, "line_item_id", settings).collect()}
    assert got.keys() == {"a", "b", "c"} and got["a"] == pytest.approx(got["b"], abs=1e-6)
    for entity in got:
        own = np.array([known[t] for t in uses[entity] if t in known])
        every = np.array(list(known.values()))
        gram = own.T @ own * (2.0 if implicit else 1.0) + (every.T @ every if implicit else 0)
        want = by_trying_all_supports(gram + 0.05 * len(own) * np.eye(4), own.sum(0) * (3.0 if implicit else 1.0))
        assert got[entity] == pytest.approx(want, abs=1e-5)


def test_folding_in_a_trained_line_item_gives_back_its_factors(spark):
    draw = np.random.default_rng(8)
    pairs = [(f"li{i}", f"t{int(t)}", 1.0) for i in range(60) for t in set(draw.integers(0, 12, 5) + 12 * (i % 2))]
    df = spark.createDataFrame(pairs, "line_item_id string, tactic string, rating double")
    settings = CandidateSettings(rank=3, max_iter=60, implicit_prefs=True, refit=True, entity_blocks=2, tactic_blocks=2)
    fit = fit_candidates(df, "warm", settings)
    tactics = fit.factors.where("side = 'tactic'").selectExpr("id as tactic", "factors")
    folded = {r["line_item_id"]: r["factors"] for r in fold_in(df, tactics, "line_item_id", settings).collect()}
    trained = {r["id"]: r["factors"] for r in fit.factors.where("side = 'entity'").collect()}
    fit.release()
    assert folded.keys() == trained.keys()
    assert max(np.abs(np.subtract(folded[i], trained[i])).max() for i in folded) < 0.02


@pytest.mark.parametrize("some_left_out", [False, True])
def test_top_tactics_equal_scoring_all_pairs(spark, some_left_out):
    draw = np.random.default_rng(6)
    entities = {f"li{i}": draw.random(5).astype(np.float32) for i in range(30)}
    tactics = {f"t{i:03d}": (draw.random(5) ** 3 * (0.1 if i % 3 else 1)).astype(np.float32) for i in range(200)}
    tactics |= {f"copy{i}": tactics["t000"] for i in range(20)}
    left = spark.createDataFrame([(k, v.tolist()) for k, v in entities.items()], "line_item_id string, factors array<float>")
    right = spark.createDataFrame([(k, v.tolist()) for k, v in tactics.items()], "tactic string, factors array<float>")
    # One line item leaves out the whole first block and more, another all but ten tactics.
    by_length = sorted(tactics, key=lambda t: -np.linalg.norm(tactics[t]))
    own = {"li1": by_length[:60], "li2": by_length[10:], "li3": [*by_length[::2], "unknown"], "unknown": ["t001"]} if some_left_out else {}
    pairs = spark.createDataFrame([(i, t) for i, ts in own.items() for t in ts], "line_item_id string, tactic string")
    found: dict = {}
    for r in top_tactics(left, right, "line_item_id", 15, block_size=25, left_out=pairs if some_left_out else None).collect():
        found.setdefault(r["line_item_id"], []).append((-r["score"], r["tactic"]))
    for entity, x in entities.items():
        scores = {t: np.float32(x.astype(float) @ y.astype(float)) for t, y in tactics.items() if t not in own.get(entity, ())}
        assert sorted(found[entity]) == sorted((-float(s), t) for t, s in scores.items())[:15]


def test_blocks_go_only_to_tasks_that_need_them(spark):
    # Factors are set so that only the last line item needs more than the first block.
    entities = [(f"li{i}", [1.0, 0.0]) for i in range(3000)] + [("far", [0.0, 1.0])]
    tactics = [(f"t{i:03d}", [1.0 + (400 - i) / 400, 0.0]) for i in range(390)] + [(f"u{i}", [0.0, 0.5]) for i in range(10)]
    left = spark.createDataFrame(entities, "line_item_id string, factors array<float>")
    right = spark.createDataFrame(tactics, "tactic string, factors array<float>")
    dealt = scoring.deal_blocks(left, right, "line_item_id", 5, block_size=10)
    copies = {r["part"]: r["blocks"] for r in dealt.groupBy("part").agg(F.count_if(F.expr("kind = 2")).alias("blocks"), F.count_if(F.expr("kind = 0")).alias("entities")).where("entities > 100").collect()}
    assert len(copies) >= 2 and max(copies.values()) <= 2
    found = {(r["line_item_id"], r["tactic"]) for r in top_tactics(left, right, "line_item_id", 5, block_size=10).where("line_item_id in ('li7', 'far')").collect()}
    assert found == {("li7", f"t{i:03d}") for i in range(5)} | {("far", f"u{i}") for i in range(5)}


def test_blocks_that_cannot_win_are_not_scored(monkeypatch):
    part = scoring._Part(pa.array(["long", "short"]), pa.array([[2.0, 0.0], [0.0, 1.0]], pa.list_(pa.float32())), 1)
    scored = []
    keep = part._keep_best
    monkeypatch.setattr(part, "_keep_best", lambda rows, *rest: (scored.append(rows.tolist()), keep(rows, *rest)))
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    for number, factors in enumerate([[3.0, 0.0], [0.0, 2.0], [1.0, 1.0]]):
        block = pa.array([{"number": number, "tactic": f"t{number}", "factors": factors}], pa.struct({"number": pa.int64(), "tactic": pa.string(), "factors": pa.list_(pa.float32())}))
        part.meet(block, float(np.linalg.norm(factors)), nothing)
    assert scored == [[0, 1], [1]]
    assert part.tactics.tolist() == [["t0"], ["t1"]]


def test_candidates_of_a_fit_are_the_best_ties_by_tactic(spark):
    draw = np.random.default_rng(8)
    pairs = {(f"li{i}", f"t{t}") for i in range(40) for t in draw.integers(0, 30, 5)}
    # Tactics of the same line items have the same factors, so they tie.
    pairs |= {(i, f"{t}{copy}") for i, t in pairs if t == "t7" for copy in "abc"}
    df = spark.createDataFrame([(*p, 1.0) for p in sorted(pairs)], "line_item_id string, tactic string, rating double")
    fit = fit_candidates(df, "warm", CandidateSettings(k=6, rank=4, refit=True))
    factors = {(r["side"], r["id"]): np.array(r["factors"]) for r in fit.factors.collect()}
    found: dict = {}
    for r in fit.candidates.collect():
        found.setdefault(r["line_item_id"], []).append((-r["score"], r["tactic"]))
    for entity in {i for i, _ in pairs}:
        scores = [(-float(np.float32(factors["entity", entity] @ x)), t) for (side, t), x in factors.items() if side == "tactic"]
        assert sorted(found[entity]) == sorted(scores)[:6]
    fit.release()
