"""Hand-worked cases and properties of cleaning, reach, routing and the goal cutoff."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adplan.functions.text import clean_keyword
from adplan.operators import planning
from adplan.operators.reach import keyword_reach, segment_reach

# Raw keyword spellings and their expected tactic text.
CLEANING_CASES = [
    ("  Pizza! ", "pizza"),
    ("Fast-Food\tignored", "fast food"),
    ("a & b", "a   b"),
    ("Joe's \"BBQ\"", "joe's \"bbq\""),
    ("café au lait", "caf  au lait"),
    ("a\U0001F355b", "a b"),
    ("a\\b~c_d.e", "a b c d e"),
    ("a\nb", "a b"),
    ("\tpizza", ""),
    ("?!", ""),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in CLEANING_CASES], "raw string")
    got = {r.raw: r.value for r in df.select("raw", clean_keyword("raw").alias("value")).collect()}
    assert got == dict(CLEANING_CASES)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_narrow(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    once = df.select(clean_keyword("raw").alias("v"))
    twice = once.select("v", clean_keyword("v").alias("w")).collect()
    allowed = set("abcdefghijklmnopqrstuvwxyz0123456789 '\"")
    for r in twice:
        assert r.v == r.w
        assert set(r.v) <= allowed


def test_keyword_reach_sums_used_spellings_only(spark):
    setups = spark.createDataFrame(
        [("x0", 1, "food", ["Pizza", "pizza!"], None)],
        "line_item_id string, advertiser_id bigint, camp_category string, keywords array<string>, setup_at timestamp",
    )
    reach = spark.createDataFrame(
        [("Pizza", 1000, None), ("pizza!", 500, None), ("PIZZA", 9000, None)],
        "keywords string, user_reach bigint, measured_at timestamp",
    )
    assert [tuple(r) for r in keyword_reach(reach, setups).collect()] == [("pizza", 1500)]


def test_segment_reach_takes_the_latest(spark):
    rows = spark.sql(
        "SELECT * FROM VALUES ('segment1', 1000L, TIMESTAMP'2026-01-01 00:00:00'), "
        "('segment1', 400L, TIMESTAMP'2026-02-01 00:00:00'), "
        "('segment2', NULL, TIMESTAMP'2026-03-01 00:00:00'), "
        "('segment2', 50L, TIMESTAMP'2026-01-01 00:00:00') AS t(user_segment, user_reach, measured_at)"
    )
    got = {r.tactic: r.user_reach for r in segment_reach(rows).collect()}
    assert got == {"segment1": 400, "segment2": None}


def _cut(spark, reaches, cap, goal):
    rows = [(1, "li", 7, f"t{i:02d}", r, cap, goal) for i, r in enumerate(reaches)]
    df = spark.createDataFrame(
        rows,
        "request_id bigint, line_item_id string, advertiser_id bigint, tactic string, user_reach bigint, "
        "average_freq_cap bigint, number_of_impression bigint",
    )
    usable = df.where(F.col("user_reach").isNotNull())
    return [r.cum_impression for r in planning.cut_at_goal(usable).orderBy("pos").collect()]


# (reach in order, cap, goal, expected cum_impression)
CUTOFF_CASES = [
    ([5000, 4000, 3000, 2000], 1, 10000, [5000, 9000, 12000]),
    ([5000, 4000, 3000, 2000], 1, 9000, [5000, 9000]),
    ([5000, 4000, 3000, 2000], 1, 20000, [5000, 9000, 12000, 14000]),
    ([5000, 4000, 3000, 2000], 3, 20000, [15000, 27000]),
    ([3000, 3000, 3000], 1, 4000, [3000, 6000]),
    ([5000, 0], 1, 5000, [5000, 5000]),
    ([5000, 4000], 1, 100, [5000]),
    ([], 1, 100, []),
    ([5000, None], 1, 9000, [5000]),
]


@pytest.mark.parametrize("reaches,cap,goal,expected", CUTOFF_CASES)
def test_cutoff_cases(spark, reaches, cap, goal, expected):
    assert _cut(spark, reaches, cap, goal) == expected


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=12),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=1, max_value=30000),
    st.integers(min_value=0, max_value=10000),
)
def test_cutoff_is_a_prefix_and_monotone_in_goal(spark, reaches, cap, goal, extra):
    ordered = sorted(range(len(reaches)), key=lambda i: (-reaches[i], f"t{i:02d}"))
    running, full = 0, []
    for i in ordered:
        running += reaches[i] * cap
        full.append(running)
    got = _cut(spark, reaches, cap, goal)
    assert got == full[: len(got)]
    assert len(_cut(spark, reaches, cap, goal + extra)) >= len(got)
    if got and len(got) < len(full):
        assert got[-1] >= goal


def test_routing_cases(spark):
    known = spark.createDataFrame(
        [("x0", 1, "food"), ("x1", 2, "food"), ("x10", 3, "electric")],
        "line_item_id string, advertiser_id bigint, camp_category string",
    )
    cases = [
        (1, "x0", 1, "food", "warm"),
        (2, "x0", 2, "food", "warm"),
        (3, "x31", 2, "food", "cold"),
        (4, "x0", 99, "food", "none"),
        (5, "x10", 1, "food", "cold"),
        (6, "x10", 3, "food", "none"),
        (7, "x10", 3, None, "warm"),
        (8, "x0", None, None, "none"),
    ]
    for category in ("food", None):
        scope = known if category is None else known.where(F.col("camp_category") == category)
        line_items = scope.select("line_item_id").distinct()
        advertisers = scope.select("advertiser_id").distinct()
        subset = [c for c in cases if c[3] == category]
        reqs = spark.createDataFrame(
            [(c[0], c[1], c[2]) for c in subset], "request_id bigint, line_item_id string, advertiser_id bigint"
        )
        got = {r.request_id: r.route for r in planning.route_requests(reqs, line_items, advertisers).collect()}
        assert got == {c[0]: c[4] for c in subset}


def test_request_defaults_and_copies(spark):
    reqs = spark.createDataFrame(
        [(1, "a", 5, None, None, None), (1, "a", 5, None, None, None), (2, "b", None, 3, 700, None)],
        "request_id bigint, line_item_id string, advertiser_id bigint, average_freq_cap bigint, "
        "number_of_impression bigint, requested_at timestamp",
    )
    got = sorted(tuple(r)[:5] for r in planning.prepare_requests(reqs).collect())
    assert got == [(1, "a", 5, 1, 20000), (2, "b", None, 3, 700)]


def _brute_force_plans(requests, candidates, existing):
    """Plans by direct enumeration: every candidate of the entity, in reach order, cut at the goal."""
    out = []
    for rid, li, ent, cap, goal in requests:
        rows = [c for c in candidates if c[0] == ent and c[2] is not None and (li, c[1]) not in existing]
        rows.sort(key=lambda c: (-c[2], c[1]))
        cum = 0
        for pos, (_, tactic, reach) in enumerate(rows, start=1):
            provided = reach * cap
            before, cum = cum, cum + provided
            if cum <= goal or before < goal:
                out.append((rid, li, ent, pos, tactic, provided, cum))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plan_requests_equals_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    reach_values = [0, 0, 10, 500, 500, 1000, 2500, 4000, 9000, None]
    if seed == 3:
        reach_values.append(-300)  # a negative reach forces the all-candidates path
    candidates = [
        (ent, f"t{t:02d}", rng.choice(reach_values)) for ent in (1, 2, 3) for t in range(rng.randint(0, 25))
    ]
    existing = {(f"li{rng.randint(0, 5)}", f"t{rng.randint(0, 25):02d}") for _ in range(25)}
    requests = [
        (i, f"li{rng.randint(0, 5)}", rng.randint(1, 4), rng.choice([0, 1, 1, 2, 3]), rng.choice([0, 1, 900, 5000, 20000, 10**6]))
        for i in range(40)
    ]
    req_df = spark.createDataFrame(
        requests, "request_id bigint, line_item_id string, advertiser_id bigint, average_freq_cap bigint, number_of_impression bigint"
    )
    cand_df = spark.createDataFrame(candidates, "advertiser_id bigint, tactic string, user_reach bigint")
    ex_df = spark.createDataFrame(sorted(existing), "line_item_id string, tactic string")
    got = sorted(tuple(r) for r in planning.plan_requests(req_df, cand_df, "advertiser_id", ex_df).collect())
    assert got == _brute_force_plans(requests, candidates, existing)
    got_cold = sorted(tuple(r) for r in planning.plan_requests(req_df, cand_df, "advertiser_id").collect())
    assert got_cold == _brute_force_plans(requests, candidates, set())


def test_plan_requests_splits_a_popular_entity(spark):
    import random

    rng = random.Random(7)
    candidates = [(1, f"t{t:02d}", rng.choice([0, 10, 500, 2500, 9000])) for t in range(6)]
    candidates += [(2, f"t{t:02d}", rng.choice([10, 500])) for t in range(3)]
    existing = {("li1", "t01"), ("li2", "t03")}
    requests = [
        (i, f"li{i % 4}", 1 if i < 60 else 2, rng.choice([1, 2, 3]), rng.choice([100, 3000, 9000, 20000, 10**6]))
        for i in range(70)
    ]
    req_df = spark.createDataFrame(
        requests, "request_id bigint, line_item_id string, advertiser_id bigint, average_freq_cap bigint, number_of_impression bigint"
    )
    cand_df = spark.createDataFrame(candidates, "advertiser_id bigint, tactic string, user_reach bigint")
    ex_df = spark.createDataFrame(sorted(existing), "line_item_id string, tactic string")
    # Four requests per task deal advertiser 1 to 15 tasks.
    plans = planning.plan_requests(req_df, cand_df, "advertiser_id", ex_df, requests_per_task=4)
    got = sorted(tuple(r) for r in plans.collect())
    assert got == _brute_force_plans(requests, candidates, existing)


def test_long_rankings_are_fetched_in_blocks(spark):
    import random

    rng = random.Random(11)
    candidates = [(1, f"t{t:03d}", rng.choice([0, 1, 2, 5, 40, 300])) for t in range(400)]
    requests = [(i, f"li{i % 3}", 1, 1 + i % 3, rng.choice([0, 1, 300, 4000, 9000, 10**6])) for i in range(40)]
    existing = {("li0", f"t{t:03d}") for t in range(0, 400, 3)}
    req_df = spark.createDataFrame(
        requests, "request_id bigint, line_item_id string, advertiser_id bigint, average_freq_cap bigint, number_of_impression bigint"
    )
    cand_df = spark.createDataFrame(candidates, "advertiser_id bigint, tactic string, user_reach bigint")
    ex_df = spark.createDataFrame(sorted(existing), "line_item_id string, tactic string")
    got = sorted(tuple(r) for r in planning.plan_requests(req_df, cand_df, "advertiser_id", ex_df, requests_per_task=5).collect())
    assert got == _brute_force_plans(requests, candidates, existing)
