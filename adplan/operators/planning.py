"""Turn candidate tactics into plans that meet each request's impression goal.

A plan lists candidates in reach order (reach descending, tactic ascending),
adds up ``impression_provided = user_reach * average_freq_cap`` and stops at
the first tactic that meets or crosses the goal. An exact hit stops there but
keeps following zero-reach rows; a goal out of reach keeps every candidate.

Windows partition by ``request_id``: two requests can share an entity and
differ in cap or goal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adplan.operators.ranking import block_index, rank_candidates, ranking_blocks
from adplan.operators.skew import ROWS_PER_TASK, split_join
from adplan.settings import DEFAULT_FREQ_CAP, DEFAULT_IMPRESSION_GOAL


def prepare_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id, with the default cap (1) and goal (20,000) applied.

    Rows with the same request_id are redelivered copies, equal in every
    column, so a whole-row ``distinct`` (a hash aggregate with map-side partial
    aggregation) drops them.
    """
    return requests.distinct().select(
        "request_id",
        "line_item_id",
        "advertiser_id",
        F.coalesce("average_freq_cap", F.lit(DEFAULT_FREQ_CAP)).cast("bigint").alias("average_freq_cap"),
        F.coalesce("number_of_impression", F.lit(DEFAULT_IMPRESSION_GOAL))
        .cast("bigint")
        .alias("number_of_impression"),
        "requested_at",
    )


def route_requests(
    requests: DataFrame, known_line_items: DataFrame, known_advertisers: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Route each request: ``none`` for a null or unknown advertiser, else ``cold``
    for an unknown line item, else ``warm``.

    The advertiser is checked first and ownership is never checked. The known
    sets are distinct id lists, apart for each value of ``scope``; the joins are
    left joins, so Spark broadcasts them when they are small and shuffles otherwise.
    """
    adv = known_advertisers.select(*scope, "advertiser_id", F.lit(True).alias("_adv_known"))
    li = known_line_items.select(*scope, "line_item_id", F.lit(True).alias("_li_known"))
    routed = requests.join(adv, [*scope, "advertiser_id"], "left").join(li, [*scope, "line_item_id"], "left")
    route = (
        F.when(F.col("_adv_known").isNull(), F.lit("none"))
        .when(F.col("_li_known").isNull(), F.lit("cold"))
        .otherwise(F.lit("warm"))
    )
    return routed.withColumn("route", route).drop("_adv_known", "_li_known")


def cut_at_goal(
    candidates: DataFrame,
    extra_cols: list[str] | None = None,
    group_col: str = "request_id",
    key_cols: list[str] | None = None,
    ties: tuple[str, ...] = ("tactic",),
) -> DataFrame:
    """Order each group's candidates by reach, then by ``ties``, and keep the prefix that meets the goal.

    ``candidates`` holds one row per (group, tactic) with ``user_reach``
    (non-null), ``average_freq_cap`` and ``number_of_impression``. Returns
    ``key_cols`` (by default the request columns), ``extra_cols``, ``pos``
    from 1, ``tactic``, ``impression_provided`` and ``cum_impression``.

    A group holds the candidates of one request, so the window partitions are
    bounded by the candidate count of one entity.
    """
    extra_cols = extra_cols or []
    if key_cols is None:
        key_cols = ["request_id", "line_item_id", "advertiser_id"]
    order = Window.partitionBy(group_col).orderBy(F.col("user_reach").desc(), *ties)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    provided = (F.col("user_reach") * F.col("average_freq_cap")).cast("bigint")
    ranked = (
        candidates.withColumn("impression_provided", provided)
        .withColumn("pos", F.row_number().over(order))
        .withColumn("cum_impression", F.sum("impression_provided").over(running).cast("bigint"))
    )
    before = F.col("cum_impression") - F.col("impression_provided")
    goal = F.col("number_of_impression")
    kept = ranked.where((F.col("cum_impression") <= goal) | (before < goal))
    return kept.select(*key_cols, *extra_cols, "pos", "tactic", "impression_provided", "cum_impression")


def reach_in_use(requests: DataFrame, candidates: DataFrame, entity_col: str, existing: DataFrame, rows_per_task: int) -> DataFrame:
    """``_excluded``: the reach of an entity's candidates that a line item already uses, for each such pair in ``requests``."""
    pair = list(dict.fromkeys(["line_item_id", entity_col]))
    used = requests.select(*pair).distinct().join(existing, "line_item_id")
    reach = candidates.select(entity_col, "tactic", "user_reach")
    return split_join(used, reach, [entity_col, "tactic"], rows_per_task=rows_per_task).groupBy(*pair).agg(F.sum("user_reach").alias("_excluded"))


def plan_requests(
    requests: DataFrame,
    candidates: DataFrame,
    entity_col: str,
    existing: DataFrame | None = None,
    extra_cols: list[str] | None = None,
    requests_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Plans for a batch of requests from a candidate table keyed by ``entity_col``.

    ``candidates`` holds (entity_col, tactic, user_reach, ...); rows with a null
    reach are dropped before ranking. When ``existing`` (line_item_id, tactic)
    is given, tactics the requested line item already uses are removed.

    Candidates are ranked once per entity and kept in blocks with the running
    reach before each. A plan holds only candidates whose running reach before
    them is at most the goal divided by the cap, plus the reach of the
    excluded tactics. The entity's index tells how many blocks that takes, at
    most about twice as many as needed; the request fetches those and the
    exact cutoff runs on their rows. Entities with a negative reach, and
    requests with a cap of 0 or below, take all blocks, since the running
    reach is then not monotone. The requests of a popular entity are dealt to
    several tasks in every join.
    """
    ranked = rank_candidates(candidates, entity_col)
    blocks = ranking_blocks(ranked, entity_col).checkpoint()
    asked = requests.withColumn("_excluded", F.lit(0))
    if existing is not None:
        used = reach_in_use(requests, ranked, entity_col, existing, requests_per_task)
        pair = [c for c in used.columns if c != "_excluded"]
        asked = split_join(requests, used, pair, "left", requests_per_task).fillna(0, "_excluded")
    asked = split_join(asked, block_index(blocks, entity_col), [entity_col], rows_per_task=requests_per_task)
    cap = F.col("average_freq_cap")
    within = F.floor(F.try_divide(F.col("number_of_impression").cast("double"), cap.cast("double")))
    # Null where the running reach can't tell.
    limit = F.when((cap > 0) & (F.col("_least") >= 0), F.col("_excluded") + within)
    asked = asked.withColumn("_limit", limit)
    beyond = F.array_min(F.filter("_starts", lambda s: s["_before"] > F.col("_limit"))["_block"])
    wanted = F.sequence(F.lit(0).cast("bigint"), F.coalesce(beyond, F.col("_blocks")) - 1)
    fetched = asked.select(*requests.columns, "_limit", F.explode(wanted).alias("_block"))
    fetched = split_join(fetched, blocks, [entity_col, "_block"], rows_per_task=requests_per_task)
    fetched = fetched.where(F.col("_limit").isNull() | (F.col("_before") <= F.col("_limit")))
    options = fetched.select(*requests.columns, "_limit", F.inline("_candidates")).where("_limit is null or _reach_before <= _limit")
    if existing is not None:
        options = options.join(existing, ["line_item_id", "tactic"], "left_anti")
    return cut_at_goal(options, extra_cols)
