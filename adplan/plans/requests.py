"""Request jobs: the stored request table, routing, and plans built on stand-in candidates.

The stand-in candidates of a request are all tactics its advertiser has used,
with their reach, in place of learned ones. They exercise routing, exclusion
and the goal cutoff on whole tables without a model fit; the learned
candidates of ``adplan.plans.recommend`` flow through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.operators import history as hist
from adplan.operators import planning
from adplan.operators import reach as rch
from adplan.plans.sqlparts import clean_sql
from adplan.settings import KEYWORD_CATEGORY, checkpoint_dir, output_dir, source_tag
from adplan.sources import read_table, write_table

PLAN_COLUMNS = [
    "request_id",
    "line_item_id",
    "advertiser_id",
    "pos",
    "tactic",
    "impression_provided",
    "cum_impression",
]


def scoped_setups(spark: SparkSession, data_dir: str, kind: str, category: str = KEYWORD_CATEGORY) -> DataFrame:
    """The history scope of a kind: keyword setups of one category, or every segment setup."""
    if kind == "keyword":
        return hist.filter_category(read_table(spark, data_dir, "kw_targeting"), category)
    return read_table(spark, data_dir, "seg_targeting")


def scoped_reach(spark: SparkSession, data_dir: str, kind: str, setups: DataFrame) -> DataFrame:
    """(tactic, user_reach) of a kind over its scope."""
    table = "kw_reach" if kind == "keyword" else "seg_reach"
    return rch.tactic_reach(kind, read_table(spark, data_dir, table), setups)


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, one per request_id, with the default cap and goal applied."""
    return planning.prepare_requests(read_table(spark, data_dir, "plan_requests"))


def routed_requests(spark: SparkSession, data_dir: str, kind: str, setups: DataFrame | None = None) -> DataFrame:
    """Requests with their route for one kind."""
    setups = setups if setups is not None else scoped_setups(spark, data_dir, kind)
    line_items, advertisers = hist.known_entities(setups)
    return planning.route_requests(requests_table(spark, data_dir), line_items, advertisers)


def load_plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the request table: redelivered copies dropped, default cap and goal applied."""
    built = requests_table(spark, data_dir)
    return write_table(built, output_dir(spark, "requests", source_tag(data_dir)))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every request, per kind, to the line item model, the advertiser fallback, or none."""
    parts = [
        routed_requests(spark, data_dir, kind).select("request_id", F.lit(kind).alias("kind"), "route")
        for kind in hist.KINDS
    ]
    return parts[0].unionByName(parts[1])


def stand_in_plans(spark: SparkSession, data_dir: str, kind: str, routes: tuple[str, ...]) -> DataFrame:
    """Plans of one kind for requests on ``routes``, from the advertiser's own tactics with their reach.

    Tactics the requested line item already uses are removed when warm
    requests are included; a cold request's line item has no history in the
    scope, so the removal never touches it and both routes share one pass.
    """
    setups = scoped_setups(spark, data_dir, kind)
    # Requests and tactics in use each feed several branches of the plan;
    # reliable checkpoints derive them from the tables once and cut the
    # lineage there.
    checkpoint_dir(spark)
    requests = routed_requests(spark, data_dir, kind, setups).where(F.col("route").isin(*routes)).checkpoint()
    candidates = (
        hist.interactions(setups, kind, "cold")
        .select("advertiser_id", "tactic")
        .join(scoped_reach(spark, data_dir, kind, setups), "tactic")
    )
    existing = hist.existing_tactics(setups, kind).checkpoint() if "warm" in routes else None
    return planning.plan_requests(requests, candidates, "advertiser_id", existing).select(*PLAN_COLUMNS)


def keyword_plan_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """New line items: advertiser keywords in reach order until the impression goal is met."""
    return stand_in_plans(spark, data_dir, "keyword", ("cold",))


def keyword_plan_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known line items: advertiser keywords they do not use yet, until the goal is met."""
    return stand_in_plans(spark, data_dir, "keyword", ("warm",))


def segment_plan_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """New line items: advertiser segments in reach order until the impression goal is met."""
    return stand_in_plans(spark, data_dir, "segment", ("cold",))


def segment_plan_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known line items: advertiser segments they do not use yet, until the goal is met."""
    return stand_in_plans(spark, data_dir, "segment", ("warm",))


def attainment(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Per routed request of one kind: plan length, impressions planned and whether the goal is met."""
    setups = scoped_setups(spark, data_dir, kind)
    requests = routed_requests(spark, data_dir, kind, setups).where(F.col("route") != "none")
    plans = stand_in_plans(spark, data_dir, kind, ("warm", "cold"))
    totals = plans.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_tactics"), F.max("cum_impression").alias("planned")
    )
    joined = requests.join(totals, "request_id", "left")
    planned = F.coalesce("planned", F.lit(0)).cast("bigint")
    return joined.select(
        "request_id",
        "route",
        "number_of_impression",
        F.coalesce("n_tactics", F.lit(0)).cast("bigint").alias("n_tactics"),
        planned.alias("planned"),
        (planned >= F.col("number_of_impression")).alias("met"),
    )


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword request: how many impressions its plan provides and whether the goal is met."""
    return attainment(spark, data_dir, "keyword")


def segment_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment request: how many impressions its plan provides and whether the goal is met."""
    return attainment(spark, data_dir, "segment")


def request_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind and advertiser: how many requests the line item model, the fallback and nobody answer.

    Shows where the advertiser fallback carries the load and which advertisers
    ask for plans the history cannot give. A null advertiser forms its own group.
    """
    parts = []
    for kind in hist.KINDS:
        routed = routed_requests(spark, data_dir, kind)
        parts.append(
            routed.groupBy("advertiser_id").agg(
                F.count(F.lit(1)).alias("n_requests"),
                F.count_if(F.col("route") == "warm").alias("n_warm"),
                F.count_if(F.col("route") == "cold").alias("n_cold"),
                F.count_if(F.col("route") == "none").alias("n_none"),
            ).select(F.lit(kind).alias("kind"), "advertiser_id", "n_requests", "n_warm", "n_cold", "n_none")
        )
    return parts[0].unionByName(parts[1])


# Reference SQL --------------------------------------------------------------

REQUESTS_SQL = """
SELECT request_id, line_item_id, advertiser_id,
       coalesce(average_freq_cap, 1) AS average_freq_cap,
       coalesce(number_of_impression, 20000) AS number_of_impression,
       requested_at
FROM (SELECT DISTINCT * FROM plan_requests)
"""
LOAD_PLAN_REQUESTS_SQL = REQUESTS_SQL

_SCOPES = {
    "keyword": "(SELECT * FROM kw_targeting WHERE camp_category = 'food')",
    "segment": "seg_targeting",
}


def _routed_sql(kind: str) -> str:
    scope = _SCOPES[kind]
    return f"""
SELECT r.*,
  CASE WHEN r.advertiser_id IS NULL
         OR r.advertiser_id NOT IN (SELECT advertiser_id FROM {scope} WHERE advertiser_id IS NOT NULL) THEN 'none'
       WHEN r.line_item_id NOT IN (SELECT line_item_id FROM {scope}) THEN 'cold'
       ELSE 'warm' END AS route
FROM ({REQUESTS_SQL}) r
"""


ROUTE_REQUESTS_SQL = f"""
SELECT request_id, 'keyword' AS kind, route FROM ({_routed_sql('keyword')})
UNION ALL
SELECT request_id, 'segment' AS kind, route FROM ({_routed_sql('segment')})
"""

_PAIRS_SQL = {
    "keyword": f"""
SELECT DISTINCT line_item_id, advertiser_id, {clean_sql('k')} AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food')
WHERE k IS NOT NULL""",
    "segment": """
SELECT DISTINCT line_item_id, advertiser_id, s AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(segments) AS s FROM seg_targeting) WHERE s IS NOT NULL""",
}

_REACH_SQL = {
    "keyword": f"""
SELECT {clean_sql('keywords')} AS tactic, CAST(coalesce(sum(user_reach), 0) AS BIGINT) AS user_reach
FROM kw_reach
WHERE keywords IN (SELECT k FROM (SELECT unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food'))
GROUP BY 1""",
    "segment": """
SELECT user_segment AS tactic, user_reach FROM (
  SELECT *, row_number() OVER (PARTITION BY user_segment ORDER BY measured_at DESC) AS rn FROM seg_reach
) WHERE rn = 1""",
}


def stand_in_plan_sql(kind: str, route: str) -> str:
    """Reference SQL of a stand-in plan of one kind and route."""
    exclude = (
        f"AND c.tactic NOT IN (SELECT tactic FROM pairs p WHERE p.line_item_id = r.line_item_id)"
        if route == "warm"
        else ""
    )
    return f"""
WITH pairs AS ({_PAIRS_SQL[kind]}),
reach AS ({_REACH_SQL[kind]}),
adv AS (SELECT DISTINCT advertiser_id, tactic FROM pairs WHERE advertiser_id IS NOT NULL),
cand AS (
  SELECT r.request_id, r.line_item_id, r.advertiser_id, r.average_freq_cap, r.number_of_impression,
         c.tactic, reach.user_reach
  FROM ({_routed_sql(kind)}) r
  JOIN adv c ON c.advertiser_id = r.advertiser_id
  JOIN reach ON reach.tactic = c.tactic
  WHERE r.route = '{route}' AND reach.user_reach IS NOT NULL {exclude}
),
ranked AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS pos,
         CAST(user_reach * average_freq_cap AS BIGINT) AS impression_provided,
         CAST(sum(user_reach * average_freq_cap) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cum_impression
  FROM cand
  WINDOW w AS (PARTITION BY request_id ORDER BY user_reach DESC, tactic ASC)
)
SELECT request_id, line_item_id, advertiser_id, pos, tactic, impression_provided, cum_impression
FROM ranked
WHERE cum_impression <= number_of_impression OR cum_impression - impression_provided < number_of_impression
"""


KEYWORD_PLAN_COLD_SQL = stand_in_plan_sql("keyword", "cold")
KEYWORD_PLAN_WARM_SQL = stand_in_plan_sql("keyword", "warm")
SEGMENT_PLAN_COLD_SQL = stand_in_plan_sql("segment", "cold")
SEGMENT_PLAN_WARM_SQL = stand_in_plan_sql("segment", "warm")

def attainment_sql(kind: str) -> str:
    """Reference SQL of the per-request attainment of one kind."""
    return f"""
WITH plans AS (
  SELECT * FROM ({stand_in_plan_sql(kind, 'warm')}) UNION ALL SELECT * FROM ({stand_in_plan_sql(kind, 'cold')})
), totals AS (
  SELECT request_id, count(*) AS n_tactics, max(cum_impression) AS planned FROM plans GROUP BY request_id
)
SELECT r.request_id, r.route, r.number_of_impression,
       CAST(coalesce(t.n_tactics, 0) AS BIGINT) AS n_tactics,
       CAST(coalesce(t.planned, 0) AS BIGINT) AS planned,
       coalesce(t.planned, 0) >= r.number_of_impression AS met
FROM ({_routed_sql(kind)}) r LEFT JOIN totals t USING (request_id)
WHERE r.route <> 'none'
"""


GOAL_ATTAINMENT_SQL = attainment_sql("keyword")
SEGMENT_GOAL_ATTAINMENT_SQL = attainment_sql("segment")
REQUEST_ROUTE_SUMMARY_SQL = f"""
SELECT 'keyword' AS kind, advertiser_id, count(*) AS n_requests,
       count(*) FILTER (WHERE route = 'warm') AS n_warm, count(*) FILTER (WHERE route = 'cold') AS n_cold,
       count(*) FILTER (WHERE route = 'none') AS n_none
FROM ({_routed_sql('keyword')}) GROUP BY advertiser_id
UNION ALL
SELECT 'segment', advertiser_id, count(*), count(*) FILTER (WHERE route = 'warm'),
       count(*) FILTER (WHERE route = 'cold'), count(*) FILTER (WHERE route = 'none')
FROM ({_routed_sql('segment')}) GROUP BY advertiser_id
"""
