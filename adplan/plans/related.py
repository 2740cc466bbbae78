"""Tactics that line items use together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.operators import history as hist
from adplan.plans.history import FOOD_KEYWORD_USES_SQL, SEGMENT_USES_SQL
from adplan.plans.requests import scoped_setups
from adplan.settings import TOP_K, checkpoint_dir


def likelihood_ratio(n_both: Column, a: Column, b: Column, n: Column) -> Column:
    """Twice the log-likelihood ratio of two tactics' joint use against independent use; equal for (a, b) and (b, a)."""

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    one = part(a - n_both, a * (n - b) / n) + part(b - n_both, b * (n - a) / n)
    return 2 * (part(n_both, a * b / n) + part(n - a - b + n_both, (n - a) * (n - b) / n) + one)


def related(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``tactic, pos, related, n_both, score``: up to ``k`` tactics that go with each one, by likelihood ratio.

    ``pairs`` holds distinct (line_item_id, tactic). Each line item's tactics
    are paired once, in order, and pairs are counted before they are shuffled.
    """
    pairs = pairs.select("line_item_id", "tactic").checkpoint()
    n = pairs.select("line_item_id").distinct().count()
    uses = pairs.groupBy("tactic").agg(F.count("*").cast("double").alias("uses"))
    other = pairs.withColumnRenamed("tactic", "related")
    both = pairs.join(other, "line_item_id").where("tactic < related").groupBy("tactic", "related").agg(F.count("*").alias("n_both"))
    both = both.join(uses.withColumnRenamed("uses", "a"), "tactic").join(uses.select(F.col("tactic").alias("related"), F.col("uses").alias("b")), "related")
    total = F.lit(float(n))
    both = both.where(F.col("n_both") * total > F.col("a") * F.col("b"))
    both = both.select("tactic", "related", "n_both", likelihood_ratio(F.col("n_both"), F.col("a"), F.col("b"), total).alias("score"))
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("tactic"), F.col(y).alias("related"), "n_both", "score") for x, y in (("tactic", "related"), ("related", "tactic"))]))
    pos = F.row_number().over(Window.partitionBy("tactic").orderBy(F.desc("score"), "related"))
    return both.select(ways.alias("way")).select("way.*").withColumn("pos", pos).where(F.col("pos") <= k).select("tactic", "pos", "related", "n_both", "score")


def related_tactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each food keyword and each segment, the tactics that line items use with it more often than chance."""
    checkpoint_dir(spark)
    parts = [
        related(hist.interactions(scoped_setups(spark, data_dir, kind), kind, "warm")).select(F.lit(kind).alias("kind"), "*")
        for kind in hist.KINDS
    ]
    return parts[0].unionByName(parts[1])


# Reference SQL --------------------------------------------------------------


def _related_sql(kind: str, uses: str) -> str:
    part = lambda n, e: f"CASE WHEN {n} > 0 THEN {n} * ln({n} / ({e})) ELSE 0 END"
    score = (
        f"2 * ({part('n_both', 'a * b / n')} + {part('(n - a - b + n_both)', '(n - a) * (n - b) / n')}"
        f" + ({part('(a - n_both)', 'a * (n - b) / n')} + {part('(b - n_both)', 'b * (n - a) / n')}))"
    )
    return f"""
SELECT '{kind}' AS kind, tactic, CAST(row_number() OVER (PARTITION BY tactic ORDER BY score DESC, related) AS INTEGER) AS pos,
       related, n_both, score
FROM (
  WITH pairs AS (SELECT DISTINCT line_item_id, tactic FROM ({uses})),
  uses AS (SELECT tactic, count(*)::DOUBLE AS uses FROM pairs GROUP BY 1),
  both_used AS (
    SELECT p.tactic, q.tactic AS related, count(*) AS n_both
    FROM pairs p JOIN pairs q ON p.line_item_id = q.line_item_id AND p.tactic <> q.tactic GROUP BY 1, 2
  ),
  counted AS (
    SELECT t.*, x.uses AS a, y.uses AS b, (SELECT count(DISTINCT line_item_id)::DOUBLE FROM pairs) AS n
    FROM both_used t JOIN uses x ON x.tactic = t.tactic JOIN uses y ON y.tactic = t.related
  )
  SELECT tactic, related, n_both, {score} AS score FROM counted WHERE n_both * n > a * b
)
QUALIFY pos <= {TOP_K}"""


RELATED_TACTICS_SQL = f"{_related_sql('keyword', FOOD_KEYWORD_USES_SQL)} UNION ALL {_related_sql('segment', SEGMENT_USES_SQL)}"
