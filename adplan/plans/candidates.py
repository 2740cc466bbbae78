"""Candidate-model jobs: fit each ALS model once, store what it produces, and serve it.

A fit is stored under ``output_dir/models/<name>/<digest>``. The digest covers
the history's files and the settings, so every history and every setting
keeps its own fit, and a later job or application with the same ones reads it
back. A pointer, written last, marks a fit as complete. Reach is joined when
candidates are read, so new reach needs no new fit.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.functions.split import hash_of
from adplan.operators import history as hist
from adplan.operators.candidates import CandidateSettings, fit_candidates, fit_candidates_by_scope, unserved_entities
from adplan.operators.splits import split_pairs
from adplan.plans.requests import scoped_reach, scoped_setups
from adplan.settings import KEYWORD_CATEGORY, checkpoint_dir, output_dir, source_tag
from adplan.sources import read_table, write_table
from adplan.sources.digests import fingerprint
from adplan.sources.versions import live_version, new_version, publish


def model_name(kind: str, path: str, settings: CandidateSettings) -> str:
    name = f"{kind}_{path}"
    if settings.implicit_prefs:
        name += "_implicit"
    if settings.refit:
        name += "_refit"
    return name


class StoredFit:
    """The stored outputs of one fitted candidate model, read back as DataFrames."""

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str, reach: DataFrame):
        self.spark, self.folder, self.fingerprint, self.reach = spark, folder, fingerprint, reach

    def part(self, name: str) -> DataFrame:
        return self.spark.read.parquet(posixpath.join(self.folder, name))

    @property
    def candidates(self) -> DataFrame:
        """Entity, tactic, score, and the tactic's reach as it is now; null without a reach row."""
        return self.part("candidates").join(self.reach, "tactic", "left").select(*self.part("candidates").columns, "user_reach")

    @property
    def holdout(self) -> DataFrame:
        return self.part("holdout")

    @property
    def factors(self) -> DataFrame:
        return self.part("factors")

    @property
    def metrics(self) -> DataFrame:
        return self.part("metrics")


def candidate_model(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    path: str,
    settings: CandidateSettings = CandidateSettings(),
    category: str = KEYWORD_CATEGORY,
    before: int | None = None,
) -> StoredFit:
    """The stored fit of a candidate model, fitting and storing it first when needed.

    Keyword models learn from the setups of one campaign ``category``. With
    ``before``, a time in microseconds since 1970, only earlier setups count.
    """
    setups = scoped_setups(spark, data_dir, kind, category)
    reach = scoped_reach(spark, data_dir, kind, setups).select("tactic", "user_reach")
    scope = {"kind": kind, "path": path, "category": category if kind == "keyword" else None}
    if before is not None:
        setups = setups.where(F.col("setup_at") < F.timestamp_micros(F.lit(before)))
        scope["before"] = before
    digest = fingerprint(spark, data_dir, "kw_targeting" if kind == "keyword" else "seg_targeting", {**scope, **settings.__dict__})
    root = output_dir(spark, "models", model_name(kind, path, settings), digest)
    stored = live_version(spark, root)
    if stored is None:
        stored = new_version(root)
        fit = fit_candidates(hist.interactions(setups, kind, path), path, settings)
        fit.model.write().save(posixpath.join(stored, "model"))
        entity = hist.ENTITY_COLUMN[path]
        # Each entity's candidates come from one task, so sorting puts them side by side.
        candidates = fit.candidates.sortWithinPartitions(entity)
        for name, part in {"candidates": candidates, "holdout": fit.holdout, "factors": fit.factors, "metrics": fit.metrics}.items():
            part.write.parquet(posixpath.join(stored, name))
        publish(spark, stored)
        fit.release()
    return StoredFit(spark, stored, digest, reach)


def candidate_models(
    spark: SparkSession,
    data_dir: str,
    models: list[tuple[str, str]],
    settings: CandidateSettings = CandidateSettings(),
) -> dict[tuple[str, str], StoredFit]:
    """Stored fits of several independent models, fitted concurrently where needed.

    Each model is its own chain of Spark jobs writing to its own folder, so
    the jobs are submitted from separate threads and share the cluster; small
    stages of one fit no longer leave executors idle while another waits.
    """
    checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        futures = {m: pool.submit(candidate_model, spark, data_dir, m[0], m[1], settings) for m in models}
        return {m: f.result() for m, f in futures.items()}


def candidates_by_category(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """``camp_category``, entity, tactic and score of the keyword candidates of every category.

    The default category has its own model, shared with the other keyword
    jobs; all others are fitted at once, in one pass over the setups, and
    stored like the other fits.
    """
    settings = CandidateSettings()
    digest = fingerprint(spark, data_dir, "kw_targeting", {"path": path, "category": "all others", **settings.__dict__})
    root = output_dir(spark, "models", f"keyword_{path}_by_category", digest)
    stored = live_version(spark, root)
    setups = read_table(spark, data_dir, "kw_targeting")
    if stored is None:
        others = setups.where(F.col("camp_category") != KEYWORD_CATEGORY)
        pairs = hist.interactions(others, "keyword", path, ("camp_category",))
        found = fit_candidates_by_scope(pairs, path, "camp_category", settings)
        stored = new_version(root)
        found.write.parquet(stored)
        publish(spark, stored)
    found = spark.read.parquet(stored)
    own = hist.pair_uses(hist.filter_category(setups, KEYWORD_CATEGORY), "keyword", path)
    if split_pairs(own, path).where(~F.col("is_test")).isEmpty():
        return found
    default = candidate_model(spark, data_dir, "keyword", path, settings).part("candidates")
    return found.unionByName(default.withColumn("camp_category", F.lit(KEYWORD_CATEGORY)))


ALL_MODELS = [(kind, path) for kind in hist.KINDS for path in hist.PATHS]


def keyword_candidates_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 15 keyword candidates per known line item, learned from the food keyword history."""
    return candidate_model(spark, data_dir, "keyword", "warm").candidates


def keyword_candidates_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 15 keyword candidates per advertiser, for line items without history."""
    return candidate_model(spark, data_dir, "keyword", "cold").candidates


def segment_candidates_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 15 segment candidates per known line item, learned from the whole segment history."""
    return candidate_model(spark, data_dir, "segment", "warm").candidates


def segment_candidates_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 15 segment candidates per advertiser, for line items without history."""
    return candidate_model(spark, data_dir, "segment", "cold").candidates


def keyword_candidates_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword candidates per line item from implicit-feedback ALS, which ranks all-ones ratings better."""
    return candidate_model(spark, data_dir, "keyword", "warm", CandidateSettings(implicit_prefs=True)).candidates


def keyword_candidates_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword candidates per line item from a model trained on every pair, none held out."""
    return candidate_model(spark, data_dir, "keyword", "warm", CandidateSettings(refit=True)).candidates


def segment_candidates_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment candidates per line item from implicit feedback, which keeps rare spellings from leading."""
    return candidate_model(spark, data_dir, "segment", "warm", CandidateSettings(implicit_prefs=True)).candidates


def candidate_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line item, the share of its warm candidates that it already uses and a plan must leave out."""
    parts = []
    for kind in hist.KINDS:
        used = hist.interactions(scoped_setups(spark, data_dir, kind), kind, "warm").select("line_item_id", "tactic", F.lit(True).alias("used"))
        candidates = candidate_model(spark, data_dir, kind, "warm").part("candidates")
        counted = candidates.join(used, ["line_item_id", "tactic"], "left").groupBy("line_item_id").agg(
            F.count("*").alias("n_candidates"), F.count("used").alias("n_used")
        )
        parts.append(counted.select(F.lit(kind).alias("kind"), "*", (F.col("n_used") / F.col("n_candidates")).alias("share")))
    return parts[0].unionByName(parts[1])


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the line item by keyword model, one vector per line item and tactic."""
    factors = candidate_model(spark, data_dir, "keyword", "warm").factors
    side = F.when(F.col("side") == "entity", F.lit("line_item")).otherwise(F.col("side"))
    return factors.select(side.alias("side"), "id", "factors")


def als_score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out line item and keyword pairs scored by the fitted model."""
    return candidate_model(spark, data_dir, "keyword", "warm").holdout.select(
        "line_item_id", "tactic", "rating", "score"
    )


def candidate_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out size and RMSE of each of the four candidate models."""
    fits = candidate_models(spark, data_dir, ALL_MODELS)
    parts = [
        fits[(kind, path)].metrics.select(
            F.lit(kind).alias("kind"), F.lit(path).alias("path"), "n_pairs", "n_train", "n_test", "n_scored", "rmse"
        )
        for kind, path in ALL_MODELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entities_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known line items and advertisers the candidate models cannot serve, and why."""
    parts = []
    for kind in hist.KINDS:
        setups = scoped_setups(spark, data_dir, kind)
        for path in hist.PATHS:
            pairs = hist.interactions(setups, kind, path)
            parts.append(
                unserved_entities(setups, pairs, path).select(
                    F.lit(kind).alias("kind"), F.lit(path).alias("path"), "entity", "reason"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Rank and regularisation of the keyword models that tuning compares.
TUNED_SETTINGS = ((10, 0.01), (10, 0.09), (25, 0.01), (25, 0.09))
FOLDS = 3


def ranking_hits(pairs: DataFrame, fold: int, settings: CandidateSettings) -> DataFrame:
    """n_scored and n_hits of one ``fold`` of the ``pairs``, by a model of all the others.

    A pair counts when its line item and its tactic both occur in the other
    folds, and is a hit when its tactic is among the line item's candidates.
    """
    train = pairs.where(F.col("fold") != fold).drop("fold")
    held = pairs.where(F.col("fold") == fold).select("line_item_id", "tactic")
    for side in ("line_item_id", "tactic"):
        held = held.join(train.select(side).distinct(), side, "left_semi")
    if train.isEmpty():
        return held.agg(F.count("*").alias("n_scored"), F.count("*").alias("n_hits"))
    fit = fit_candidates(train, "warm", replace(settings, refit=True))
    found = held.join(fit.candidates.select("line_item_id", "tactic", F.lit(1).alias("hit")), ["line_item_id", "tactic"], "left")
    hits = found.agg(F.count("*").alias("n_scored"), F.count("hit").alias("n_hits")).checkpoint()
    fit.release()
    return hits


def tune_keyword_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settings of the implicit keyword model by cross-validated hit rate, and store the best one's fit.

    Held-out pairs play no part. Ties, and settings without a scored pair, go
    to the larger rank and then to the larger regularisation.
    """
    checkpoint_dir(spark)
    pairs = split_pairs(hist.interactions(scoped_setups(spark, data_dir, "keyword"), "keyword", "warm"), "warm")
    fold = (hash_of("line_item_id", "tactic") % FOLDS).cast("int")
    pairs = pairs.where(~F.col("is_test")).select("line_item_id", "tactic", "rating", fold.alias("fold")).checkpoint()
    options = {o: CandidateSettings(rank=o[0], reg_param=o[1], implicit_prefs=True) for o in TUNED_SETTINGS}
    runs = [(o, fold) for o in options for fold in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=len(options)) as pool:
        hits = list(pool.map(lambda run: ranking_hits(pairs, run[1], options[run[0]]).first(), runs))
    rows = []
    for option in options:
        own = [h for (o, _), h in zip(runs, hits, strict=True) if o == option]
        scored, found = sum(h["n_scored"] for h in own), sum(h["n_hits"] for h in own)
        rows.append((*option, scored, found, found / scored if scored else None))
    best = max(rows, key=lambda r: (r[4] or 0.0, r[0], r[1]))
    if not pairs.isEmpty():
        candidate_model(spark, data_dir, "keyword", "warm", options[best[:2]])
    return spark.createDataFrame(
        [(*r, r is best) for r in rows],
        "rank int, regularisation double, n_scored bigint, n_hits bigint, hit_rate double, chosen boolean",
    )


def _hits(spark: SparkSession, data_dir: str, kind: str, path: str, settings: CandidateSettings) -> DataFrame:
    """n_test, n_hits and hit_rate of one model's candidates over its held-out pairs."""
    entity = hist.ENTITY_COLUMN[path]
    pairs = split_pairs(hist.interactions(scoped_setups(spark, data_dir, kind), kind, path), path)
    trained = pairs.where(~F.col("is_test")).select(entity).distinct()
    held = pairs.where(F.col("is_test")).join(trained, entity, "left_semi").select(entity, "tactic")
    cands = candidate_model(spark, data_dir, kind, path, settings).part("candidates").select(
        entity, "tactic", F.lit(1).alias("_hit")
    )
    scored = held.join(cands, [entity, "tactic"], "left")
    n_hits = F.count_if(F.col("_hit").isNotNull())
    return scored.agg(F.count(F.lit(1)).alias("n_test"), n_hits.alias("n_hits")).select(
        "n_test", "n_hits", F.try_divide(F.col("n_hits").cast("double"), F.col("n_test")).alias("hit_rate")
    )


def candidate_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out pairs whose tactic is among the entity's top candidates, per model.

    Held-out pairs of entities that have a training pair count; a hit is a
    held-out tactic among the entity's stored candidates. Unlike RMSE on
    all-ones ratings, this measures ranking, and it compares the explicit and
    implicit keyword models on the same split.
    """
    variants = [
        ("keyword", "warm", "explicit", CandidateSettings()),
        ("keyword", "warm", "implicit", CandidateSettings(implicit_prefs=True)),
        ("keyword", "cold", "explicit", CandidateSettings()),
        ("segment", "warm", "explicit", CandidateSettings()),
        ("segment", "cold", "explicit", CandidateSettings()),
    ]
    parts = [
        _hits(spark, data_dir, kind, path, settings).select(
            F.lit(kind).alias("kind"), F.lit(path).alias("path"), F.lit(feedback).alias("feedback"), "*"
        )
        for kind, path, feedback, settings in variants
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates of all four models as one table keyed by kind, path and entity text."""
    fits = candidate_models(spark, data_dir, ALL_MODELS)
    parts = [
        fits[(kind, path)].candidates.select(
            F.lit(kind).alias("kind"),
            F.lit(path).alias("path"),
            hist.entity_text(path).alias("entity"),
            "tactic",
            "score",
            "user_reach",
        )
        for kind, path in ALL_MODELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four candidate models once and store all candidates, partitioned by kind and path.

    Also stores the four metrics rows. A rerun replaces the stored table whole.
    """
    tag = source_tag(data_dir)
    stored = write_table(stored_candidates(spark, data_dir), output_dir(spark, "candidates", tag), partition_by=["kind", "path"])
    write_table(candidate_model_metrics(spark, data_dir), output_dir(spark, "candidate_metrics", tag))
    return stored


# Reference SQL --------------------------------------------------------------

ENTITIES_WITHOUT_CANDIDATES_SQL = """
WITH kw AS (SELECT * FROM kw_targeting WHERE camp_category = 'food'),
pairs AS (
  SELECT DISTINCT 'keyword' AS kind, 'warm' AS path, line_item_id AS entity,
         trim(lower(regexp_replace(split_part(k, chr(9), 1), '[^A-Za-z0-9"'']', ' ', 'g')), ' ') AS tactic
  FROM (SELECT line_item_id, unnest(keywords) AS k FROM kw) WHERE k IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'keyword', 'cold', CAST(advertiser_id AS VARCHAR),
         trim(lower(regexp_replace(split_part(k, chr(9), 1), '[^A-Za-z0-9"'']', ' ', 'g')), ' ')
  FROM (SELECT advertiser_id, unnest(keywords) AS k FROM kw WHERE advertiser_id IS NOT NULL) WHERE k IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'segment', 'warm', line_item_id, s
  FROM (SELECT line_item_id, unnest(segments) AS s FROM seg_targeting) WHERE s IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'segment', 'cold', CAST(advertiser_id AS VARCHAR), s
  FROM (SELECT advertiser_id, unnest(segments) AS s FROM seg_targeting WHERE advertiser_id IS NOT NULL)
  WHERE s IS NOT NULL
),
marked AS (
  SELECT *, (('0x' || substr(md5('42|' || entity || '|' || tactic), 1, 8))::BIGINT % 100 >= 80) AS is_test FROM pairs
),
entities AS (
  SELECT DISTINCT 'keyword' AS kind, 'warm' AS path, line_item_id AS entity FROM kw
  UNION ALL SELECT DISTINCT 'keyword', 'cold', CAST(advertiser_id AS VARCHAR) FROM kw WHERE advertiser_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment', 'warm', line_item_id FROM seg_targeting
  UNION ALL SELECT DISTINCT 'segment', 'cold', CAST(advertiser_id AS VARCHAR) FROM seg_targeting
    WHERE advertiser_id IS NOT NULL
),
per_entity AS (
  SELECT kind, path, entity, count(*) FILTER (WHERE NOT is_test) AS n_train FROM marked GROUP BY ALL
)
SELECT e.kind, e.path, e.entity,
       CASE WHEN p.entity IS NULL THEN 'no_pairs' ELSE 'all_held_out' END AS reason
FROM entities e LEFT JOIN per_entity p USING (kind, path, entity)
WHERE p.entity IS NULL OR p.n_train = 0
"""
