"""Candidate tactics per entity from ALS collaborative filtering.

Each of the four models factorises one interaction table: (line item or
advertiser) x (keyword or segment), every observed pair rated 1. Pairs are
split by a stable hash; the model is fitted on training pairs (or on all of
them with ``refit``) and every entity with factors gets its ``k``
highest-scoring tactics among all tactics with factors, ties by tactic.
Hold-out pairs are scored for the metrics.

Ids are mapped to dense ints with ``adplan.operators.indexing.dense_index``,
which never collects labels to the driver. ALS block counts are settings: the
seeded starting factors depend on them, so the same data gives the same
candidates on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adplan.operators.history import ENTITY_COLUMN, entity_text
from adplan.operators.indexing import dense_index, index_both_sides
from adplan.operators.scoring import top_tactics
from adplan.operators.splits import split_pairs
from adplan.settings import ALS_ENTITY_BLOCKS, ALS_MAX_ITER, ALS_RANK, ALS_REG_PARAM, ALS_TACTIC_BLOCKS, SEED, TOP_K

USER, ITEM = "_user", "_item"


@dataclass(frozen=True)
class CandidateSettings:
    """Settings of a candidate model."""

    k: int = TOP_K
    rank: int = ALS_RANK
    max_iter: int = ALS_MAX_ITER
    reg_param: float = ALS_REG_PARAM
    seed: int = SEED
    implicit_prefs: bool = False
    alpha: float = 1.0
    refit: bool = False
    entity_blocks: int = ALS_ENTITY_BLOCKS
    tactic_blocks: int = ALS_TACTIC_BLOCKS


@dataclass
class CandidateFit:
    """A fitted candidate model and everything derived from it.

    ``candidates``: entity, tactic, score (float).
    ``holdout``: entity, tactic, rating, score of scored held-out pairs.
    ``factors``: side ('entity' or 'tactic'), id, factors.
    ``metrics``: one row of n_pairs, n_train, n_test, n_scored, rmse.
    """

    model: ALSModel
    candidates: DataFrame
    holdout: DataFrame
    factors: DataFrame
    metrics: DataFrame
    persisted: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Unpersist the frames the fit cached; call once its outputs are stored."""
        for df in self.persisted:
            df.unpersist()


#: Alternating passes between reliable checkpoints of the factors, so a lost
#: executor recomputes at most this many passes.
ALS_CHECKPOINT_INTERVAL = 2


def estimator(settings: CandidateSettings) -> ALS:
    """The factorisation of indexed, rated pairs with these settings."""
    return ALS(
        userCol=USER,
        itemCol=ITEM,
        ratingCol="rating",
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        nonnegative=True,
        implicitPrefs=settings.implicit_prefs,
        alpha=settings.alpha,
        coldStartStrategy="drop",
        seed=settings.seed,
        numUserBlocks=settings.entity_blocks,
        numItemBlocks=settings.tactic_blocks,
        checkpointInterval=ALS_CHECKPOINT_INTERVAL,
    )


def fit_candidates(
    pairs: DataFrame,
    path: str,
    settings: CandidateSettings = CandidateSettings(),
) -> CandidateFit:
    """Fit one candidate model on interaction ``pairs`` (entity, tactic, rating)."""
    entity = ENTITY_COLUMN[path]
    marked = split_pairs(pairs, path).persist()
    index = index_both_sides(marked, entity)
    entity_type = dict(marked.dtypes)[entity]
    users = index.where(F.col("side") == "entity").select(
        F.col("key").cast(entity_type).alias(entity), F.col("idx").alias(USER)
    )
    items = index.where(F.col("side") == "tactic").select(F.col("key").alias("tactic"), F.col("idx").alias(ITEM))
    indexed = marked.join(users, entity).join(items, "tactic").persist()
    train = indexed if settings.refit else indexed.where(~F.col("is_test"))
    model = estimator(settings).fit(train.select(USER, ITEM, "rating"))

    entities = model.userFactors.withColumnRenamed("id", USER).join(users, USER).select(entity, F.col("features").alias("factors"))
    tactics = model.itemFactors.withColumnRenamed("id", ITEM).join(items, ITEM).select("tactic", F.col("features").alias("factors"))
    candidates = top_tactics(entities, tactics, entity, settings.k)

    test = indexed.where(F.col("is_test"))
    holdout = (
        model.transform(test.select(entity, "tactic", USER, ITEM, "rating"))
        .select(entity, "tactic", "rating", F.col("prediction").cast("float").alias("score"))
    )

    factors = entities.select(F.lit("entity").alias("side"), F.col(entity).cast("string").alias("id"), "factors").unionByName(
        tactics.select(F.lit("tactic").alias("side"), F.col("tactic").alias("id"), "factors")
    )

    metrics = holdout_metrics(marked, holdout)
    return CandidateFit(model, candidates, holdout, factors, metrics, (marked, indexed))


def fit_candidates_by_scope(pairs: DataFrame, path: str, scope: str, settings: CandidateSettings = CandidateSettings()) -> DataFrame:
    """``scope, entity, tactic, score``: the candidates of every value of ``scope``, from one explicit fit.

    ``pairs`` holds ``scope``, entity, tactic and rating. Entities and tactics
    count apart in each scope, so no pair connects two scopes and none learns
    from another.
    """
    entity = ENTITY_COLUMN[path]
    marked = split_pairs(pairs, path)
    train = marked if settings.refit else marked.where(~F.col("is_test"))
    train = train.select(F.col(scope).alias("scope"), F.col(entity).alias("entity"), "tactic", "rating").persist()
    if train.isEmpty():
        train.unpersist()
        return pairs.select(scope, entity, "tactic", F.lit(0).cast("float").alias("score")).limit(0)
    # An id is written out with its scope once, not in every pair.
    counts = [
        train.groupBy("scope", F.col(side).alias("id")).agg(F.count("*").alias("weight"))
        .select(F.lit(side).alias("side"), F.to_json(F.struct("scope", "id")).alias("key"), "weight")
        for side in ("entity", "tactic")
    ]
    index = dense_index(counts[0].unionByName(counts[1]), "key", "weight", group_col="side").checkpoint()
    kind = pairs.schema[entity].dataType.simpleString()
    known = lambda key, type_: F.from_json(key, f"scope string, id {type_}")
    sides = {
        side: index.where(F.col("side") == side).select("key", known("key", type_).alias("known"), F.col("idx").alias(column))
        for side, column, type_ in (("entity", USER, kind), ("tactic", ITEM, "string"))
    }
    indexed = train
    for side, column in (("entity", USER), ("tactic", ITEM)):
        indexed = indexed.join(sides[side].select("known.scope", F.col("known.id").alias(side), column), ["scope", side])
    model = estimator(settings).fit(indexed.select(USER, ITEM, "rating"))
    train.unpersist()
    entities = model.userFactors.withColumnRenamed("id", USER).join(sides["entity"], USER).select("known.scope", F.col("key").alias("entity"), F.col("features").alias("factors"))
    tactics = model.itemFactors.withColumnRenamed("id", ITEM).join(sides["tactic"], ITEM).select("known.scope", F.col("known.id").alias("tactic"), F.col("features").alias("factors"))
    top = top_tactics(entities, tactics, "entity", settings.k, "scope")
    return top.withColumn("key", known("entity", kind)).select(F.col("key.scope").alias(scope), F.col("key.id").alias(entity), "tactic", "score")


def holdout_metrics(marked: DataFrame, holdout: DataFrame) -> DataFrame:
    """Pair counts and hold-out RMSE in one aggregate over pairs and scored pairs.

    n_pairs, n_train and n_test count the marked pairs; n_scored counts the
    held-out pairs the model could score; rmse is null when none could be.
    """
    no_double = F.lit(None).cast("double")
    pair_rows = marked.select(
        F.lit(1).alias("_pair"), F.col("is_test").alias("_test"), no_double.alias("_sq"), F.lit(0).alias("_scored")
    )
    err = F.col("rating") - F.col("score")
    scored_rows = holdout.select(
        F.lit(0).alias("_pair"), F.lit(None).cast("boolean").alias("_test"), (err * err).alias("_sq"),
        F.lit(1).alias("_scored"),
    )
    return pair_rows.unionByName(scored_rows).agg(
        F.sum("_pair").cast("bigint").alias("n_pairs"),
        F.count_if((F.col("_pair") == 1) & ~F.col("_test")).alias("n_train"),
        F.count_if((F.col("_pair") == 1) & F.col("_test")).alias("n_test"),
        F.sum("_scored").cast("bigint").alias("n_scored"),
        F.sqrt(F.avg("_sq")).alias("rmse"),
    )


def unserved_entities(scope: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Entities of a history scope without a training pair, and why.

    ``no_pairs``: the entity has no pair at all; ``all_held_out``: every pair
    of it is held out. Returns entity (text) and reason.
    """
    entity = ENTITY_COLUMN[path]
    entities = scope.select(entity)
    if path == "cold":
        entities = entities.where(F.col(entity).isNotNull())
    entities = entities.distinct().select(entity_text(path).alias("entity"))
    marked = split_pairs(pairs, path)
    per_entity = marked.groupBy(entity_text(path).alias("entity")).agg(
        F.count_if(~F.col("is_test")).alias("_n_train")
    )
    joined = entities.join(per_entity, "entity", "left")
    reason = F.when(F.col("_n_train").isNull(), F.lit("no_pairs")).when(
        F.col("_n_train") == 0, F.lit("all_held_out")
    )
    return joined.select("entity", reason.alias("reason")).where(F.col("reason").isNotNull())
