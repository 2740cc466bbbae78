"""Defaults shared by the jobs, and where jobs keep their outputs."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

#: Campaign category that scopes the keyword models.
KEYWORD_CATEGORY = "food"
#: Candidates kept per entity by the ALS models.
TOP_K = 15
#: ALS settings: factors per side, regularisation, alternating passes.
ALS_RANK = 25
ALS_REG_PARAM = 0.09
ALS_MAX_ITER = 5
#: Blocks of entities and of tactics in an ALS fit. Its starting factors depend on
#: them, so they are settings, not derived from the cluster or the table size.
ALS_ENTITY_BLOCKS = 32
ALS_TACTIC_BLOCKS = 8
#: Seed of the ALS fits and of the stable hash splits.
SEED = 42
#: Share of hash buckets (out of 100) that stay in training.
TRAIN_PERCENT = 80
#: Request defaults: impressions per reached user, and the impression goal.
DEFAULT_FREQ_CAP = 1
DEFAULT_IMPRESSION_GOAL = 20000

#: Session setting that overrides where jobs write their tables and models.
OUTPUT_DIR_CONF = "spark.adplan.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages with reliable checkpoints there, so a lost executor
    never forces a recomputation from the raw tables. A cluster must name the
    folder; only a local session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="adplan-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's stored tables, models and stream progress; the same in every application.

    ``spark.adplan.outputDir`` wins. Otherwise it lies beside the folder that
    Spark makes anew for each application's checkpoints.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = posixpath.join(posixpath.dirname(checkpoint_dir(spark).rstrip("/")), "adplan")
    return posixpath.join(root, *parts)


def source_tag(data_dir: str) -> str:
    """A short name for a data folder, which keeps the outputs of different folders apart."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
