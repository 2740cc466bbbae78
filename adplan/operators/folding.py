"""Factors for entities that a fitted model has not seen, from their tactics and without a refit.

With the tactics' factors kept, the model's objective is a small non-negative
least squares problem for each entity. Its sums are aggregated by Spark; what
is left to solve has as many unknowns as the model has factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adplan.operators.candidates import CandidateSettings


def non_negative_solutions(grams: np.ndarray, targets: np.ndarray, tolerance: float = 1e-10, passes: int = 20_000) -> np.ndarray:
    """For each positive definite ``gram`` and ``target``, the x >= 0 with the least x'Gx / 2 - t'x.

    Sets one component after the other to its best value until none moves.
    """
    found = np.zeros_like(targets)
    for _ in range(passes):
        before = found.copy()
        for j in range(targets.shape[1]):
            slope = np.einsum("ij,ij->i", grams[:, j], found) - targets[:, j]
            found[:, j] = np.maximum(found[:, j] - slope / grams[:, j, j], 0)
        if np.abs(found - before).max(initial=0) <= tolerance * np.abs(found).max(initial=1):
            break
    return found


def _sums() -> Column:
    """Sum of the factors' products with each other and of the factors themselves."""
    products = F.flatten(F.transform("factors", lambda x: F.transform("factors", lambda y: x.cast("double") * y)))
    return vector_to_array(Summarizer.sum(array_to_vector(F.concat(products, F.col("factors").cast("array<double>")))))


def fold_in(pairs: DataFrame, tactics: DataFrame, entity_col: str, settings: CandidateSettings) -> DataFrame:
    """``entity_col, factors`` of the entities in ``pairs`` (entity_col, tactic; each rated 1).

    ``tactics`` holds the model's ``tactic`` and ``factors``, and ``settings``
    what it was fitted with. Other tactics are left out; an entity without a
    known one has no row.
    """
    rank = settings.rank
    split = lambda sums: (np.asarray(sums)[..., : rank * rank].reshape(-1, rank, rank), np.asarray(sums)[..., rank * rank :])
    # In implicit models, tactics that an entity lacks count too, as 0, with less weight.
    everywhere, weight = np.zeros((1, rank, rank)), 1.0
    if settings.implicit_prefs:
        everywhere, weight = split(tactics.agg(_sums()).first()[0] or [0.0] * rank * (rank + 1))[0], settings.alpha

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            grams, targets = split(np.stack(rows["sums"]))
            ridge = settings.reg_param * rows["n"].to_numpy()[:, None, None] * np.eye(rank)
            targets = targets * (1 + weight if settings.implicit_prefs else 1)
            factors = non_negative_solutions(everywhere + weight * grams + ridge, targets)
            yield pd.DataFrame({entity_col: rows[entity_col], "factors": list(factors.astype(np.float32))})

    sums = pairs.select(entity_col, "tactic").join(tactics.select("tactic", "factors"), "tactic").groupBy(entity_col).agg(F.count("*").alias("n"), _sums().alias("sums"))
    return sums.mapInPandas(solve, f"{entity_col} {pairs.schema[entity_col].dataType.simpleString()}, factors array<float>")
