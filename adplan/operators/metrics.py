"""Hold-out metrics as plain aggregates, defined on empty inputs as well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "y", prediction: str = "raw_prediction") -> DataFrame:
    """n_test, mse and mse_x100 of unrounded predictions; null errors when there are no rows."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse")).withColumn(
        "mse_x100", F.col("mse") * 100
    )


def classification_metrics(scored: DataFrame, label: str = "y", prediction: str = "prediction") -> DataFrame:
    """n_test, accuracy (a percentage), precision and recall of class 1.

    Precision is 0 when nothing is predicted 1, recall is 0 when no label is 1;
    all three are null when there are no rows.
    """
    y, p = F.col(label), F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((y == p).cast("double")).alias("_acc"),
        F.count_if((p == 1.0) & (y == 1.0)).alias("_tp"),
        F.count_if((p == 1.0) & (y != 1.0)).alias("_fp"),
        F.count_if((p != 1.0) & (y == 1.0)).alias("_fn"),
    )
    empty = F.col("n_test") == 0
    tp = F.col("_tp").cast("double")
    return agg.select(
        "n_test",
        (F.col("_acc") * 100).alias("accuracy"),
        F.when(empty, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.try_divide(tp, F.col("_tp") + F.col("_fp")), F.lit(0.0)))
        .alias("precision"),
        F.when(empty, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.try_divide(tp, F.col("_tp") + F.col("_fn")), F.lit(0.0)))
        .alias("recall"),
    )
