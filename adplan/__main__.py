"""Run one job by name: ``python -m adplan JOB DATA_DIR [--show N] [--output PATH]``.

The job reads its tables from DATA_DIR. With ``--output`` the result is also
written there as Parquet (replacing what is there); ``--show`` prints rows.
Session settings come from the usual Spark configuration (``spark-submit
--conf``, ``spark-defaults.conf``); set ``spark.checkpoint.dir`` to a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name."""
    from adplan.plans import backtest, campaigns, candidates, delivery, features, history, keywords, reach, recommend, related, requests, spelling
    from adplan.streaming import jobs as streams

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (keywords, history, reach, requests, features, delivery, candidates, recommend, campaigns, related, spelling, backtest, streams):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", None) == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="adplan", description="Run one planning job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"adplan-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
