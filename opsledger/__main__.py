"""Run one job from the command line.

    python -m opsledger JOB DATA_DIR [--out OUT_DIR] [--show N]

Without ``--out`` the job's result is shown; with it the result is written there as
Parquet (replacing an earlier result). Publishing jobs write their own datasets as well.
The Spark session comes from the environment (spark-submit settings or local defaults);
Spark's web UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from opsledger.plans import analytics, kpis, models, publish, report
from opsledger.sources.sinks import replace_table
from opsledger.streaming import reports as streams

MODULES = (kpis, analytics, report, models, publish, streams)


def jobs() -> dict:
    """Every public function of (spark, data_dir, ...) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="opsledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off by default)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"opsledger-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        replace_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
