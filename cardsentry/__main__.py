"""Run one job from the command line.

    python -m cardsentry JOB DATA_DIR [--output DIR] [--show N] [--master URL]

The job's result is written as Parquet under the output folder (in
``results/JOB``) and its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from cardsentry import plans
from cardsentry.plans import datasets, evaluation, features, ingest, modeling, quality, risk
from cardsentry.session import OUTPUT_DIR_KEY, build_session, output_path
from cardsentry.sources import sinks

_MODULES = (features, datasets, quality, ingest, evaluation, risk, modeling)


def jobs() -> dict:
    """Public job functions of (spark, data_dir), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and returns in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cardsentry", description=plans.__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="folder for written tables")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.output:
        spark.conf.set(OUTPUT_DIR_KEY, args.output)
    result = available[args.job](spark, args.data_dir)
    path = sinks.publish(result, output_path(spark, f"results/{args.job}"))
    spark.read.parquet(path).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
