"""Command line: run one job over a folder of input tables.

    python -m weekcast list
    python -m weekcast run JOB --data DIR [--out DIR] [--master local[8]]

Jobs that publish tables (ingest, features, forecasts, models) write them
under ``--out``; for the others ``--out`` receives the job's result as
Parquet, and without it the first rows are printed. The session's
``spark.checkpoint.dir`` must name a folder every executor can reach when
running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from weekcast.plans import ensembles, experiments, explanations, features, ingest, loads, outcomes, reports, saved_models, training, upkeep
from weekcast.session import build_session


def jobs() -> dict:
    """Every job that takes (spark, data_dir), by name."""
    out = {}
    for module in (ingest, features, reports, saved_models, training, experiments, explanations, ensembles, loads, outcomes, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                out[name] = fn
    out["recursive_forecast"] = out.pop("recursive_forecast_fixed")
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="weekcast")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="output folder")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m weekcast list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    fn = table[args.job]
    if args.job == "train_and_forecast" and args.out:
        result = training.train_and_forecast_run(spark, args.data, args.out)
    elif args.out and "out_dir" in inspect.signature(fn).parameters:
        result = fn(spark, args.data, out_dir=args.out)
    else:
        result = fn(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return 0
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
