"""Run one named analysis as a Spark job.

    python -m tablescope monthly_province_corr /data/epidemic --output /data/out/corr
    spark-submit --py-files tablescope.zip tablescope/__main__.py book_word_frequency /data/epidemic --param k=50

Without ``--output`` the first rows are shown; with it the result is written
as Parquet into that new folder. ``--param name=value`` passes keyword
parameters (numbers are read as numbers, anything else as text).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

# Table loaders shared by the analyses; they are not analyses themselves.
LOADERS = {"raw_patients", "raw_weather", "typed_search"}


def analyses() -> dict:
    """Every named analysis: ``name -> fn(spark, data_dir, **params)``."""
    from tablescope.plans import books, customers, export_log, forecast, mart, outbreak, overview, panels, patients, search, stations, streams, triangles, weather

    found = {}
    for module in (books, customers, export_log, forecast, mart, outbreak, overview, panels, patients, search, stations, streams, triangles, weather):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            required = [p for p, v in signature.parameters.items() if v.default is inspect.Parameter.empty]
            returns_table = signature.return_annotation in ("DataFrame", DataFrame)
            if (
                params[:2] == ["spark", "data_dir"]
                and required == ["spark", "data_dir"]
                and returns_table
                and name not in LOADERS
            ):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    registry = analyses()
    parser = argparse.ArgumentParser(prog="tablescope", description="Run one tablescope analysis.")
    parser.add_argument("analysis", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter, name=value")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"tablescope {args.analysis}").getOrCreate()
    result = registry[args.analysis](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
