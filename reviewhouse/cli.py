"""Run one job from the command line (``spark-submit -m reviewhouse.cli`` or ``python -m``).

    python -m reviewhouse.cli product_summary --data /data/reviews --merchant my-shop --out /out/summary
    python -m reviewhouse.cli ingest_bronze --data /data/reviews --mode merge --out /out/reviews

Without ``--out`` the first rows are printed.  The session comes from the
submitting environment (master, checkpoint folder, cluster settings).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reviewhouse import jobs

JOBS = {
    name: fn for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="reviewhouse", description="Run one review-analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the landed and stored tables")
    parser.add_argument("--merchant", help="shop under study (default: the shop with most stored reviews)")
    parser.add_argument("--mode", choices=["merge", "replace", "append"], help="write mode for loading jobs")
    parser.add_argument("--store", help="folder of a lasting store, for jobs that go on from the last run")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    return parser.parse_args(argv)


def job_kwargs(fn, args: argparse.Namespace) -> dict:
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.merchant is not None and "merchant_id" in params:
        kwargs["merchant_id"] = args.merchant
    if args.mode is not None and "mode" in params:
        kwargs["mode"] = args.mode
    if args.store is not None and "store_dir" in params:
        kwargs["store_dir"] = args.store
    return kwargs


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"reviewhouse-{args.job}").getOrCreate()
    fn = JOBS[args.job]
    result = fn(spark, args.data, **job_kwargs(fn, args))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
