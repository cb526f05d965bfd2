"""Run one job from the command line: ``python -m lantern JOB ROOT [--out PATH] [--show N]``.

``JOB`` is a job name from :mod:`lantern.plans` (such as ``monthly_summary``
or ``gated_summary_load``) and ``ROOT`` the folder holding the raw tables.
Quality gates raise when they do not pass, so the process exits non-zero and
a scheduler stops the runs that depend on it. ``--out`` writes the result as
Parquet; ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lantern.plans import documents, sensors, warehouse

MODULES = (warehouse, documents, sensors)


def jobs() -> dict:
    """Every public ``job(spark, root, ...)`` function of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lantern", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lantern-{args.job}").getOrCreate()
    fn = jobs()[args.job]
    kwargs = {"raise_on_failure": True} if "raise_on_failure" in inspect.signature(fn).parameters else {}
    try:
        result = fn(spark, args.root, **kwargs)
    except warehouse.GateFailed as failed:
        print(f"gate failed: {failed}", file=sys.stderr)
        return 2
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
