"""Command line: run one job over a folder of exports and show or save its result.

    python -m jobledger gross_margin /data/exports --show 20
    python -m jobledger analytic_table /data/exports --out /data/reports/analytic
"""

from __future__ import annotations

import argparse
import inspect

from jobledger import jobs
from jobledger.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jobledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet exports")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
