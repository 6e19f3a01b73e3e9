"""Run one job: ``python -m campuslake <job> <extract folder> [--as-of TS] [--out FOLDER]``.

Without ``--out`` the first rows are shown; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from campuslake.jobs import JOBS
from campuslake.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="campuslake")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="extract folder with one <table>.parquet per input")
    parser.add_argument("--as-of", help="reporting moment, e.g. 2025-11-12 12:00:00")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(f"campuslake {args.job}")
    job = JOBS[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    df = job(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
