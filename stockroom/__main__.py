"""Run one job from the command line.

    python -m stockroom <job> <bronze_dir> [--out <folder>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m stockroom --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from stockroom import runs
from stockroom.session import build_session


def jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(runs, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == runs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockroom", description="Run a stockroom job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("bronze_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs().items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in jobs() or not args.bronze_dir:
        parser.error("give a job from --list and the bronze folder")
    spark = build_session(f"stockroom-{args.job}")
    result = jobs()[args.job](spark, args.bronze_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
