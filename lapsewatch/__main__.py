"""Command line: run one job over a data folder and print or save its result.

    python -m lapsewatch list
    python -m lapsewatch run segment_churn_summary /data/churn [--as-of 1998-12-31] [--save out/]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lapsewatch import jobs

# Jobs a user can run by name: every public function of ``lapsewatch.jobs``
# taking (spark, base, ...).
JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lapsewatch")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOB_NAMES)
    run.add_argument("data", help="folder holding the input tables")
    run.add_argument("--as-of", help="report date (yyyy-mm-dd) for jobs that take one")
    run.add_argument("--save", help="write the result as Parquet to this folder instead of printing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(JOB_NAMES))
        return 0
    from lapsewatch.session import build_session
    spark = build_session(master=args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.data, **kwargs)
    if args.save:
        df.write.mode("overwrite").parquet(args.save)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
