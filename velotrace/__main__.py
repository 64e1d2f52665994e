"""Command line: ``python -m velotrace <job> <tables_dir> <out_dir>``.

Runs one job of ``velotrace.jobs`` over the Parquet tables in ``tables_dir`` and
writes its result as Parquet to ``out_dir`` (replacing it). ``--list`` prints the
job names.
"""

from __future__ import annotations

import argparse
import inspect

from velotrace import jobs
from velotrace.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main() -> None:
    parser = argparse.ArgumentParser(prog="velotrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit on a cluster")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir or not args.out_dir:
        parser.error("give a job name from --list, a tables folder and an output folder")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
