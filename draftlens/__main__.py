"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m draftlens draft_trend s3a://bucket/tables s3a://bucket/out/draft_trend
    python -m draftlens --list
"""

from __future__ import annotations

import argparse
import sys

from draftlens import jobs


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="draftlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. draft_trend")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a tables folder and an output folder")
    from draftlens.session import build_session

    spark = build_session(f"draftlens-{args.job}", master=args.master)
    result = getattr(jobs, f"run_{args.job}")(spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
