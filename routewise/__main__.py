"""Run one archive job from the command line.

    python -m routewise list
    python -m routewise <job> <data_dir> <out_dir> [--format parquet|csv]

``data_dir`` holds the archive tables as ``<table>.parquet``; the job's
result is written to ``out_dir``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from routewise.jobs import catalogue, describe
from routewise.session import build_session
from routewise.sources import files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="routewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, for local runs")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.job == "list":
        for name in jobs:
            print(f"{name}: {describe(name)}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.out_dir:
        parser.error("give a job from 'list', a data folder and an output folder")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.format == "csv":
        nested = [f.name for f in result.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
        if nested:
            parser.error(f"{args.job} has nested columns ({', '.join(nested)}); write it as parquet")
        files.write_csv(result, args.out_dir, mode="errorifexists")
    else:
        files.write_table(result, args.out_dir, mode="errorifexists")
    return 0


if __name__ == "__main__":
    sys.exit(main())
