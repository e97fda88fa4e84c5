"""Run one job from the command line (also under ``spark-submit``).

    python -m fundweave fundweave.plans.crm:build_contact_mart /data/crm --out /data/out/donors

The job is named by module and function; it is called with the session and the base
folder of raw tables.  With ``--out`` the result is written there as Parquet (the folder
must not exist yet); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from fundweave.session import build_session


def load_job(target: str):
    module_name, _, function_name = target.partition(":")
    if not function_name:
        raise SystemExit("name the job as module:function")
    return getattr(importlib.import_module(module_name), function_name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fundweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function taking (spark, base_dir)")
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"fundweave {args.job}")
    result = load_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
