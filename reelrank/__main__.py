"""Run one job from the command line.

    python -m reelrank popularity.most_rated_movies --data /path/to/tables [--out /path/to/output] [--show 20]

The job is ``<module>.<function>`` inside ``reelrank.plans`` (or
``reelrank.streaming``); its result is written under the output folder
(``--out``, default: the session's warehouse) and the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from reelrank.session import OUTPUT_DIR_CONF, build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank")
    parser.add_argument("job", help="module.function inside reelrank.plans or reelrank.streaming")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output root for written tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    package = "reelrank.streaming" if module_name.startswith("stream") else "reelrank.plans"
    if module_name.startswith("streaming."):
        module_name = module_name.split(".", 1)[1]
    job = getattr(importlib.import_module(f"{package}.{module_name}"), func_name)
    conf = {OUTPUT_DIR_CONF: args.out} if args.out else {}
    spark = build_session(f"reelrank-{func_name}", args.master, conf)
    job(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
