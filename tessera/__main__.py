"""Run one job from the command line.

    python -m tessera plans.artists.artist_play_leaderboard /path/to/tables --show 20
    python -m tessera streaming.purchases.purchase_batch_kpis /path/to/tables --out /path/kpis

The job is named by its module path inside the package and is called with a
session and the folder of Parquet tables; its result is shown or written as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function inside tessera, e.g. plans.corpus.corpus_vocabulary")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
