"""Run a named query from the command line.

    python -m meteoscope QUERY DATA_DIR [--out PATH] [--format parquet] [--show 20]

Without ``--out`` the first rows are printed; with it the whole result is
written (overwriting PATH) in the chosen format.
"""

from __future__ import annotations

import argparse

from meteoscope.plans.catalog import QUERIES
from meteoscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteoscope", description="Run a named query.")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    df = QUERIES[args.query](spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
