"""Command-line runner.

    python -m careflow daily-refresh --source DIR --lake DIR [--run-ts ...] [--as-of ...]
    python -m careflow query NAME --source DIR [--show N | --out DIR]
    python -m careflow list

`daily-refresh` runs the nightly sequence into a lake folder (rerun it to finish a stopped run);
`query` runs one query and shows its first rows or writes it as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from careflow import api
from careflow.config import RunParams
from careflow.plans import jobs
from careflow.session import build_session


def query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(api, inspect.isfunction)
                  if fn.__module__ == api.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="careflow")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh")
    daily.add_argument("--source", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-ts", default="2025-05-01T00:00:00")
    daily.add_argument("--as-of", default="2025-04-30")
    query = sub.add_parser("query")
    query.add_argument("name", choices=query_names())
    query.add_argument("--source", required=True)
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return
    spark = build_session(args.master)
    if args.command == "daily-refresh":
        params = RunParams(run_ts=dt.datetime.fromisoformat(args.run_ts),
                           as_of=dt.date.fromisoformat(args.as_of))
        jobs.daily_refresh(spark, args.source, args.lake, params).show(50, truncate=False)
    else:
        df = getattr(api, args.name)(spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
