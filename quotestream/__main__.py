"""Run one quotestream job from the command line.

    python -m quotestream <job> <data_dir> [--out PATH] [--show N] [--master URL]

``data_dir`` is a warehouse folder of stored tables.  With ``--out`` the result is
written there as Parquet; otherwise ``--show`` rows are printed.  ``python -m
quotestream --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from quotestream.plans import history, ingest, loads, polling, quotes, responses, streams, topic, views
from quotestream.session import build_session

_MODULES = (quotes, topic, responses, history, streams, views, ingest, polling, loads)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir)`` of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quotestream")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(args.master, app_name=f"quotestream-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
