"""Run one named job from the command line.

    python -m burstline recording_stats /data/feeds --show 20
    python -m burstline backfill_all_outputs /data/feeds --master local[8]

Jobs are the functions of ``burstline.plans`` that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from burstline.config import build_session
from burstline.plans import activity, daily, flow, messages, reports, service, streams, study

MODULES = (service, reports, messages, streams, activity, daily, flow, study)


def jobs() -> dict[str, object]:
    """Every public plan function taking ``(spark, folder)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "folder"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m burstline", description="Run a burstline job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the stored tables (<table>.parquet)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows instead of the count")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
