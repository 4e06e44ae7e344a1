"""Run one tickstats job from the command line (for spark-submit or python -m).

    python -m tickstats volatility /data/ticks --output /data/reports/volatility
    spark-submit --py-files tickstats.zip -m tickstats refresh_reports /data/ticks

The job reads the data folder's tables (``<table>.parquet``); with
``--output`` the result is written as Parquet, otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse
import inspect

from tickstats.plans import (
    alerts,
    behaviour,
    collect,
    corrections,
    display_views,
    history_reports,
    ingest,
    maintenance,
    market_views,
    merges,
    publish,
    quote_reports,
    snapshot_reports,
    streams,
)
from tickstats.session import build_session

MODULES = (
    history_reports, quote_reports, snapshot_reports, display_views, ingest, maintenance,
    merges, publish, streams, alerts, behaviour, collect, market_views, corrections,
)


def jobs() -> dict:
    """Every public job of the plans modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tickstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
