"""tickstats: price-tick analytics on Apache Spark.

The library ingests cryptocurrency price quotes (JSON responses of a quote
endpoint and CSV snapshots), keeps an append-only tick history and computes
per-symbol and per-category statistics, tick-to-tick variations, price-range
rankings, volatility, recent-activity views and data-quality reports.

Layout:

* ``tickstats.functions``  column expressions (typing, ordering, formatting)
* ``tickstats.operators``  DataFrame -> DataFrame building blocks
* ``tickstats.sources``    readers for the tick tables, CSV snapshots and quotes
* ``tickstats.plans``      jobs that read a data folder and run a report end to end
* ``tickstats.streaming``  Structured Streaming versions of the history reports
"""

from tickstats.session import build_session

__all__ = ["build_session"]
