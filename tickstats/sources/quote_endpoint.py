"""The quote endpoint as a Spark source: one HTTP request per symbol.

``fetch_quotes`` asks for the symbols of a table.  ``QuoteSource`` is the data
source ``quotes``, which asks once when it is read as a batch and round after round
when it is read as a stream.

Requests are spread over tasks (the request itself is per-symbol Python I/O that
no built-in expresses); the number of tasks caps the number of concurrent requests.
Every response is stamped with the client's UTC clock when it arrives.  A failed
request is recorded too, with a NULL body and the error, so a run shows every
symbol it asked for.

Neither is repeatable (each execution asks again), so jobs write the output once
and read that back.
"""

from __future__ import annotations

import datetime
import json
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

RESPONSES = T.StructType([
    T.StructField("requested_symbol", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
])


POLLED = T.StructType([T.StructField("round", T.LongType()), *RESPONSES.fields])

# Executors need no copy of this package: what runs in tasks is shipped with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ask(symbols: Iterable[str], url_template: str, timeout: float) -> Iterator[tuple]:
    """Request one symbol after the other; yields the columns of ``RESPONSES``."""
    for symbol in symbols:
        url = url_template.replace("{symbol}", urllib.parse.quote(str(symbol), safe=""))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                body, error = reply.read().decode("utf-8", errors="replace"), None
        except Exception as exc:
            body, error = None, f"{type(exc).__name__}: {exc}"
        yield symbol, body, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), error


def fetch_quotes(symbols: DataFrame, url_template: str, tasks: int = 8, timeout: float = 10.0) -> DataFrame:
    """Request ``url_template`` (with ``{symbol}`` filled in) for every row of
    ``symbols``; returns ``requested_symbol, payload, fetched_at, error``."""
    columns = RESPONSES.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(_ask(batch["symbol"], url_template, timeout)), columns=columns)

    spread = symbols.select("symbol").where("symbol IS NOT NULL").repartition(tasks)
    return spread.mapInPandas(fetch, RESPONSES)


class _Rounds:
    """Splits a round's requests into tasks and makes them."""

    def __init__(self, options: dict[str, str]) -> None:
        self.symbols = json.loads(options["symbols"])
        self.url_template = options["url_template"]
        self.tasks = int(options.get("tasks", 8))
        self.timeout = float(options.get("timeout", 10))

    def split(self, number: int) -> list[InputPartition]:
        groups = (self.symbols[i :: self.tasks] for i in range(self.tasks))
        return [InputPartition((number, group)) for group in groups if group]

    def ask(self, part: InputPartition) -> Iterator[tuple]:
        number, symbols = part.value
        for answer in _ask(symbols, self.url_template, self.timeout):
            yield number, *answer


class _OneRound(DataSourceReader):
    def __init__(self, rounds: _Rounds) -> None:
        self.rounds = rounds

    def partitions(self) -> list[InputPartition]:
        return self.rounds.split(1)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.rounds.ask(partition)


class _RoundAfterRound(DataSourceStreamReader):
    """Offsets are numbers of rounds; each micro-batch is one round."""

    def __init__(self, rounds: _Rounds, finished: int, last: int | None) -> None:
        self.rounds, self.planned, self.last = rounds, finished, last

    def initialOffset(self) -> dict:
        return {"round": 0}

    def latestOffset(self) -> dict:
        following = self.planned + 1
        return {"round": following if self.last is None else min(following, self.last)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.planned = max(self.planned, end["round"])
        return [part for number in range(start["round"] + 1, end["round"] + 1) for part in self.rounds.split(number)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.rounds.ask(partition)


class QuoteSource(DataSource):
    """The format ``quotes``: ``round, requested_symbol, payload, fetched_at, error`` for every symbol asked.

    Options: ``symbols`` (a JSON list), ``url_template`` (with ``{symbol}``), ``tasks`` (requests at a time, 8)
    and ``timeout`` (seconds, 10).  A stream also takes ``rounds`` (it ends after so many; endless unless
    given) and ``finished`` (rounds that its checkpoint has behind it; Spark does not tell a resumed source).
    """

    @classmethod
    def name(cls) -> str:
        return "quotes"

    def schema(self) -> T.StructType:
        return POLLED

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _OneRound(_Rounds(self.options))

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        last = self.options.get("rounds")
        return _RoundAfterRound(_Rounds(self.options), int(self.options.get("finished", 0)), int(last) if last else None)


def quote_options(spark: SparkSession, symbols: DataFrame, url_template: str) -> dict[str, str]:
    """Register the format ``quotes`` and return its options for the symbols of a universe.

    The universe passes through the driver; it does not grow with the number of ticks.
    """
    spark.dataSource.register(QuoteSource)
    names = symbols.select("symbol").where("symbol IS NOT NULL").distinct().orderBy("symbol").toArrow()
    return {"symbols": json.dumps(names.column("symbol").to_pylist()), "url_template": url_template}
