"""Reports published to stores with and without file paths come back unchanged."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from tests.conftest import assert_same_rows
from tests.fixtures import history, ts
from tickstats.operators import history as H
from tickstats.plans.report_store import MEASURES, REPORTS, ReportStore, publish, read_reports

# Made-up rows: NULL names, a flat symbol and a NaN price.
ROWS = [
    ("AAA", 1.5, ts("2025-01-01T00:00:00"), "solid"), ("AAA", 0.1, ts("2025-01-01T00:01:00"), "solid"),
    ("AAA", 1e-8, ts("2025-01-01T00:02:00"), "solid"), (None, 2.0, ts("2025-01-01T00:00:00"), None),
    ("flat", 3.0, ts("2025-01-01T00:00:00"), "meme"), ("flat", None, ts("2025-01-01T00:01:00"), "meme"),
    ("odd", float("nan"), ts("2025-01-01T00:00:00"), "meme"),
]


def expected(ticks):
    tables = {"summary": H.symbol_summary(ticks), "ranking": H.price_range(ticks), "category_summary": H.category_summary(ticks), "volatility": H.volatility(ticks)}
    rows = []
    for report, table in tables.items():
        name, measures = REPORTS[report]
        rows += [(report, r[name], *[r[m] if m in measures else None for m in MEASURES]) for r in table.collect()]
    return rows


def named_tables(folder: str) -> type[DataSource]:
    """A format without paths: users name a table, and the source alone knows where it keeps it."""

    class NamedTables(DataSource):
        @classmethod
        def name(cls):
            return "named_tables"

        def _manifest(self):
            return f"{folder}/{self.options['table']}.json"

        def schema(self):
            with open(self._manifest()) as f:
                return json.load(f)["schema"]

        def reader(self, schema):
            return Reader(self._manifest())

        def writer(self, schema, overwrite):
            assert overwrite
            return Writer(self._manifest(), schema.simpleString())

    class Reader(DataSourceReader):
        def __init__(self, manifest):
            self.manifest = manifest

        def read(self, partition):
            with open(self.manifest) as f:
                yield from map(tuple, json.load(f)["rows"])

    class Writer(DataSourceWriter):
        def __init__(self, manifest, schema):
            self.manifest, self.kind = manifest, schema

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = [list(r) for r in rows]
            return message

        def commit(self, messages):
            with open(self.manifest, "w") as f:
                json.dump({"schema": self.kind, "rows": [r for m in messages if m for r in m.rows]}, f)

    return NamedTables


def stores(spark, folder):
    path = lambda: {r: {"path": f"{folder}/{r}"} for r in REPORTS}
    spark.dataSource.register(named_tables(str(folder)))
    return {
        "parquet": ReportStore(spark, "parquet", path()),
        "json": ReportStore(spark, "json", path(), {"compression": "gzip"}),
        "named_tables": ReportStore(spark, "named_tables", {r: {"table": f"report_{r}"} for r in REPORTS}),
    }


@pytest.mark.parametrize("kind", ["parquet", "json", "named_tables"])
def test_reports_come_back(spark, tmp_path, kind):
    store = stores(spark, tmp_path)[kind]
    ticks = history(spark, ROWS)
    for _ in range(2):
        assert_same_rows(publish(store, ticks).collect(), expected(ticks))
    fewer = history(spark, ROWS[3:4])
    assert_same_rows(publish(store, fewer).collect(), expected(fewer))
    assert publish(store, history(spark, [])).collect() == []
    assert read_reports(store).columns == ["report", "name", *MEASURES]
