"""A folder of named tables with one-step replace and idempotent appends.

Plain Spark file sources give neither atomic overwrite nor exactly-once
appends, and the history jobs need both.  Each table is a sequence of
immutable versions written by Spark's own committers::

    <root>/<table>/v00000003/                 a full version (Parquet by default)
    <root>/<table>/v00000002.link/            a version that is an existing dataset
                                              elsewhere (one text row: its path)
    <root>/<table>/v00000003.appends/batch=<batch>/
                                              batches appended to version 3
    <root>/<table>/v00000003.covers/          for a rewritten version: the earlier append
                                              folders and the batches it took from them

A version or batch counts once its ``_SUCCESS`` marker exists, i.e. after
Spark's job commit.  Readers take the highest committed version plus its
committed batches, so a replace becomes visible in one step and a half-written
batch is never read.  Appends name their batch; writing the same batch again
overwrites it instead of adding a copy, which makes retries safe.  A batch that
lands in an earlier version while that one is being rewritten stays visible: the
new version lists what it covers, and readers add the rest.

With a table format such as Delta Lake or Iceberg on the classpath, the same
jobs can use its atomic overwrite and MERGE; this layout needs only a
Hadoop-compatible file system.  Old versions are kept; the store never deletes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})(\.link)?$")


@dataclass
class TickStore:
    spark: SparkSession
    root: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    # ------------------------------------------------------------ file system

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath))

    def _committed(self, path: str) -> bool:
        fs, hpath = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(hpath))

    def size_bytes(self, path: str) -> int:
        fs, hpath = self._fs(path)
        return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0

    # ------------------------------------------------------------ versions

    def versions(self, name: str) -> list[tuple[int, bool]]:
        """Committed versions of ``name`` as (number, is_link), oldest first."""
        found = []
        for child in self._children(self._path(name)):
            m = _VERSION.match(child)
            if m and self._committed(self._path(name, child)):
                found.append((int(m.group(1)), m.group(2) is not None))
        return sorted(found)

    def current_version(self, name: str) -> int | None:
        versions = self.versions(name)
        return versions[-1][0] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def _version_dir(self, name: str, number: int, link: bool = False) -> str:
        return self._path(name, f"v{number:08d}" + (".link" if link else ""))

    def _base_path(self, name: str, number: int, link: bool) -> str:
        if not link:
            return self._version_dir(name, number)
        row = self.spark.read.text(self._version_dir(name, number, link=True)).head()
        return row[0]

    def _covers(self, name: str, number: int) -> tuple[set[str], set[str]]:
        """The earlier append folders a rewritten version continues, and the batches (``folder/batch=...``) it holds."""
        path = self._version_dir(name, number) + ".covers"
        if not self._committed(path):
            return set(), set()
        rows = {r[0] for r in self.spark.read.text(path).collect()}
        taken = {x for x in rows if "/" in x}
        return rows - taken, taken

    def _visible_batches(self, name: str, number: int) -> dict[str, list[str]]:
        """Committed batches to read beside version ``number``, by their append folder."""
        folders, taken = self._covers(name, number)
        found = {}
        for folder in sorted(folders | {f"v{number:08d}.appends"}):
            fs, markers = self._fs(self._path(name, folder) + "/batch=*/_SUCCESS")
            names = (s.getPath().getParent().getName() for s in fs.globStatus(markers) or [])
            if batches := sorted(b for b in names if f"{folder}/{b}" not in taken):
                found[folder] = batches
        return found

    def batches(self, name: str) -> list[str]:
        """Committed batches appended to the current version of ``name``."""
        number = self.current_version(name)
        if number is None:
            return []
        return sorted(b.removeprefix("batch=") for found in self._visible_batches(name, number).values() for b in found)

    def stored_bytes(self, name: str) -> int:
        """Size of the current version of ``name`` and the batches appended to it, asked for by folder."""
        number = self.current_version(name)
        return self.size_bytes(self.version_path(name)) + self.size_bytes(self._version_dir(name, number) + ".appends")

    # ------------------------------------------------------------ reading

    def _reader(self, schema: T.StructType | None, fmt: str | None = None):
        reader = self.spark.read.format(fmt or self.fmt).options(**self.options)
        return reader.schema(schema) if schema is not None else reader

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of ``name`` with its committed batches.

        A table that does not exist yet reads as empty with ``schema``.
        """
        versions = self.versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        number, link = versions[-1]
        return self._read(name, number, link, self._visible_batches(name, number), schema)

    def _read(
        self, name: str, number: int, link: bool, batches: dict[str, list[str]], schema: T.StructType | None
    ) -> DataFrame:
        base = self._base_path(name, number, link)
        if schema is None:
            schema = self._reader(None, "parquet" if link else None).load(base).schema
        frame = self._reader(schema, "parquet" if link else None).load(base)
        # One scan for all batches of a folder, as its partitions.
        for folder, names in batches.items():
            root = self._path(name, folder)
            appended = self._reader(schema).option("basePath", root).load([f"{root}/{b}" for b in names])
            frame = frame.unionByName(appended.select(*frame.columns))
        return frame

    def read_version(self, name: str, number: int, schema: T.StructType) -> DataFrame:
        """Version ``number`` of ``name`` (without appended batches); empty when
        that version was never committed."""
        path = self._version_dir(name, number)
        if not self._committed(path):
            return self.spark.createDataFrame([], schema)
        return self._reader(schema).load(path)

    def version_path(self, name: str) -> str:
        """Folder of the current version of ``name`` (the dataset itself for a link)."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        number, link = versions[-1]
        return self._base_path(name, number, link)

    def read_batch(self, name: str, batch: str, schema: T.StructType | None = None) -> DataFrame:
        number = self.current_version(name)
        return self._reader(schema).load(self._version_dir(name, number) + f".appends/batch={batch}")

    # ------------------------------------------------------------ writing

    def _writer(self, df: DataFrame, partition_by: tuple[str, ...] = ()):
        writer = df.write.format(self.fmt).options(**self.options).mode("overwrite")
        return writer.partitionBy(*partition_by) if partition_by else writer

    def replace(
        self, name: str, df: DataFrame, version: int | None = None, partition_by: tuple[str, ...] = ()
    ) -> int:
        """Write ``df`` as the next version of ``name`` (or as ``version``, for
        jobs that number versions themselves to make a retry overwrite its own
        earlier attempt).  Readers switch to it when the write commits."""
        number = version if version is not None else (self.current_version(name) or 0) + 1
        self._set_covers(name, number, [])
        self._writer(df, partition_by).save(self._version_dir(name, number))
        return number

    def _set_covers(self, name: str, number: int, rows: list[str]) -> None:
        path = self._version_dir(name, number) + ".covers"
        # An empty list only matters where a rewrite that was stopped left one behind.
        if rows or self._committed(path):
            listed = self.spark.createDataFrame([(x,) for x in rows], "value string")
            listed.coalesce(1).write.mode("overwrite").text(path)

    def rewrite(
        self, name: str, change: Callable[[DataFrame], DataFrame], schema: T.StructType | None = None, once: str | None = None
    ) -> int:
        """Replace ``name`` by ``change`` of its rows, keeping batches that are appended meanwhile.

        One rewrite of a table may run at a time, beside any number of appends.  A change
        named by ``once`` is left out when an earlier call has made it.
        """
        number, link = self.versions(name)[-1]
        folders, taken = self._covers(name, number)
        if once is not None:
            if f"once/{once}" in taken:
                return number
            taken = taken | {f"once/{once}"}
        batches = self._visible_batches(name, number)
        df = change(self._read(name, number, link, batches, schema))
        taken |= {f"{folder}/{b}" for folder, names in batches.items() for b in names}
        self._set_covers(name, number + 1, sorted(folders | taken | {f"v{number:08d}.appends"}))
        self._writer(df).save(self._version_dir(name, number + 1))
        return number + 1

    def changes_made(self, name: str) -> set[str]:
        """Names of the one-time changes that ``rewrite`` has made to ``name``."""
        number = self.current_version(name)
        taken = self._covers(name, number)[1] if number else set()
        return {x.removeprefix("once/") for x in taken if x.startswith("once/")}

    def link(self, name: str, path: str) -> int:
        """Make an existing Parquet dataset the next version of ``name`` without copying it."""
        number = (self.current_version(name) or 0) + 1
        text = self.spark.createDataFrame([(path,)], "value string").coalesce(1)
        text.write.mode("overwrite").text(self._version_dir(name, number, link=True))
        return number

    def append(self, name: str, df: DataFrame, batch: str, partition_by: tuple[str, ...] = ()) -> None:
        """Append ``df`` to ``name`` as batch ``batch``; writing the same batch
        again replaces that batch rather than adding a second copy.  A batch that
        a rewritten version already holds is left as it is."""
        number = self.current_version(name)
        if number is None:
            number = self.replace(name, df.limit(0), partition_by=partition_by)
        if any(x.endswith(f"/batch={batch}") for x in self._covers(name, number)[1]):
            return
        self._writer(df, partition_by).save(self._version_dir(name, number) + f".appends/batch={batch}")
