"""Versioned Parquet tables for the gold layer.

Plain Parquet has no atomic replace, so a whole table goes to a new folder,
``version-<n>``, and later writes add to it as partitions, ``__load=<n>``.

Tables with a key are stored in Spark's bucketed layout by that key
(``version-<n>-by-<key>-in-<buckets>``).  An upsert writes its batch alone, and
readers keep the newest load's rows of each key.  As equal keys lie in the same
bucket, neither that nor a join on the key shuffles what is stored.  A new
version gets more buckets the more its rows' source files hold, so that each stays
small enough to sort in memory.  Files are compressed with zstd, which halves the
hexadecimal keys that fill most of them.

After Spark's job commit, an optional check runs on the *written* files (a cheap
columnar scan, instead of recomputing the plan), and only then is a
``_COMMITTED`` marker created; loads without one are ignored.  A failed, rejected
or interrupted write leaves the table as it was.  One writer per table is
assumed, as in a scheduled run.  Older versions are left to the storage's own
retention rules.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varzea.operators.relational import task_count
from varzea.session import shuffles_removed

COMMIT_MARKER, SCHEMA_FILE, LOAD = "_COMMITTED", "_SCHEMA", "__load"
_VERSION = re.compile(r"^version-(\d{6})(?:-by-(\w+)-in-(\d+))?$")


class _Version(NamedTuple):
    number: int
    path: str
    key: str | None
    buckets: int


class TableStore:
    """A folder of versioned tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _versions(self, name: str) -> list[_Version]:
        found = filter(None, map(_VERSION.match, self._names(f"{self.root}/{name}")))
        return sorted(_Version(int(m[1]), f"{self.root}/{name}/{m[0]}", m[2], int(m[3] or 0)) for m in found)

    def _loads(self, version: _Version, committed: bool = True) -> list[int]:
        loads = [n for n in self._names(version.path) if n.startswith(LOAD)]
        kept = [n for n in loads if not committed or self._fs.exists(self._Path(f"{version.path}/{n}", COMMIT_MARKER))]
        return sorted(int(n.partition("=")[2]) for n in kept)

    def _current(self, name: str) -> _Version | None:
        return next((v for v in reversed(self._versions(name)) if self._loads(v)), None)

    def _existing(self, name: str) -> _Version:
        version = self._current(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return version

    def _schema(self, version: _Version) -> StructType:
        stream = self._fs.open(self._Path(version.path, SCHEMA_FILE))
        try:
            return StructType.fromJson(json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def _catalog_table(self, version: _Version) -> str:
        """Register a bucketed version with the session's catalog, which alone tells Spark about buckets."""
        table = f"stored_{hashlib.md5(version.path.encode()).hexdigest()}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._schema(version))
        location = version.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {LOAD} INT) USING parquet OPTIONS (compression 'zstd') "
            f"PARTITIONED BY ({LOAD}) CLUSTERED BY (`{version.key}`) INTO {version.buckets} BUCKETS LOCATION '{location}'"
        )
        return table

    def _rows(self, version: _Version, loads: list[int]) -> DataFrame:
        if version.key is None:
            rows = self.spark.read.schema(self._schema(version).add(LOAD, "integer")).parquet(version.path)
        else:
            table = self._catalog_table(version)
            self.spark.catalog.refreshTable(table)
            rows = self.spark.table(table)
        return rows.where(F.col(LOAD).isin(loads))

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table as it is now."""
        version = self._existing(name)
        loads = self._loads(version)
        rows = self._rows(version, loads)
        if version.key is not None and len(loads) > 1:
            age = F.rank().over(Window.partitionBy(version.key).orderBy(F.desc(LOAD)))
            rows = rows.withColumn("__age", age).where("__age = 1").drop("__age")
        return rows.drop(LOAD)

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def history(self, name: str) -> DataFrame:
        """All rows written since the newest whole table, replaced ones included."""
        version = self._existing(name)
        return self._rows(version, self._loads(version)).drop(LOAD)

    def last_written(self, name: str) -> DataFrame:
        """The rows of the newest write alone."""
        version = self._existing(name)
        return self._rows(version, self._loads(version)[-1:]).drop(LOAD)

    def buckets(self, name: str, source: DataFrame) -> int:
        """How many buckets the next upsert into the table is dealt to; a new table gets them by the size of ``source``."""
        version = self._current(name)
        return version.buckets if version and version.buckets else task_count(source)

    def write_count(self, name: str) -> int:
        """How many writes the table consists of, the whole one included."""
        return len(self._loads(self._existing(name)))

    def write(
        self,
        df: DataFrame,
        name: str,
        check: Callable[[DataFrame], None] | None = None,
        key: str | None = None,
        observe: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the whole table ``name`` and return it read back.

        ``check`` receives the written rows and raises to reject them; a
        rejected load is removed (it was made by this call) and never becomes
        visible.  Reading back cuts the lineage, so later steps start from the
        stored files instead of recomputing the plan.  Give a table that will be
        upserted its ``key``; ``buckets`` says how many it has if ``df`` is dealt to them already.  ``observe`` may add measures to the rows just before
        they are written.
        """
        number = max((v.number for v in self._versions(name)), default=0) + 1
        buckets = (buckets or task_count(df)) if key else 0
        path = f"{self.root}/{name}/version-{number:06d}" + (f"-by-{key}-in-{buckets}" if key else "")
        out = self._fs.create(self._Path(path, SCHEMA_FILE))
        out.write(df.schema.json().encode())
        out.close()
        return self._commit(df, name, _Version(number, path, key, buckets), check, observe)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table, which is created when missing; stored files stay as they are."""
        return self._add(df, name, None, None)

    def upsert(
        self, df: DataFrame, name: str, key: str, check: Callable[[DataFrame], None] | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Replace all rows that share a ``key`` with ``df`` by those of ``df``, and add new keys.

        Writes ``df`` alone.  ``check`` sees only these rows.  NULL counts as a key.  A table that
        does not exist yet gets so many ``buckets``.
        """
        return self._add(df, name, key, check, buckets)

    def compact(self, name: str) -> DataFrame:
        """Fold all loads into a new whole table; no row changes.

        The history starts anew, so restart a stopped stream before compacting its state.
        """
        return self.write(self.read(name), name, key=self._existing(name).key)

    def _add(
        self, df: DataFrame, name: str, key: str | None, check: Callable[[DataFrame], None] | None, buckets: int | None = None
    ) -> DataFrame:
        version = self._current(name)
        if version is None:
            return self.write(df, name, check, key, buckets=buckets)
        if version.key != key:  # stored in another layout: rewritten once
            self.write(self.read(name), name, key=key, buckets=buckets)
            version = self._existing(name)
        return self._commit(df, name, version, check)

    def _commit(
        self,
        df: DataFrame,
        name: str,
        version: _Version,
        check: Callable[[DataFrame], None] | None,
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        number = max(self._loads(version, committed=False), default=0) + 1
        path, schema = f"{version.path}/{LOAD}={number}", self._schema(version)
        rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema])
        if version.key is not None:
            rows = rows.withColumn(LOAD, F.lit(number)).repartition(version.buckets, version.key)
        if observe is not None:
            rows = observe(rows)
        with shuffles_removed(rows.sparkSession):
            if version.key is None:
                rows.write.parquet(path, compression="zstd")
            else:
                self._fs.mkdirs(self._Path(path))  # an empty batch writes no file
                rows.write.insertInto(self._catalog_table(version))
        if check is not None:
            try:
                check(self._rows(version, [number]).drop(LOAD))
            except Exception:
                self._fs.delete(self._Path(path), True)
                raise
        self._fs.create(self._Path(path, COMMIT_MARKER)).close()
        return self.read(name)
