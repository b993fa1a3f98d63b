"""Writers: period-partitioned snapshots, key-checked tables and versioned tables.

Plain Parquet has no MERGE, and overwriting a path while reading it is unsafe, so
every rewrite goes to a new folder that is published once complete.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.quality import KeyViolation
from dimforge.sources import storage

#: Keys that one task checks, about.
KEYS_PER_TASK = 1_000_000


class UnfinishedPeriod(RuntimeError):
    """Raised instead of treating a period whose write never ended as if it held no rows."""


class Buckets(NamedTuple):
    """How rows are dealt out to files: into ``count`` buckets by the hash of ``keys``.

    Folders written with equal buckets are joined and grouped by these keys file by file, without an exchange.
    """

    count: int
    keys: tuple[str, ...]


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), buckets: Buckets | None = None) -> None:
    """Write ``df`` to a new folder, in ``buckets`` if they are given."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    if buckets is None:
        writer.parquet(path)
        return
    # Spark writes buckets for tables only.  Dropping this one leaves its files, because they have a path of their own.
    name = f"dimforge_written_{uuid.uuid4().hex}"
    try:
        writer.bucketBy(buckets.count, *buckets.keys).format("parquet").option("path", path).saveAsTable(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, buckets: Buckets) -> DataFrame:
    """A folder of rows that ``write_parquet`` wrote in the same ``buckets``."""
    name = f"dimforge_read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(f'`{k}`' for k in buckets.keys)}) "
              f"INTO {buckets.count} BUCKETS LOCATION '{place}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def write_snapshot(df: DataFrame, path: str, period_col: str, keys: Sequence[str], period=None, keys_checked: bool = False,
                   buckets: Buckets | None = None) -> bool:
    """Add (or replace) periods in a period-partitioned table, refusing NULL and repeated keys.

    The rows are staged, checked and then renamed into place, so a new period is written once and appears whole.
    A period that exists is overwritten from the staged rows.  Given a ``period``, exactly that one is replaced, also by
    no rows at all; otherwise the periods present in ``df`` are.  All other periods stay as they are.
    ``keys_checked`` says that the plan of ``df`` itself fails on a bad key, as the cumulative steps do.  New periods are written in
    ``buckets``, if given; returns whether all periods were new.
    """
    spark, all_new = df.sparkSession, True
    parent, name = posixpath.split(path.rstrip("/"))
    staging = posixpath.join(parent, f"staging-{name}-{uuid.uuid4().hex}")
    try:
        if period is None:
            write_parquet(df, staging, [period_col], buckets)
        else:
            write_parquet(df.drop(period_col), posixpath.join(staging, f"{period_col}={period}"), buckets=buckets)
        if not keys_checked:
            check_keys(spark, staging, [*keys, period_col], name)
        for part in storage.list_subdirs(spark, staging):
            staged, target = posixpath.join(staging, part), posixpath.join(path, part)
            if storage.exists(spark, target):
                spark.read.schema(df.drop(period_col).schema).parquet(staged).write.mode("overwrite").parquet(target)
                all_new = False
            else:
                storage.mark_finished(spark, staged)
                storage.rename(spark, staged, target)
        return all_new
    finally:
        storage.remove_own(spark, staging)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether the write of a folder ran to its end."""
    return storage.exists(spark, posixpath.join(path, "_SUCCESS"))


def read_partition(spark: SparkSession, path: str, period_col: str, value, schema=None, buckets: Buckets | None = None) -> DataFrame:
    """One period of a table written period by period, with the period column restored; it must be finished.

    A period written in ``buckets`` can be read in them, given its ``schema``.
    """
    part = posixpath.join(path, f"{period_col}={value}")
    if not is_finished(spark, part):
        raise UnfinishedPeriod(f"{posixpath.basename(path)} has no finished {period_col} {value}; load that period first")
    if buckets is not None:
        rows = T.StructType([f for f in schema.fields if f.name != period_col])
        return read_buckets(spark, part, rows, buckets).withColumn(period_col, F.lit(value).cast(schema[period_col].dataType))
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(part)


def check_keys(spark: SparkSession, path: str, keys: Sequence[str], what: str) -> None:
    """Fail when the written table at ``path`` has a NULL or repeated key.

    Reads back only the key columns, so the check never recomputes the job.  Good keys don't repeat, so many of them are
    dealt out before they are grouped; a task would hold all keys that it reads otherwise.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    rows = spark.read.parquet(path).select(*keys)
    tasks = -(-rows.count() // KEYS_PER_TASK)
    if tasks > 1:
        rows = rows.repartition(tasks, *keys)
    bad = (rows.groupBy(*keys).count()
           .where((F.col("count") > 1) | any_null).limit(1).collect())
    if bad:
        raise KeyViolation(f"{what}: key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


def write_checked(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
                  what: str = "table", buckets: Buckets | None = None) -> None:
    """Write to a staging folder, refuse it on a bad key, then move it to ``path``.  Without ``keys`` nothing is checked."""
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    staging = posixpath.join(parent, f"staging-{name}-{uuid.uuid4().hex}")
    try:
        write_parquet(df, staging, partition_by, buckets)
        if keys:
            check_keys(spark, staging, keys, what)
        storage.rename(spark, staging, path)
    finally:
        # Gone already unless something failed.
        storage.remove_own(spark, staging)


class VersionedTable:
    """A table whose parts (for example months) are republished as whole new versions.

    Layout: ``root/<part_col>=<value>/v=<n>/``.  Readers use the highest version of
    each part; a writer reads the current version and publishes ``n + 1``, so no
    folder is ever overwritten while it may be read.  One writer at a time.  A version is
    staged, its ``keys`` are checked, and only then it gets its name; a folder whose write
    never finished does not count as a version.  With ``keep``, publishing removes versions that this object published
    itself and that so many newer ones have replaced, so that a long series of steps does not fill the disk.  With ``buckets``,
    versions are written in them, and ``current`` reads those that this object published in them too.
    """

    def __init__(self, spark: SparkSession, root: str, part_col: str, keys: Sequence[str], schema=None, keep: int | None = None,
                 buckets: Buckets | None = None):
        self.spark, self.root, self.part_col, self.keys, self.schema, self.keep = spark, root, part_col, keys, schema, keep
        self.buckets = buckets
        self._own: dict[str, list[str]] = {}
        self._in_buckets: dict[str, T.StructType] = {}

    def _part_dir(self, value) -> str:
        return posixpath.join(self.root, f"{self.part_col}={value}")

    def _folders(self, value) -> list[int]:
        return sorted(int(n[2:]) for n in storage.list_subdirs(self.spark, self._part_dir(value)) if n.startswith("v="))

    def versions(self, value) -> list[int]:
        return [n for n in self._folders(value) if is_finished(self.spark, posixpath.join(self._part_dir(value), f"v={n}"))]

    def current(self, value) -> DataFrame | None:
        vs = self.versions(value)
        if not vs:
            return None
        path = posixpath.join(self._part_dir(value), f"v={vs[-1]}")
        if path in self._in_buckets:
            return read_buckets(self.spark, path, self._in_buckets[path], self.buckets)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def publish(self, df: DataFrame, value, keys_checked: bool = False) -> int:
        """Write ``df`` (without the part column) as the next version of part ``value``.

        ``keys_checked`` says that the plan of ``df`` itself fails on a bad key.
        """
        n = max(self._folders(value), default=0) + 1
        path = posixpath.join(self._part_dir(value), f"v={n}")
        write_checked(df, path, () if keys_checked else self.keys, what=posixpath.basename(self.root), buckets=self.buckets)
        if self.buckets is not None:
            self._in_buckets[path] = df.schema
        own = self._own.setdefault(str(value), [])
        own.append(path)
        if self.keep:
            for old in own[:-self.keep]:
                storage.remove_own(self.spark, old)
            del own[:-self.keep]
        return n

    def parts(self) -> list[str]:
        prefix = f"{self.part_col}="
        return [n[len(prefix):] for n in storage.list_subdirs(self.spark, self.root) if n.startswith(prefix)]

    def read(self) -> DataFrame:
        """The current version of every part in one scan, with the part column restored."""
        paths = []
        for value in self.parts():
            vs = self.versions(value)
            if vs:
                paths.append(posixpath.join(self._part_dir(value), f"v={vs[-1]}"))
        if not paths:
            raise FileNotFoundError(f"no published versions under {self.root}")
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("v")


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], set_cols: Sequence[str],
                 merge: Callable[[Column, Column], Column] | None = None, insert_cols: Sequence[str] = ()) -> DataFrame:
    """Insert new keys, overwrite only ``set_cols`` on existing keys, keep every other row.

    With ``merge``, an existing key gets ``merge(old, new)`` instead of the new value.  ``insert_cols`` are set when a key
    is new and stay for good; columns in neither list are NULL for new keys.
    One full outer join on the key; the result is meant to be published as a new
    version (see ``VersionedTable``), never written over the folder it was read from.
    """
    keys, set_cols, insert_cols = list(keys), list(set_cols), list(insert_cols)
    others = [c for c in target.columns if c not in keys + set_cols + insert_cols]
    t = target.withColumn("_in_target", F.lit(True))
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols + insert_cols]).withColumn("_in_updates", F.lit(True))
    j = t.join(u, keys, "full")
    hit = F.col("_in_updates").isNotNull()
    both = hit & F.col("_in_target").isNotNull() & F.lit(merge is not None)
    merge = merge or (lambda old, new: new)
    cols = [F.col(k) for k in keys]
    cols += [F.when(both, merge(F.col(c), F.col(f"_new_{c}"))).when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
             for c in set_cols]
    cols += [F.when(F.col("_in_target").isNotNull(), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c) for c in insert_cols]
    cols += [F.col(c) for c in others]
    return j.select(*cols).select(*target.columns)
