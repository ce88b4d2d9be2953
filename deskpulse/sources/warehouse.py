"""The warehouse on plain Parquet: four layers of tables in one folder tree.

Parquet has no ``MERGE``, ``UPDATE`` or transactions, so every state change
is expressed as one of three write patterns, each safe to repeat:

* **Partition replacement** (:meth:`Warehouse.replace_partitions`): the new
  rows are written with dynamic partition overwrite, and each requested
  partition that received no rows is then overwritten with an empty frame,
  so an empty reload clears it. Rerunning gives the same table, and
  partitions that were not requested are never touched.
* **Versioned tables** (:meth:`Warehouse.write_version`): a dimension is
  rewritten whole into a new ``v<N>`` folder; readers take the newest
  complete version, so a plan never overwrites the files it is reading.
* **Append** (:meth:`Warehouse.append`) for logs, such as the audit table
  and the outbox.

All clearing is done by Spark's own overwrite of a path the warehouse
created; the library never deletes files itself.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "clean", "gold", "control")
_VERSION_DIR = re.compile(r"^v(\d{6})$")
_SUCCESS = "_SUCCESS"
# Partitions that a task writes side by side, each to an open file; it sorts the rows of any further ones.
OPEN_PARTITIONS = 32


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate state: ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh folder under the system temp directory is set as the checkpoint
    folder. On a cluster a missing setting is an error: machine-local folders
    are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for this job")
    local = tempfile.mkdtemp(prefix="deskpulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A lost executor then costs only its own tasks, and Spark knows the result's size when it picks a join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


@dataclass
class Warehouse:
    """Tables under ``root/<layer>/<table>``; all paths are created by this class."""

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return os.path.join(self.root, layer, table)

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    # ------------------------------------------------------------------ plain tables

    def read(self, layer: str, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Read a table; a versioned table reads its newest complete version."""
        base = self.path(layer, table)
        version = self.current_version(layer, table)
        location = os.path.join(base, f"v{version:06d}") if version else base
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    def read_or_empty(self, layer: str, table: str, schema: T.StructType | str) -> DataFrame:
        if self.exists(layer, table):
            return self.read(layer, table, schema)
        return self.spark.createDataFrame([], schema)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> None:
        writer = (_rebalanced(df, partition_by) if partition_by else df).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _side_by_side(df.sparkSession):
            writer.parquet(self.path(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> None:
        """Replace a whole table (used to create empty tables and for small control tables)."""
        writer = (_rebalanced(df, partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))

    def append_by_day(self, df: DataFrame, layer: str, table: str, column: str, also: list[str] | None = None) -> dict[str, set]:
        """Append rows partitioned by the days in ``column``; return the distinct values written of it and of ``also``.

        These columns have few values, such as days or loads.
        """
        written = Observation(f"appended_{uuid.uuid4().hex[:8]}")
        names = [column, *(also or [])]
        rows = _rebalanced(df, [column]).observe(written, *[F.collect_set(F.col(name)).alias(name) for name in names])
        with _side_by_side(df.sparkSession):
            rows.write.mode("append").partitionBy(column).parquet(self.path(layer, table))
        return {name: set(written.get.get(name, [])) for name in names}

    # ------------------------------------------------------------------ partition replacement

    def replace_partitions(self, df: DataFrame, layer: str, table: str, column: str, values: list, grouped: bool = False) -> None:
        """Make partitions ``column = v`` for each ``v`` in ``values`` hold exactly the rows of ``df`` there.

        Rows of ``df`` outside ``values`` are ignored; other partitions are untouched.
        A stored value with no rows in ``df`` leaves an empty partition.
        Rows that are ``grouped`` by partition as they come are written without a shuffle.
        """
        base = self.path(layer, table)
        # The write reports which of the requested values it produced (few: days, batches).
        written = Observation(f"partitions_{uuid.uuid4().hex[:8]}")
        wanted = df.where(F.col(column).isin(list(values)))
        rows = (wanted if grouped else _rebalanced(wanted, [column])).observe(
            written, F.collect_set(F.col(column)).alias("values")
        )
        with _side_by_side(df.sparkSession):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(base)
        present = set(written.get.get("values", []))
        data_schema = T.StructType([f for f in df.schema.fields if f.name != column])
        empty = self.spark.createDataFrame([], data_schema)
        folders = set(list_dirs(self.spark, base))
        for v in values:
            folder = f"{column}={_partition_text(v)}"
            if v not in present and folder in folders:
                empty.write.mode("overwrite").parquet(os.path.join(base, folder))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str], grouped: bool = False) -> None:
        """Dynamic partition overwrite: partitions present in ``df`` are replaced, others kept.

        Rows that are ``grouped`` by partition as they come are written without a shuffle.
        """
        writer = (df if grouped else _rebalanced(df, partition_by)).write.mode("overwrite").partitionBy(*partition_by)
        with _side_by_side(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(layer, table))

    # ------------------------------------------------------------------ versioned tables

    def current_version(self, layer: str, table: str) -> int:
        """Newest version with a completed write (``_SUCCESS`` marker), or 0 for an unversioned table."""
        base = self.path(layer, table)
        versions = sorted(
            (int(m.group(1)) for name in list_dirs(self.spark, base) if (m := _VERSION_DIR.match(name))),
            reverse=True,
        )
        for v in versions:
            if path_exists(self.spark, os.path.join(base, f"v{v:06d}", _SUCCESS)):
                return v
        return 0

    def write_version(self, df: DataFrame, layer: str, table: str) -> int:
        """Write ``df`` as the next version of a table; readers switch once the write completes."""
        base = self.path(layer, table)
        existing = [int(m.group(1)) for name in list_dirs(self.spark, base) if (m := _VERSION_DIR.match(name))]
        version = max(existing, default=0) + 1
        df.write.mode("errorifexists").parquet(os.path.join(base, f"v{version:06d}"))
        return version


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let the writes in this block fill several partitions at a time.

    Otherwise each task first sorts its rows by partition, which spills large tasks to
    disk, though their rows are grouped by partition and belong to few of them.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for. The ``rebalance`` hint shuffles by the partition columns and lets
    adaptive execution split an oversized partition over several tasks and
    merge small ones, so files stay near the advisory size at any scale.
    """
    return df.hint("rebalance", *partition_by)


def _partition_text(value) -> str:
    """Folder text of a partition value as Spark writes it (dates ISO, numbers plain)."""
    return value.isoformat() if hasattr(value, "isoformat") else str(value)
