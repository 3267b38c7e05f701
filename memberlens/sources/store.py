"""Versioned Parquet folders for tables that a job replaces while others may read them.

A table lives under ``<root>/<name>/version=<label>/``. Writers add a new version and never
touch the one being read; a version counts as complete once Spark's ``_SUCCESS`` marker exists,
so a job stopped half-way leaves nothing a reader would pick up. Paths go through Hadoop's
``FileSystem`` so the same code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_values(spark: SparkSession, folder: str) -> list[str]:
    """What the names of the ``key=value`` folders in ``folder`` have after the first ``=``, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(name.split("=", 1)[1] for name in names if "=" in name)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        fs, base = self._fs(self.path)
        if not fs.exists(base):
            return []
        labels = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    labels.append(name[len("version="):])
        return sorted(labels)

    def latest(self, before: str | None = None) -> str | None:
        found = [v for v in self.versions() if before is None or v < before]
        return found[-1] if found else None

    def version_path(self, label: str) -> str:
        return f"{self.path}/version={label}"

    def read(self, label: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(label))

    def write(self, df: DataFrame, label: str, reading: str | None = None) -> str:
        """Write ``df`` as version ``label``; refuses to overwrite the version being read."""
        if reading is not None and label == reading:
            raise ValueError(f"version {label} is being read and cannot be replaced")
        path = self.version_path(label)
        df.write.mode("overwrite").parquet(path)
        return path


class BucketedTable(VersionedTable):
    """State by key that is kept current by slices: a version only stores the buckets that it changed.

    A key's bucket follows from its hash. Each version names, for every bucket, the version that
    stored it last, in the column ``stored`` of its small table ``buckets``. A version is complete
    once that table is; a slice that is merged again replaces its own version only.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, schema: str, buckets: int = 32):
        super().__init__(spark, f"{root.rstrip('/')}/{name}", "buckets")
        self.data, self.key, self.schema, self.buckets = f"{root.rstrip('/')}/{name}/data", key, schema, buckets

    def bucket(self, key: str | None = None):
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.buckets)).cast("int")

    def stored(self, label: str | None) -> dict[int, str]:
        """The version that holds each bucket as of ``label``; at most one row per bucket."""
        if label is None:
            return {}
        return {r.bucket: r.stored for r in self.read(label, "bucket int, stored string").collect()}

    def state(self, label: str | None, only: set[int] | None = None) -> DataFrame:
        """The rows as of ``label``, of all buckets or of some."""
        paths = [f"{self.data}/version={stored}/bucket={bucket}" for bucket, stored in self.stored(label).items()
                 if only is None or bucket in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else \
            self.spark.createDataFrame([], self.schema)

    def merge(self, touched: set[int], label: str, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the ``touched`` buckets by what ``merged`` makes of their rows before ``label``; it
        must leave rows in each of them."""
        previous = self.latest(before=label)
        rows = merged(self.state(previous, touched)).withColumn("bucket", self.bucket())
        path = f"{self.data}/version={label}"
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        known = {b: stored for b, stored in self.stored(previous).items() if b not in touched}
        table = self.spark.createDataFrame([*known.items(), *((b, label) for b in sorted(touched))],
                                           "bucket int, stored string")
        self.write(table.coalesce(1), label)
