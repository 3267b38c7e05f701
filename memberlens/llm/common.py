"""Helpers shared by the corpus jobs: table access, shared work tables, text as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.session import ship_package, work_dir

#: The six ASCII white-space characters (space, tab, line feed, vertical tab, form feed, return).
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage: later jobs read the files, which survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors (for jobs that run Python there)."""
    ship_package(spark)


def slices_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            reach = size + (ends[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
            yield batch.slice(start, end - start)
            start = end
