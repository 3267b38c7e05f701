"""Segment rows as files: CSV with a header, and JSON Lines, both all-text.

The score stays text end to end (``000`` keeps its zeros) because every read declares the
schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from memberlens.sources.tables import SEGMENT_ROWS

SEGMENT_COLUMNS = [f.name for f in SEGMENT_ROWS.fields]

#: Text comes back as it was: outer spaces stay, quotes are doubled, and empty text is quoted
#: while NULL is not.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, schema: T.StructType = SEGMENT_ROWS) -> None:
    (df.select(*[f.name for f in schema.fields]).write.mode("overwrite")
     .options(**CSV_TEXT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = SEGMENT_ROWS) -> DataFrame:
    return (spark.read.schema(schema).options(**CSV_TEXT).option("mode", "FAILFAST")
            # The parser stands this in for a missing value, which else looks like empty text.
            .option("nullValue", "\0").option("multiLine", True).option("enforceSchema", False).csv(path))


def write_json_lines(df: DataFrame, path: str, schema: T.StructType = SEGMENT_ROWS) -> None:
    (df.select(*[f.name for f in schema.fields]).write.mode("overwrite")
     .option("ignoreNullFields", False).json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = SEGMENT_ROWS) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
