"""Declared schemas of the input tables and a reader that applies them.

Every table is a folder (or file) of Parquet named ``<root>/<name>.parquet``. The reader
projects and casts to the declared schema, so downstream code never depends on inference and
Catalyst can still prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("is_member_bg", T.IntegerType()),
    T.StructField("date_created_ist", T.DateType()),
])

MEMBER_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("payable_amount", T.DecimalType(18, 2)),
    T.StructField("order_type", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("order_date_ist", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

#: Daily segment rows, the change log and the snapshot share this all-text layout.
SEGMENT_ROWS = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("rfm_score", T.StringType()),
    T.StructField("created_on", T.StringType()),
])

SEGMENT_UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CHURN_CUSTOMERS = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Churn", T.IntegerType()),
    T.StructField("Tenure", T.DoubleType()),
    T.StructField("PreferredLoginDevice", T.StringType()),
    T.StructField("CityTier", T.IntegerType()),
    T.StructField("WarehouseToHome", T.DoubleType()),
    T.StructField("PreferredPaymentMode", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("HourSpendOnApp", T.DoubleType()),
    T.StructField("PreferedOrderCat", T.StringType()),
    T.StructField("SatisfactionScore", T.IntegerType()),
    T.StructField("MaritalStatus", T.StringType()),
    T.StructField("OrderAmountHikeFromlastYear", T.DoubleType()),
    T.StructField("CouponUsed", T.DoubleType()),
    T.StructField("OrderCount", T.DoubleType()),
    T.StructField("DaySinceLastOrder", T.DoubleType()),
    T.StructField("CashbackAmount", T.DoubleType()),
])

#: Uploaded files, in the layout of Spark's ``binaryFile`` source.
BINARY_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "members": MEMBERS,
    "member_orders": MEMBER_ORDERS,
    "segment_history": SEGMENT_ROWS,
    "segment_log": SEGMENT_ROWS,
    "segment_upload_lines": SEGMENT_UPLOAD_LINES,
    "churn_customers": CHURN_CUSTOMERS,
    "churn_workbooks": BINARY_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, missing columns as NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def stream_reader(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 100):
    """A file-stream reader for a table stored as a folder, or as a single Parquet file (then
    its folder is watched for files of that name)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
