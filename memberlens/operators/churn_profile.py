"""Profiling and cleaning of the churn customer table.

Column roles come from the schema: text columns are categorical, everything else numeric (the
label included, as a profile reports it). Reports are single-pass aggregates; values are
counted per column after one ``unpivot`` instead of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMN = "CustomerID"
LABEL_COLUMN = "Churn"
#: Whole-value replacements that merge category spellings (applied to every text column).
DEFAULT_REPLACEMENTS = {"Mobile Phone": "Mobile", "Credit Card": "CC"}


def text_columns(df: DataFrame, exclude=(ID_COLUMN,)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=(ID_COLUMN,)) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _missing(df: DataFrame, name: str):
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Role, missing values (NULL or NaN) and row count of every non-id column, in one scan."""
    cols = [c for c in df.columns if c != ID_COLUMN]
    cats = set(text_columns(df))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_missing(df, c)).alias(c) for c in cols])
    roles = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit("categorical" if c in cats else "numeric"))])
    return (counts.unpivot(["_rows"], cols, "column", "missing")
            .select("column", F.element_at(roles, F.col("column")).alias("role"),
                    F.col("missing").cast("bigint").alias("missing"),
                    F.col("_rows").cast("bigint").alias("rows")))


def _profile_key(df: DataFrame) -> list:
    """Non-id columns with NaN folded into NULL, so missing values compare equal."""
    out = []
    for c in df.columns:
        if c == ID_COLUMN:
            continue
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        out.append(col.alias(c))
    return out


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Profiles (all columns but the id) held by two or more customers, with their ids.

    Grouping is one shuffle on the profile; the id lists are built only for repeated
    profiles, so their size is the number of copies, not the table size.
    """
    keyed = df.select(F.col(ID_COLUMN), F.struct(*_profile_key(df)).alias("_profile"))
    groups = keyed.groupBy("_profile").agg(F.count(F.lit(1)).alias("copies"),
                                           F.min(ID_COLUMN).alias("first_customer_id"))
    repeated = groups.filter(F.col("copies") > 1)
    ids = (keyed.join(repeated.select("_profile", "first_customer_id"), "_profile")
           .groupBy("first_customer_id").agg(F.sort_array(F.collect_list(ID_COLUMN)).alias("customer_ids")))
    return repeated.select("first_customer_id", "copies").join(ids, "first_customer_id")


def duplicate_check(df: DataFrame) -> DataFrame:
    counts = df.select(*_profile_key(df)).groupBy(*[c for c in df.columns if c != ID_COLUMN]).agg(
        F.count(F.lit(1)).alias("_n"))
    summary = counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"))
    return summary.select((F.col("repeated_rows") > 0).alias("has_duplicates"), "repeated_rows")


def categorical_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or text_columns(df)
    long = df.select(*cols).unpivot([], cols, "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def normalize_categories(df: DataFrame, mapping: dict[str, str] | None = None,
                         columns: list[str] | None = None) -> DataFrame:
    """Whole-value replacement in text columns (exact match; other values unchanged)."""
    mapping = DEFAULT_REPLACEMENTS if mapping is None else mapping
    cols = columns or text_columns(df)
    return df.replace(mapping, subset=cols) if mapping else df


def clean(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Normalise category spellings and turn NaN into NULL in numeric columns."""
    out = normalize_categories(df, mapping)
    fixes = {}
    for f in out.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fixes[f.name] = F.when(~F.isnan(F.col(f"`{f.name}`")), F.col(f"`{f.name}`"))
    return out.withColumns(fixes) if fixes else out


def churn_rate_by_level(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or text_columns(df)
    long = df.select(LABEL_COLUMN, *cols).unpivot([LABEL_COLUMN], cols, "column", "level")
    return (long.groupBy("column", "level")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col(LABEL_COLUMN) == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids (a top-k, not a full sort)."""
    return df.orderBy(ID_COLUMN).limit(n)
