"""Raw lines of uploaded segment CSV exports: parse, validate, quarantine.

Parsing stays on the JVM. Each line loses one trailing carriage return and a leading byte
order mark; empty lines and header lines are skipped. Fields are split at commas outside double
quotes with one regular expression whose quantifiers are possessive, so long junk lines cannot
trigger backtracking; a quoted section loses its quotes and ``""`` inside it becomes ``"``.
An odd number of quote characters means a quote never closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import is_iso_date

HEADER = "member_id,category,rfm_score,created_on"
#: One field: quoted sections ("" escapes a quote) and runs of plain characters.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]++)*+'
SCORE_PATTERN = r"^(000|[1-5]{3})\z"
REASONS = ("unclosed_quote", "field_count", "empty_member", "bad_score", "bad_date")


def clean_line(line: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^﻿", "")


def split_fields(text: Column) -> Column:
    # A comma in front of the line makes every match start with a comma, so no match is empty
    # and an empty first field is kept.
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"), 1)
    unquote = lambda f: F.regexp_replace(F.regexp_replace(f, r'"([^"]*+(?:""[^"]*+)*+)"', "$1"), '""', '"')
    return F.transform(raw, unquote)


def parse(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its fields and the first failing check (NULL when valid)."""
    text = clean_line(F.col("line"))
    kept = (lines.withColumn("_text", text)
            .filter((F.col("_text") != F.lit("")) & (F.col("_text") != F.lit(HEADER))))
    quotes = F.length(F.col("_text")) - F.length(F.regexp_replace(F.col("_text"), '"', ""))
    fields = split_fields(F.col("_text"))
    parsed = kept.withColumn("_fields", fields).withColumn("_quotes", quotes)
    f = F.col("_fields")
    reason = (F.when(F.col("_quotes") % 2 == 1, F.lit("unclosed_quote"))
              .when(F.size(f) != 4, F.lit("field_count"))
              .when(f[0] == F.lit(""), F.lit("empty_member"))
              .when(~f[2].rlike(SCORE_PATTERN), F.lit("bad_score"))
              .when(~is_iso_date(f[3]), F.lit("bad_date")))
    return parsed.withColumn("reason", reason)


def valid_rows(lines: DataFrame) -> DataFrame:
    parsed = parse(lines).filter(F.col("reason").isNull())
    f = F.col("_fields")
    return parsed.select("file_name", "line_no", f[0].alias("member_id"), f[1].alias("category"),
                         f[2].alias("rfm_score"), f[3].alias("created_on"))


def rejects(lines: DataFrame) -> DataFrame:
    return parse(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
