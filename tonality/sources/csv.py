"""Readers for the two CSV dialects labelled reviews arrive in.

* Plain: one record per line, doubled quotes inside quoted fields. Column types are inferred from
  the files, except that columns the caller names as text stay strings (labels such as ``1.0``,
  ``+1`` or ``positive`` must reach the label parser unchanged).
* Quoted multi-line: quoted fields may hold CR and LF. Such files cannot be split at arbitrary
  byte offsets, so parallelism comes from the number of files. Fields that are empty or exactly an
  NA marker become null.

Both keep leading and trailing blanks, and read an empty field as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tonality.functions.labels import null_na_markers

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}


def _inferred_schema(spark: SparkSession, path: str | Sequence[str], text_columns: Sequence[str],
                     options: dict[str, str]) -> StructType:
    inferred = spark.read.options(**options, inferSchema="true").csv(path).schema
    return StructType([
        StructField(f.name, StringType(), True) if f.name in text_columns else f
        for f in inferred.fields
    ])


def read_labelled_csv(spark: SparkSession, path: str | Sequence[str],
                      text_columns: Sequence[str] = ("text", "sentiment"),
                      schema: StructType | None = None) -> DataFrame:
    """Headed CSV, one record per line; types inferred unless ``schema`` is given."""
    options = dict(_COMMON)
    fixed = schema or _inferred_schema(spark, path, text_columns, options)
    return spark.read.options(**options).schema(fixed).csv(path)


def read_quoted_csv(spark: SparkSession, path: str | Sequence[str],
                    text_columns: Sequence[str] = ("text", "sentiment"),
                    schema: StructType | None = None) -> DataFrame:
    """Headed CSV whose quoted fields hold line breaks; NA markers in text columns become null."""
    options = {**_COMMON, "multiLine": "true"}
    fixed = schema or _inferred_schema(spark, path, text_columns, options)
    df = spark.read.options(**options).schema(fixed).csv(path)
    return df.select(*[
        null_na_markers(F.col(c)).alias(c) if c in text_columns else F.col(c) for c in df.columns
    ])
