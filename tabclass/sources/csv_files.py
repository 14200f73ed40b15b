"""CSV sink and source that round-trip a table exactly.

Options are chosen so that what is written reads back unchanged: nulls are
empty unquoted cells and empty text is a quoted empty cell; quotes are doubled
(RFC 4180); white space is never trimmed; NaN and infinities keep their
spelling; timestamps keep microseconds and their offset. Columns are bound by
the header's names, not by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Nulls are written as nothing and empty text as "". A null value that no cell can
# hold keeps the two apart when reading.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\x00null\x00"}


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def header_columns(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the declared types are bound to the header's column names
    (so a file with its columns in another order still reads correctly) and
    no inference pass runs; without one, types are inferred.
    """
    if schema is None:
        return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)
    by_name = {f.name: f for f in schema.fields}
    names = header_columns(spark, path)
    missing = [n for n in by_name if n not in names]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    ordered = T.StructType([by_name.get(n, T.StructField(n, T.StringType())) for n in names])
    df = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").schema(ordered).csv(path)
    return df.select(*[f.name for f in schema.fields])
