"""CSV exchange files: header row, no index column, lossless for text.

Spark's CSV defaults are tuned for reading messy files, not for round trips:
the writer trims leading and trailing spaces and an empty string and NULL can
collapse. These options keep text exactly: spaces are kept, values are quoted
RFC-4180 style (a quote inside is doubled), NULL is the token ``\\N`` and
the empty string is ``""``. A text that begins with a backslash gets a second
one, so that the text ``\\N`` stays a text. Values may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL is written as this unquoted token (the convention of MySQL and Hive
# exports), so an empty string, written as "", stays distinct from NULL.
NULL_TOKEN = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Export ``df`` as CSV files with a header row under ``path``, with ``compression`` "gzip" as ``.csv.gz``."""
    begins = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df.schema)}
    df.withColumns(begins).write.mode(mode).options(**_COMMON, quoteAll="false", compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load CSV files written by ``write_csv`` (or any headed CSV) with a declared schema."""
    loaded = (
        spark.read.schema(schema)
        .options(**_COMMON, emptyValue="", multiLine="true", mode="FAILFAST", enforceSchema="false")
        .csv(path)
    )
    return loaded.withColumns({c: F.when(F.startswith(c, F.lit("\\\\")), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in _texts(schema)})
