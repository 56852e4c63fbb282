"""Writers for reports and quarantine tables.

Every write replaces the target as a whole (``mode("overwrite")``): a rerun
after a stopped run deletes whatever partial files the stop left and writes
one complete copy, and Spark's commit protocol marks a finished write with
``_SUCCESS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How NULL is spelled in delimited text.
NULL_TEXT = "\\N"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def text_options(sep: str, header: bool) -> dict[str, str]:
    """One format for writing and reading: outer blanks, carriage returns and line feeds are part of a value.

    A text may go over several lines, so each file is read by one task; a written table has many files.
    """
    return {"multiLine": "true", "sep": sep, "header": str(header).lower(), "nullValue": NULL_TEXT, "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write ``df`` as delimited text (TSV by default), replacing earlier output.

    NULLs are written as ``\\N``, the convention of the exported sample files,
    and empty strings as ``""``.  A text that is ``\\N`` itself gets one more
    backslash, which ``read_delimited`` takes off again.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    kept = df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c))
                           for c in texts})
    kept.write.mode("overwrite").options(**text_options(sep, header)).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Read text written by ``write_delimited`` back with its schema."""
    return _plain_texts(spark.read.schema(schema).options(**text_options(sep, header)).csv(path))


def read_text_columns(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Read delimited text with a header; every column is text."""
    return _plain_texts(spark.read.options(**text_options(sep, True)).csv(path))


def _plain_texts(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.substring(F.col(c), 2, 1 << 30)).otherwise(F.col(c))
                           for c in texts})


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a report as a table (``parquet``), tab-separated (``tsv``) or comma-separated (``csv``) text."""
    if fmt == "parquet":
        write_table(df, path)
    elif fmt == "tsv":
        write_delimited(df, path, "\t", header=False)
    elif fmt == "csv":
        write_delimited(df, path, ",", header=True)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
