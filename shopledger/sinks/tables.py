"""Writing results so a rerun replaces, never appends, and a reader sees whole tables.

A table is a folder of numbered versions. A writer adds the next one and marks it once it is complete;
readers take the newest complete one. Nothing is deleted, so readers of an earlier version can finish, and
an attempt that failed is passed over. Remove old versions when nobody needs them any more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.text import escape_delimited
from shopledger.sinks import fs

VERSION = "version-"
COMPLETE = "_COMPLETE"


def _next_version(spark: SparkSession, path: str) -> str:
    numbers = [int(n.removeprefix(VERSION)) for n in fs.list_names(spark, path) if n.startswith(VERSION)]
    return os.path.join(path, f"{VERSION}{max(numbers, default=0) + 1:06d}")


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table at `path`; None if there is none."""
    for name in sorted(fs.list_names(spark, path), reverse=True):
        if name.startswith(VERSION) and fs.exists(spark, os.path.join(path, name, COMPLETE)):
            return os.path.join(path, name)
    return None


def _existing(spark: SparkSession, path: str) -> str:
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return version


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> None:
    """Write `df` as the newest version of the Parquet table at `path`.

    `sort_within` clusters rows inside each file so Parquet row-group statistics can skip
    data for lookups on those columns (the stand-in for a secondary index).
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    version = _next_version(df.sparkSession, path)
    df.write.parquet(version, compression="zstd")
    fs.touch(df.sparkSession, os.path.join(version, COMPLETE))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at `path`."""
    return spark.read.parquet(_existing(spark, path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All tables in the folders `key=value` under `path`, with the key as a column."""
    newest = [newest_version(spark, os.path.join(path, n)) for n in fs.list_names(spark, path) if "=" in n]
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(*[v for v in newest if v])


def materialize(spark: SparkSession, df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write `df` as a replaceable table and return a scan of what was written.

    Reading the written copy back cuts the lineage: later stages and task retries start
    from the files, not from a recomputation of the whole plan.
    """
    write_table(df, path, sort_within)
    return spark.read.schema(df.schema).parquet(_existing(spark, path))  # a known schema saves the job that infers it


def export_delimited(df: DataFrame, path: str) -> None:
    """Headerless tab-separated text, NULL as \\N, with tabs, newlines and backslashes escaped.

    Fails when the target exists. A record may span lines (an escaped newline), so read the
    files back whole (`wholetext`) rather than line by line.
    """
    fields = [F.coalesce(escape_delimited(F.col(c).cast("string")), F.lit("\\N")) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("errorifexists").text(path)


def _unescape(c):
    """Undo `escape_delimited` on one field whose escaped backslashes are parked as \\x01."""
    return F.regexp_replace(F.regexp_replace(c, r"\\([\t\n])", "$1"), "\u0001", "\\\\")


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Parse an `export_delimited` folder back into string columns (NULL for \\N)."""
    files = spark.read.text(path, wholetext=True)
    # Escaped backslashes are parked first, so every backslash left escapes a tab or newline.
    parked = F.regexp_replace("value", r"\\\\", "\u0001")
    records = files.select(F.explode(F.split(parked, r"(?<!\\)\n")).alias("rec")).filter(F.col("rec") != "")
    parts = F.split("rec", r"(?<!\\)\t")
    return records.select(
        *[F.when(F.get(parts, i) != "\\N", _unescape(F.get(parts, i))).alias(name) for i, name in enumerate(columns)]
    )


def export_documents(df: DataFrame, path: str) -> None:
    """One JSON document per line, NULL fields written out, in gzip files, as the newest version of the export at `path`."""
    version = _next_version(df.sparkSession, path)
    df.write.option("ignoreNullFields", False).json(version, compression="gzip")
    fs.touch(df.sparkSession, os.path.join(version, COMPLETE))


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Documents written by `export_documents`, read back with their declared schema."""
    return spark.read.schema(schema).json(_existing(spark, path))

