"""Delimited text files that keep every value as it is: line breaks, quotes, blanks, NULL and the text `\\N` apart.

A file starts with a header line. Fields are separated by commas; a value stands in double quotes, with quotes inside
doubled, and `\\N` without quotes is NULL. Values without quotes are read too; an empty one is NULL.

A line break inside quotes doesn't end a record, so a part of a file can't be cut into records on its own. Spark
first counts the quotes of each part. The sum over the parts before it tells whether a part starts inside a value, and with
that all parts are cut side by side. Only the records that lie across parts are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NULL = r"\N"
FIELD = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
WHOLE, REST, FIRST = 0, 1, 2


def write(df: DataFrame, path: str) -> None:
    """Write string columns as delimited text files with a header each."""
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(NULL)) for c in df.columns]
    # The lower 33 bits count the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.concat_ws(",", *quoted)
    df.select(F.when(first, F.concat(F.lit(",".join(df.columns) + "\n"), line)).otherwise(line).alias("value")).write.text(path)


def _parts(lines: DataFrame) -> tuple[dict[tuple[str, int], bool], bool]:
    """For each part (file, start) whether it starts inside a value, and whether any ends so. One row a part reaches the driver."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("own"))
    rows = parts.withColumn("upto", F.sum("own").over(Window.partitionBy("file").orderBy("start"))).collect()
    return {(r["file"], r["start"]): (r["upto"] - r["own"]) % 2 == 1 for r in rows}, any(r["upto"] % 2 for r in rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.string(), pa.int64(), pa.int32(), pa.string()
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "start", "kind", "record"])


def records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the files at `path`, without headers: one column, record."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    inside, across = _parts(lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, quoted, kind, header = None, [], False, WHOLE, False
        for batch in batches:
            rows = []
            for file, start, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, start) != part:
                    if waiting:
                        rows.append((*part, kind or FIRST, "\n".join(waiting)))
                    part, waiting = (file, start), []
                    if part not in inside:
                        raise ValueError(f"the parts of {file} have changed while it was read; read it again")
                    quoted, header = inside[part], start == 0
                    kind = REST if quoted else WHOLE
                waiting.append(value)
                quoted ^= value.count('"') % 2 == 1
                if not quoted:
                    if not header:
                        rows.append((*part, kind, "\n".join(waiting)))
                    waiting, kind, header = [], WHOLE, False
            yield _batch(rows)
        if waiting:
            yield _batch([(*part, kind or FIRST, "\n".join(waiting))])

    pieces = lines.mapInArrow(cut, "file string, start long, kind int, record string")
    whole = pieces.where(F.col("kind") == WHOLE).select("record")
    if not across:
        return whole
    # At most two pieces a part belong to records that lie across parts: the rest of one, and the first lines of another.
    order = Window.partitionBy("file").orderBy("start", "kind")
    joined = pieces.where(F.col("kind") != WHOLE).withColumn("number", F.sum((F.col("kind") == FIRST).cast("int")).over(order))
    lists = joined.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "record"))).alias("pieces"))
    return whole.union(lists.select(F.array_join("pieces.record", "\n")))


def read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The delimited text files at `path` as string columns, bound by position; missing fields are NULL."""
    fields = records(spark, path).select(F.regexp_extract_all("record", F.lit(FIELD), F.lit(1)).alias("fields"))
    return fields.select(*[_value(F.get("fields", i)).alias(name) for i, name in enumerate(columns)])


def _value(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(~field.isin("", NULL), field)
