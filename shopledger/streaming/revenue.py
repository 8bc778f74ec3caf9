"""Running pre-tax revenue per day from a stream of decided order-line changes.

The source is a decisions log (Parquet files of decided changes with their unit price and
commit time). Accepted changes become signed revenue deltas; a streaming aggregation keeps
one running row per UTC day in the checkpointed state store, so a restart neither loses
nor double-counts a change. The whole result table is rewritten after each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.dates import utc_date
from shopledger.functions.money import AMOUNT_TYPE
from shopledger.operators import changes
from shopledger.operators.fold import FOLD_OUTPUT
from shopledger.sinks.tables import read_table, write_table
from shopledger.streaming.sources import run_available


def daily_revenue(decisions: DataFrame) -> DataFrame:
    """Per UTC day of ts: the summed revenue delta and the count of accepted changes."""
    deltas = changes.revenue_deltas(decisions)
    return deltas.groupBy(utc_date("ts").alias("day")).agg(
        F.sum("revenue_delta").cast(AMOUNT_TYPE).alias("revenue_delta"),
        F.count(F.lit(1)).alias("changes"),
    )


def stream_order_revenue(spark: SparkSession, decisions_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the decisions log in `decisions_dir` to completion; returns the per-day table."""
    reader = spark.readStream.schema(FOLD_OUTPUT).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    source = reader.parquet(decisions_dir)
    result = os.path.join(out_dir, "daily_revenue")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, result)

    writer = daily_revenue(source).writeStream.outputMode("complete").foreachBatch(sink)
    run_available(writer, os.path.join(out_dir, "_checkpoint"))
    return read_table(spark, result)
