"""The price history kept continuously from the price-update stream.

Per product the state is the price in force and the last applied seq; it never expires.
Within a micro-batch a product's updates are applied in seq order; an update at or below
the last seq applied in an earlier micro-batch is late (replays included) and is reported
separately instead of being applied.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopledger.plans.model import Model
from shopledger.sinks.tables import read_batches
from shopledger.streaming.sources import run_available, stream_feed, write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "kind string, change_id long, product_id long, old_price decimal(6,2), new_price decimal(6,2), ts timestamp"
STATE = "has_price boolean, price decimal(6,2), last_seq long"


def _advance(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(chunks), ignore_index=True).drop_duplicates("seq").sort_values("seq")
    if state.exists:
        has_price, price, last_seq = state.get
        price = price if has_price else None
    else:
        price, last_seq = pdf["opening_price"].iloc[0], None
        price = None if pd.isna(price) else price
    out = []
    for r in pdf.itertuples(index=False):
        new = None if pd.isna(r.new_price) else r.new_price
        if last_seq is not None and r.seq <= last_seq:
            out.append(("late", r.seq, r.product_id, None, new, r.ts))
            continue
        if price is not None and new is not None and price != new:
            out.append(("history", r.seq, r.product_id, price, new, r.ts))
        price, last_seq = new, r.seq
    state.update((price is not None, price, last_seq))
    yield pd.DataFrame(out, columns=["kind", "change_id", "product_id", "old_price", "new_price", "ts"])


def price_history_stream(updates: DataFrame, products: DataFrame) -> DataFrame:
    """History and late rows from a stream of price updates (unknown products dropped)."""
    opening = products.select("product_id", F.col("current_price").alias("opening_price"))
    known = updates.join(opening, "product_id")
    return known.groupBy("product_id").applyInPandasWithState(
        _advance, OUTPUT, STATE, "Append", GroupStateTimeout.NoTimeout
    )


def stream_price_history(
    spark: SparkSession, data_dir: str, feed_dir: str, out_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over `feed_dir` to completion and return the history written so far."""
    model = Model(spark, data_dir)
    events = price_history_stream(stream_feed(spark, feed_dir, "price_updates", files_per_trigger), model.products)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(F.col("kind") == "history").drop("kind"), os.path.join(out_dir, "history"), batch_id)
        write_batch(batch.filter(F.col("kind") == "late").drop("kind"), os.path.join(out_dir, "late"), batch_id)
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(sink), os.path.join(out_dir, "_checkpoint"))
    return read_output(spark, out_dir, "history")


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    cols = ["change_id", "product_id", "old_price", "new_price", "ts"]
    return read_batches(spark, os.path.join(out_dir, name), OUTPUT.replace("kind string, ", "") + ", batch_id int").select(*cols)

