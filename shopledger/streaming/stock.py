"""The insert stock guard kept continuously from the line-change stream.

Per product the state is the remaining stock and the last applied seq; it never expires.
Opening stock comes from the product table through a stream-static join. An insert at or
below the last seq applied in an earlier micro-batch is late: it is reported separately
and uses no stock.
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

from shopledger.operators import changes
from shopledger.operators.fold import ACCEPTED, INSUFFICIENT, LATE
from shopledger.plans.model import Model
from shopledger.sinks.tables import read_batches
from shopledger.streaming.sources import run_available, stream_feed, write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "seq long, product_id long, quantity int, status string, stock_after int"
STATE = "has_stock boolean, stock long, last_seq long"


def _guard(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(chunks), ignore_index=True).drop_duplicates("seq").sort_values("seq")
    if state.exists:
        has_stock, stock, last_seq = state.get
        stock = int(stock) if has_stock else None
    else:
        first = pdf["opening_stock"].iloc[0]
        stock, last_seq = (None if pd.isna(first) else int(first)), None
    out = []
    for r in pdf.itertuples(index=False):
        q = int(r.quantity)
        if last_seq is not None and r.seq <= last_seq:
            out.append((r.seq, r.product_id, q, LATE, None))
            continue
        if stock is not None and q > stock:
            status = INSUFFICIENT
        else:
            status = ACCEPTED
            if stock is not None:
                stock -= q
        out.append((r.seq, r.product_id, q, status, stock))
        last_seq = r.seq
    state.update((stock is not None, stock if stock is not None else 0, last_seq))
    frame = pd.DataFrame(out, columns=["seq", "product_id", "quantity", "status", "stock_after"])
    frame["stock_after"] = frame["stock_after"].astype("Int32")
    yield frame


def stock_guard_stream(line_changes: DataFrame, products: DataFrame) -> DataFrame:
    """Decisions for the valid inserts of a line-change stream."""
    op = changes.normalised_op()
    inserts = line_changes.filter(op == "insert").select(
        "seq", "product_id", F.coalesce("quantity", F.lit(1)).alias("quantity")
    )
    opening = products.select("product_id", F.col("qty_on_hand").cast("long").alias("opening_stock"))
    with_stock = inserts.join(opening, "product_id", "left")
    return with_stock.groupBy("product_id").applyInPandasWithState(_guard, OUTPUT, STATE, "Append", GroupStateTimeout.NoTimeout)


def stream_stock_guard(
    spark: SparkSession, data_dir: str, feed_dir: str, out_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the guard over the stream to completion; returns the applied decisions (late rows apart)."""
    model = Model(spark, data_dir)
    events = stock_guard_stream(stream_feed(spark, feed_dir, "line_changes", files_per_trigger), model.products)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.filter(F.col("status") != LATE), os.path.join(out_dir, "decisions"), batch_id)
        write_batch(batch.filter(F.col("status") == LATE), os.path.join(out_dir, "late"), batch_id)
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(sink), os.path.join(out_dir, "_checkpoint"))
    return read_batches(spark, os.path.join(out_dir, "decisions"), OUTPUT + ", batch_id int").select(
        "seq", "product_id", "quantity", "status", "stock_after"
    )
