"""The per-product sequential fold that decides order-line changes.

A change's fate depends on every earlier decision for the same product: a rejected insert
uses no stock, so acceptance cannot be computed by a running sum. Products are independent,
so the work is distributed by product: a window numbers each product's rows in seq order,
which brings them together, sorted, in one partition (an external, spilling sort), and
`mapInArrow` folds them, streaming Arrow batches through one generator per partition. The
numbers also keep a product whole: Spark can't split its partition below a window, and the
fold fails if a product doesn't start at 1. The state is one product's stock, price in force
and the lines with changes still to come, so even a product holding a third of all changes is
processed in bounded batches instead of one collected group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need no install of
# the package to run the fold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"
INSUFFICIENT = "insufficient_stock"
DUPLICATE = "duplicate_key"
ORPHAN = "orphan"
NO_SUCH_LINE = "no_such_line"
LATE = "late"
BAD_OP = "bad_op"

# Columns the fold reads, in this order. `kind` is 'price' or 'line'; price rows only move
# the price in force. The start_* and line_* columns carry the state before the batch.
# Prices travel as integer cents and times as epoch microseconds, so the Python loop
# handles plain ints (exact, and far cheaper than Decimal and datetime objects).
FOLD_INPUT = [
    "product_id", "seq", "ts_us", "kind", "op", "order_id", "quantity", "new_cents",
    "order_known", "product_known", "start_stock", "start_cents", "line_qty0", "line_cents0",
]
# Computed by the fold itself: the row's number within its product, and whether a later row
# changes the same line.
PLACING = ["place", "more"]

FOLD_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("old_quantity", T.IntegerType(), True),
    T.StructField("stock_after", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(6, 2), True),
    T.StructField("ts", T.TimestampType(), True),
])

_RAW_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("old_quantity", T.IntegerType(), True),
    T.StructField("stock_after", T.IntegerType(), True),
    T.StructField("unit_cents", T.LongType(), True),
    T.StructField("ts_us", T.LongType(), True),
])

_ARROW_OUT = pa.schema([
    ("seq", pa.int64()), ("op", pa.string()), ("order_id", pa.int64()), ("product_id", pa.int64()),
    ("quantity", pa.int32()), ("status", pa.string()), ("old_quantity", pa.int32()),
    ("stock_after", pa.int32()), ("unit_cents", pa.int64()), ("ts_us", pa.int64()),
])


def decide_rows(rows: Iterator[tuple], guard: str = "whole", inserts_only: bool = False) -> Iterator[tuple]:
    """Decide line changes given rows (fields in FOLD_INPUT and PLACING order) sorted by (product_id, seq).

    Statuses, first match wins: no_such_line (update or delete of a missing line),
    insufficient_stock (insert above remaining stock; update whose whole new quantity is
    above it, or only its increase when guard='delta'; NULL stock passes), duplicate_key
    (insert of an existing line), orphan (insert naming an unknown order or product), else
    accepted. With `inserts_only`, only the stock rule applies, as for a pure insert feed.
    Yields (seq, op, order_id, product_id, quantity, status, old_quantity, stock_after,
    unit_cents, ts_us).
    """
    current = object()
    stock = price = None
    lines: dict = {}
    whole = guard == "whole"
    for (pid, seq, ts_us, kind, op, oid, q, new_cents, order_known, product_known,
         start_stock, start_cents, line_qty0, line_cents0, place, more) in rows:
        if pid != current:
            if place != 1:
                raise ValueError(f"changes of product {pid} are spread over partitions")
            current = pid
            stock = start_stock
            price = start_cents
            lines = {}
        if kind == "price":
            price = new_cents
            continue
        if inserts_only:
            line = None
        elif oid in lines:
            line = lines[oid]
        else:
            line = (line_qty0, line_cents0) if line_qty0 is not None else None
            lines[oid] = line
        old_q = line[0] if line is not None else None
        if op == "insert":
            unit = price
            if stock is not None and q > stock:
                status = INSUFFICIENT
            elif inserts_only:
                status = ACCEPTED
            elif line is not None:
                status = DUPLICATE
            elif not (order_known and product_known):
                status = ORPHAN
            else:
                status = ACCEPTED
            if status == ACCEPTED:
                if stock is not None:
                    stock -= q
                if not inserts_only:
                    lines[oid] = (q, unit)
        elif line is None:
            unit = None
            status = NO_SUCH_LINE
        elif op == "update":
            unit = line[1]
            need = q if whole else q - old_q
            if stock is not None and need > stock:
                status = INSUFFICIENT
            else:
                status = ACCEPTED
                if stock is not None:
                    stock += old_q - q
                lines[oid] = (q, unit)
        else:
            unit = line[1]
            status = ACCEPTED
            if stock is not None:
                stock += old_q
            lines[oid] = None
        if not more:
            lines.pop(oid, None)
        yield (seq, op, oid, pid, q, status, old_q, stock, unit, ts_us)


def _pylist(col: pa.Array) -> list:
    """A column as Python values; integers go through NumPy, exactly, with NULLs as None."""
    if col.null_count == len(col):
        return [None] * len(col)
    if pa.types.is_integer(col.type) or pa.types.is_boolean(col.type):
        if col.null_count == 0:
            return col.to_numpy(zero_copy_only=False).tolist()
        values = col.fill_null(False if pa.types.is_boolean(col.type) else 0).to_numpy(zero_copy_only=False).tolist()
        nulls = col.is_null().to_numpy(zero_copy_only=False).tolist()
        return [None if n else v for v, n in zip(values, nulls)]
    return col.to_pylist()


def _fold_batches(guard: str, inserts_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                yield from zip(*[_pylist(b.column(name)) for name in FOLD_INPUT + PLACING])

        out: list[tuple] = []
        for d in decide_rows(rows(), guard=guard, inserts_only=inserts_only):
            out.append(d)
            if len(out) >= 8192:
                yield _to_batch(out)
                out = []
        if out:
            yield _to_batch(out)

    return run


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(col, type=field.type) for col, field in zip(columns, _ARROW_OUT)], schema=_ARROW_OUT
    )


def cents(c) -> F.Column:
    """A decimal(6,2) price as exact integer cents."""
    return (F.col(c) * 100).cast("long") if isinstance(c, str) else (c * 100).cast("long")


def fold_changes(fold_input: DataFrame, guard: str = "whole", inserts_only: bool = False) -> DataFrame:
    """Run the fold over `fold_input` (columns FOLD_INPUT), distributed by product.

    One shuffle on product_id serves both windows; no whole-group collection anywhere.
    """
    rows = fold_input.select(*FOLD_INPUT)
    later = F.lead("seq").over(Window.partitionBy("product_id", "order_id").orderBy("seq"))
    more = F.lit(False) if inserts_only else later.isNotNull()
    place = F.row_number().over(Window.partitionBy("product_id").orderBy("seq"))
    placed = rows.repartition("product_id").withColumn("more", more).withColumn("place", place)
    ordered = placed.sortWithinPartitions("product_id", "seq")  # Spark may compute the windows in either order
    raw = ordered.mapInArrow(_fold_batches(guard, inserts_only), _RAW_OUTPUT)
    return raw.select(
        "seq", "op", "order_id", "product_id", "quantity", "status", "old_quantity", "stock_after",
        (F.col("unit_cents").cast("decimal(20,0)") / 100).cast("decimal(6,2)").alias("unit_price"),
        F.timestamp_micros("ts_us").alias("ts"),
    )


def no_price() -> F.Column:
    return F.lit(None).cast("decimal(6,2)")


def no_cents() -> F.Column:
    return F.lit(None).cast("long")
