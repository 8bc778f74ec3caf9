"""A set of keys as a bitmap of fixed size, small enough for every task.

It tells surely that a key is not in the set, and else that it may be. So rows that can't meet a partner are settled
where they are, and only the others are shuffled. With more keys it spares less, but never loses one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2**26 bits, 8 MB


def gather(places: DataFrame, place: str) -> np.ndarray:
    """The bitmap of a column of places below 2**BITS. Spark joins the bits; at most 2**20 numbers reach the driver."""
    bit = F.expr(f"shiftleft(1L, cast({place} & 63 as int))")
    rows = places.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.int64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    places = places.astype(np.uint64)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _place(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(1 << BITS)).alias("place")


def split(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """`rows` whose key may be among those of `keys`, and the rows whose key is surely not."""
    bitmap = gather(keys.select(_place(*on)), "place")
    among = F.arrow_udf(lambda places: pa.array(holds(bitmap, places.to_numpy())), "boolean")(_place(*on))
    return rows.where(among), rows.where(~among)
