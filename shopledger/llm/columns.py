"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of bytes other than the six ASCII white-space characters; `bytes.split()`
# splits UTF-8 text in exactly this way.
WORD = r"[^\x20\x09-\x0D]++"


def fresh(df: DataFrame, name: str) -> str:
    """`name`, or `name` with underscores in front until no column of `df` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once, also where `body` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]
