"""Applying change feeds set-wise: validation, prices, decisions, lines, stock and totals.

`seq` orders every change of both feeds. Rows sharing a seq are replays of one change and
collapse to one. Only the stock-and-line decisions need a sequential pass (see `fold`);
everything else here is joins, windows and keyed aggregation over the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import AMOUNT_TYPE, line_total, sales_tax
from shopledger.operators import fold
from shopledger.operators.cleanse import typed_sql
from shopledger.operators.fold import ACCEPTED, BAD_OP
from shopledger.operators.sequence import carry_forward

OPS = ["insert", "update", "delete"]
PRICE_COLUMNS = ["seq", "ts", "product_id", "new_price"]
LINE_COLUMNS = ["seq", "ts", "op", "order_id", "product_id", "quantity"]


# --- validation ----------------------------------------------------------------------------

def collapse_replays(feed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per seq with `copies`, the number of times it arrived (replays are exact copies)."""
    return feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def normalised_op(c="op"):
    return F.lower(F.trim(F.col(c)))


def validate_line_changes(line_changes: DataFrame) -> DataFrame:
    """Line changes, one per seq, with op lower-cased and a status of 'valid' or 'bad_op'."""
    once = collapse_replays(line_changes, LINE_COLUMNS)
    op = normalised_op()
    return once.select(
        "seq", "ts", F.when(op.isin(*OPS), op).otherwise(F.col("op")).alias("op"),
        "order_id", "product_id", "quantity", "copies",
        F.when(op.isin(*OPS), F.lit("valid")).otherwise(F.lit(BAD_OP)).alias("status"),
    )


def validate_price_updates(price_updates: DataFrame, products: DataFrame) -> DataFrame:
    """Price updates, one per seq, with a status of 'valid' or 'unknown_product'."""
    once = collapse_replays(price_updates, PRICE_COLUMNS)
    known = products.select("product_id", F.lit(True).alias("_known"))
    return once.join(known, "product_id", "left").select(
        "seq", "ts", "product_id", "new_price", "copies",
        F.when(F.col("_known"), F.lit("valid")).otherwise(F.lit("unknown_product")).alias("status"),
    )


def change_feed_validation(price_updates: DataFrame, line_changes: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (feed, seq): how many copies arrived and whether the change is usable."""
    prices = validate_price_updates(price_updates, products).select(
        F.lit("price").alias("feed"), "seq", "copies", "status"
    )
    lines = validate_line_changes(line_changes).select(F.lit("line").alias("feed"), "seq", "copies", "status")
    return prices.unionByName(lines)


def valid_prices(price_updates: DataFrame, products: DataFrame) -> DataFrame:
    return validate_price_updates(price_updates, products).filter(F.col("status") == "valid").select(*PRICE_COLUMNS)


def valid_lines(line_changes: DataFrame) -> DataFrame:
    return validate_line_changes(line_changes).filter(F.col("status") == "valid").select(*LINE_COLUMNS)


def quantity_defaults(lines: DataFrame) -> DataFrame:
    """Inserts and updates with a missing quantity defaulted to 1 (zero and negatives pass)."""
    return lines.filter(F.col("op").isin("insert", "update")).select(
        "seq", "op", "order_id", "product_id", F.coalesce(F.col("quantity"), F.lit(1)).alias("quantity")
    )


def with_default_quantity(lines: DataFrame) -> DataFrame:
    q = F.when(F.col("op").isin("insert", "update"), F.coalesce(F.col("quantity"), F.lit(1))).otherwise(F.col("quantity"))
    return lines.withColumn("quantity", q)


# --- prices --------------------------------------------------------------------------------

def with_old_price(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Each update with the price it replaces: the previous update's new price, NULL included, at first the loaded price."""
    start = products.select("product_id", F.col("current_price").alias("_start"))
    priced = carry_forward(prices.withColumn("_price", F.struct(F.col("new_price").alias("p"))), "_price", "_before")
    old = F.when(F.col("_before").isNotNull(), F.col("_before.p")).otherwise(F.col("_start"))
    return priced.join(start, "product_id").select(*PRICE_COLUMNS, old.alias("old_price"))


def price_history(products: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per real price change, old and new both non-NULL and different.

    A NULL in between is not logged on either side but still changes the price in force.
    """
    logged = with_old_price(products, prices).filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    )
    return logged.select(
        F.col("seq").alias("change_id"), "product_id", "old_price", "new_price", "ts"
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Per product, the highest-seq update's price, kept in a struct so NULL is a real value."""
    return prices.groupBy("product_id").agg(F.max(F.struct("seq", "new_price")).alias("_last"))


def apply_price_updates(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The product table with each product's latest price; products with no update keep theirs."""
    last = latest_prices(prices)
    return products.join(last, "product_id", "left").select(
        "product_id",
        "name",
        F.when(F.col("_last").isNotNull(), F.col("_last.new_price")).otherwise(F.col("current_price")).alias("current_price"),
        "qty_on_hand",
    )


def prices_as_of(products: DataFrame, prices: DataFrame, at) -> DataFrame:
    """Each product's price at an instant: the last update strictly before it, else the loaded price.

    `at` is a time-zone-aware datetime; the comparison is pushed down to the Parquet scan.
    """
    before = prices.filter(F.col("ts") < F.lit(at))
    last = latest_prices(before)
    return products.join(last, "product_id", "left").select(
        "product_id",
        F.when(F.col("_last").isNotNull(), F.col("_last.new_price")).otherwise(F.col("current_price")).alias("price"),
        F.col("_last.seq").alias("last_seq"),
    )


def insert_price_capture(lines: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Each insert with the price in force at its seq: the last earlier update, else the loaded price.

    An as-of join by seq: inserts and updates are merged per product and the latest update
    before each insert is carried forward. The update is wrapped in a struct so an update to
    NULL stays distinct from no update.
    """
    inserts = lines.filter(F.col("op") == "insert").select(
        "seq", "order_id", "product_id", F.lit(None).cast("struct<p:decimal(6,2)>").alias("_px")
    )
    updates = prices.select(
        "seq", F.lit(None).cast("long").alias("order_id"), "product_id", F.struct(F.col("new_price").alias("p")).alias("_px")
    )
    merged = carry_forward(inserts.unionByName(updates), "_px", "_in_force")
    start = products.select("product_id", F.col("current_price").alias("_start"))
    captured = merged.filter(F.col("_px").isNull()).join(start, "product_id", "left")
    return captured.select(
        "seq",
        "order_id",
        "product_id",
        F.when(F.col("_in_force").isNotNull(), F.col("_in_force.p")).otherwise(F.col("_start")).alias("unit_price"),
    )


# --- decisions -----------------------------------------------------------------------------

def fold_input(
    lines: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Attach to each change the state it is decided against: stock, price, parents and line.

    The batch is small next to the base tables, so the base tables are first narrowed to
    the keys the batch names with semi joins (adaptive execution broadcasts the batch side
    when it is small), and only then joined to the changes.
    """
    lines = with_default_quantity(lines)
    touched_orders = lines.select("order_id").distinct()
    touched_keys = lines.select("order_id", "product_id").distinct()
    order_known = orders.select("order_id").join(touched_orders, "order_id", "left_semi").select(
        "order_id", F.lit(True).alias("order_known")
    )
    line_state = order_lines.join(touched_keys, ["order_id", "product_id"], "left_semi").select(
        "order_id", "product_id", F.col("quantity").alias("line_qty0"), fold.cents("unit_price").alias("line_cents0")
    )
    product_state = products.select(
        "product_id",
        F.lit(True).alias("product_known"),
        F.col("qty_on_hand").alias("start_stock"),
        fold.cents("current_price").alias("start_cents"),
    )
    line_rows = (
        lines.join(order_known, "order_id", "left")
        .join(line_state, ["order_id", "product_id"], "left")
        .select(
            "product_id", "seq", F.unix_micros("ts").alias("ts_us"), F.lit("line").alias("kind"), "op", "order_id",
            "quantity", fold.no_cents().alias("new_cents"),
            F.coalesce("order_known", F.lit(False)).alias("order_known"),
            "line_qty0", "line_cents0",
        )
    )
    price_rows = prices.select(
        "product_id", "seq", F.unix_micros("ts").alias("ts_us"), F.lit("price").alias("kind"),
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("int").alias("quantity"), fold.cents("new_price").alias("new_cents"),
        F.lit(False).alias("order_known"), F.lit(None).cast("int").alias("line_qty0"), fold.no_cents().alias("line_cents0"),
    )
    rows = line_rows.unionByName(price_rows)
    return rows.join(product_state, "product_id", "left").withColumn(
        "product_known", F.coalesce("product_known", F.lit(False))
    )


def decide(
    lines: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    guard: str = "whole",
) -> DataFrame:
    """Decisions for valid line changes, with the unit price each change carries.

    Inserts carry the price in force at their seq; updates and deletes the line's price.
    """
    return fold.fold_changes(fold_input(lines, prices, products, orders, order_lines), guard=guard)


def insert_stock_guard(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The stock rule alone over the inserts, in seq order per product."""
    inserts = with_default_quantity(lines.filter(F.col("op") == "insert"))
    product_state = products.select(
        "product_id", F.col("qty_on_hand").alias("start_stock"), fold.cents("current_price").alias("start_cents"),
        F.lit(True).alias("product_known"),
    )
    rows = inserts.join(product_state, "product_id", "left").select(
        "product_id", "seq", F.unix_micros("ts").alias("ts_us"), F.lit("line").alias("kind"), "op", "order_id", "quantity",
        fold.no_cents().alias("new_cents"), F.lit(True).alias("order_known"),
        F.coalesce("product_known", F.lit(False)).alias("product_known"), "start_stock", "start_cents",
        F.lit(None).cast("int").alias("line_qty0"), fold.no_cents().alias("line_cents0"),
    )
    decided = fold.fold_changes(rows, inserts_only=True)
    return decided.select("seq", "product_id", "quantity", "status", "stock_after")


def accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("status") == ACCEPTED)


# --- state after the changes ---------------------------------------------------------------

def with_changes(table: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """`table` with the rows of `changed` in place of those of equal keys; rows marked `removed` only take theirs away.

    The anti join broadcasts the changed keys when the batch is small, so the table itself isn't shuffled.
    """
    live = changed.filter(~F.col("removed")) if "removed" in changed.columns else changed
    return table.join(changed.select(*keys), keys, "left_anti").select(*table.columns).unionByName(live.select(*table.columns))


def changed_lines(decisions: DataFrame) -> DataFrame:
    """The rows of the line table that accepted changes touch, as they are afterwards; deleted ones are marked `removed`.

    The last accepted change of a key decides it; each line keeps the price it was inserted at.
    """
    last = F.max(F.struct("seq", "op", "quantity", "unit_price")).alias("last")
    rows = accepted(decisions).groupBy("order_id", "product_id").agg(last).select("order_id", "product_id", "last.*")
    return rows.select("order_id", "product_id", "quantity", "unit_price", line_total("quantity", "unit_price").alias("line_total"), (F.col("op") == "delete").alias("removed"))


def apply_line_changes(order_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """The line table after the accepted changes."""
    lines = order_lines.select("order_id", "product_id", "quantity", "unit_price", line_total("quantity", "unit_price").alias("line_total"))
    return with_changes(lines, changed_lines(decisions), ["order_id", "product_id"])


def stock_deltas(decisions: DataFrame) -> DataFrame:
    """Per product, the signed stock movement of the accepted changes."""
    op = F.col("op")
    delta = (
        F.when(op == "insert", -F.col("quantity"))
        .when(op == "update", F.col("old_quantity") - F.col("quantity"))
        .when(op == "delete", F.col("old_quantity"))
    )
    return accepted(decisions).groupBy("product_id").agg(F.sum(delta).alias("_delta"))


def maintain_stock(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Products with stock moved by the accepted changes: -new on insert, old-new on update, +old on delete."""
    d = stock_deltas(decisions)
    qty = (F.col("qty_on_hand") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int")
    return products.join(d, "product_id", "left").withColumn("qty_on_hand", qty).drop("_delta")


def touched_orders(decisions: DataFrame) -> DataFrame:
    return accepted(decisions).select("order_id").distinct()


def subtotals_after(orders: DataFrame, lines_after: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every order's subtotal over the changed lines, and whether a change touched it."""
    sub = lines_after.groupBy("order_id").agg(F.sum("line_total").cast(AMOUNT_TYPE).alias("subtotal"))
    flag = touched_orders(decisions).select("order_id", F.lit(True).alias("_t"))
    return (
        orders.select("order_id")
        .join(sub, "order_id", "left")
        .join(flag, "order_id", "left")
        .select("order_id", "subtotal", F.coalesce("_t", F.lit(False)).alias("touched"))
    )


def retax_touched(billed: DataFrame, rates: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Orders re-billed where touched: subtotal from the lines, tax rounded once, total.

    `billed` carries each order's previous subtotal, sales_tax and order_total; orders
    not touched keep them unchanged (edits to customers or rates alone never re-tax).
    """
    joined_ = billed.join(subtotals.withColumnRenamed("subtotal", "_sub"), "order_id", "left").join(
        rates.select("order_id", "rate"), "order_id", "left"
    )
    t = F.col("touched")
    tax = sales_tax("_sub", "rate")
    return joined_.select(
        *[c for c in billed.columns if c not in ("subtotal", "sales_tax", "order_total")],
        F.when(t, F.col("_sub")).otherwise(F.col("subtotal")).alias("subtotal"),
        F.when(t, tax).otherwise(F.col("sales_tax")).alias("sales_tax"),
        F.when(t, (F.col("_sub") + tax).cast(AMOUNT_TYPE)).otherwise(F.col("order_total")).alias("order_total"),
    )


def revenue_deltas(decisions: DataFrame) -> DataFrame:
    """The signed units and pre-tax revenue each accepted change moves (NULL prices move no revenue)."""
    op = F.col("op")
    units = (
        F.when(op == "insert", F.col("quantity"))
        .when(op == "update", F.col("quantity") - F.col("old_quantity"))
        .when(op == "delete", -F.col("old_quantity"))
    )
    return accepted(decisions).withColumn("units_delta", units).withColumn("revenue_delta", line_total("units_delta", "unit_price"))


def reorder_report(products_after: DataFrame, decisions: DataFrame, window_days: int = 30) -> DataFrame:
    """Days of stock cover per product with recent demand, flagged when below the window.

    Demand is the net units accepted changes put on order lines (inserts add quantity,
    updates add quantity minus the old quantity, deletes take the old quantity back) during
    the last `window_days` days before the latest accepted change. Only products with
    known stock and positive demand are listed; `days_of_cover` is stock divided by daily
    demand and `reorder` is true when it is below `window_days`. The window's end is a
    scalar subquery, not a collect.
    """
    acc = accepted(decisions)
    end = acc.select(F.max("ts")).scalar()
    op = F.col("op")
    units = (
        F.when(op == "insert", F.col("quantity"))
        .when(op == "update", F.col("quantity") - F.col("old_quantity"))
        .when(op == "delete", -F.col("old_quantity"))
    )
    recent = acc.filter(F.col("ts") > end - F.expr(f"INTERVAL {int(window_days)} DAYS"))
    demand = recent.groupBy("product_id").agg(F.sum(units).cast("long").alias("units_last_window"))
    cover = F.col("qty_on_hand").cast("double") / (F.col("units_last_window").cast("double") / F.lit(float(window_days)))
    return (
        products_after.filter(F.col("qty_on_hand").isNotNull())
        .join(demand.filter(F.col("units_last_window") > 0), "product_id")
        .select(
            "product_id", "name", "qty_on_hand", "units_last_window",
            cover.alias("days_of_cover"), (cover < F.lit(float(window_days))).alias("reorder"),
        )
    )


# --- the same results in DuckDB SQL (over the raw feeds; see cleanse.TYPED_TABLES_SQL) -----

_VALID_PRICES = """
, t_vp AS (
  SELECT DISTINCT seq, ts, product_id, new_price FROM price_updates
  WHERE product_id IN (SELECT product_id FROM t_product))
"""

CHANGE_FEED_VALIDATION_SQL = typed_sql("""
SELECT 'price' AS feed, seq, CAST(count(*) AS BIGINT) AS copies,
       CASE WHEN any_value(product_id) IN (SELECT product_id FROM t_product) THEN 'valid' ELSE 'unknown_product' END
         AS status
FROM price_updates GROUP BY seq
UNION ALL
SELECT 'line' AS feed, seq, CAST(count(*) AS BIGINT) AS copies,
       CASE WHEN lower(trim(any_value(op))) IN ('insert', 'update', 'delete') THEN 'valid' ELSE 'bad_op' END AS status
FROM line_changes GROUP BY seq
""")

QUANTITY_DEFAULTS_SQL = typed_sql("""
SELECT DISTINCT seq, lower(trim(op)) AS op, order_id, product_id, CAST(coalesce(quantity, 1) AS INTEGER) AS quantity
FROM line_changes WHERE lower(trim(op)) IN ('insert', 'update')
""")

CURRENT_PRICES_SQL = typed_sql(_VALID_PRICES + """
, t_last AS (
  SELECT v.product_id, v.new_price FROM t_vp v
  JOIN (SELECT product_id, max(seq) AS seq FROM t_vp GROUP BY product_id) m USING (product_id, seq))
SELECT p.product_id, p.name,
       CASE WHEN l.product_id IS NOT NULL THEN l.new_price ELSE p.current_price END AS current_price, p.qty_on_hand
FROM t_product p LEFT JOIN t_last l USING (product_id)
""")

PRICES_AS_OF_SQL = typed_sql(_VALID_PRICES + """
, t_before AS (SELECT * FROM t_vp WHERE ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
t_last AS (
  SELECT v.product_id, v.new_price, v.seq FROM t_before v
  JOIN (SELECT product_id, max(seq) AS seq FROM t_before GROUP BY product_id) m USING (product_id, seq))
SELECT p.product_id, CASE WHEN l.product_id IS NOT NULL THEN l.new_price ELSE p.current_price END AS price,
       l.seq AS last_seq
FROM t_product p LEFT JOIN t_last l USING (product_id)
""")

INSERT_PRICE_CAPTURE_SQL = typed_sql(_VALID_PRICES + """
, t_ins AS (
  SELECT DISTINCT seq, order_id, product_id FROM line_changes WHERE lower(trim(op)) = 'insert')
SELECT i.seq, i.order_id, i.product_id,
       CASE WHEN u.seq IS NOT NULL THEN u.new_price ELSE p.current_price END AS unit_price
FROM t_ins i
ASOF LEFT JOIN t_vp u ON i.product_id = u.product_id AND i.seq > u.seq
LEFT JOIN t_product p ON p.product_id = i.product_id
""")
