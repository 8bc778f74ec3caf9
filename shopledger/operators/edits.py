"""Edits of customers, orders and tax rates: versions of contact data, and tax that edits made out of date.

All change feeds share one order of statements, `seq`. Rows of a feed with the same seq are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.keys import blank_to_null, tax_zip, zip5
from shopledger.functions.money import AMOUNT_TYPE, sales_tax
from shopledger.operators.cleanse import keep_known_parent, typed_sql

CONTACT = ["email", "address1", "address2", "zip"]
LAST = 2**63 - 1


def customer_edits(updates: DataFrame) -> DataFrame:
    """Edits of customers, cleaned like the customer table."""
    cleaned = updates.dropDuplicates(["seq"])
    return cleaned.withColumn("address2", blank_to_null("address2")).withColumn("zip", zip5("zip"))


def first_versions(customers: DataFrame) -> DataFrame:
    """The history before any edit: version 1 of every customer. `applied_seq` is the last edit taken in."""
    never = F.lit(None).cast("timestamp")
    return customers.select(
        "customer_id", F.lit(1).alias("version"), *CONTACT, never.alias("valid_from"), never.alias("valid_to"), F.lit(-1).cast("long").alias("applied_seq")
    )


def add_versions(history: DataFrame, edits: DataFrame) -> DataFrame:
    """`history` with the edits that it hasn't taken in: each that changes something closes a version and starts the next.

    Edits of unknown customers are ignored, so applying a feed twice, or in consecutive ranges of seq, gives
    the same history.
    """
    current = history.where("valid_to is null")
    new = edits.join(current.select("customer_id", "applied_seq"), "customer_id").where("seq > applied_seq")
    new = new.select("customer_id", F.lit(None).cast("int").alias("version"), *CONTACT, F.col("ts").alias("valid_from"), "seq")
    rows = current.select("customer_id", "version", *CONTACT, "valid_from", F.col("applied_seq").alias("seq")).union(new)
    turn = Window.partitionBy("customer_id").orderBy("seq")
    contact = F.struct(*CONTACT)
    starts = F.col("version").isNotNull() | ~contact.eqNullSafe(F.lag(contact).over(turn))
    everything = Window.partitionBy("customer_id")
    started = rows.withColumn("applied_seq", F.max("seq").over(everything)).withColumn("first", F.max("version").over(everything))
    started = started.withColumn("starts", starts).where("starts")
    numbered = started.withColumn("version", (F.col("first") + F.row_number().over(turn) - 1).cast("int"))
    return history.where("valid_to is not null").unionByName(
        numbered.withColumn("valid_to", F.lead("valid_from").over(turn)).select(*history.columns)
    )


def apply_edits(table: DataFrame, edits: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`table` with `columns` as the last edit of each key left them, NULLs included."""
    last = edits.groupBy(key).agg(F.max_by(F.struct(*columns), "seq").alias("_edit"))
    edited = F.col("_edit").isNotNull()
    return table.join(last, key, "left").select(*[F.when(edited, F.col("_edit")[c]).otherwise(F.col(c)).alias(c) if c in columns else c for c in table.columns])


def order_edits(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Edits of orders, without those that name an unknown customer."""
    return keep_known_parent(updates.dropDuplicates(["seq"]), customers.select("customer_id"), "customer_id")


def rate_edits(updates: DataFrame) -> DataFrame:
    """Edits of tax rates with a valid zip."""
    return updates.dropDuplicates(["seq"]).withColumn("zip", tax_zip("zip")).where("zip is not null")


def _look_up(rows: DataFrame, loaded: DataFrame, edits: DataFrame, key: str, value: str) -> DataFrame:
    """`rows` with the `value` that their `key` had at their moment `at`; NULL where it had none."""
    values = loaded.select(key, value, F.lit(-1).cast("long").alias("since")).union(edits.select(key, value, "seq"))
    until = F.lead("since", 1, LAST).over(Window.partitionBy(key).orderBy("since"))
    spans = values.withColumn("until", until).withColumnRenamed(key, "_key")
    found = (rows[key] == spans["_key"]) & (rows["at"] >= spans["since"]) & (rows["at"] < spans["until"])
    return rows.join(spans, found, "left").drop("_key", "since", "until")


def retax(
    billed: DataFrame, orders: DataFrame, customers: DataFrame, tax_rates: DataFrame, edited_orders: DataFrame, edited_customers: DataFrame, edited_rates: DataFrame
) -> DataFrame:
    """Tax of the `billed` orders (order_id, subtotal, last_seq) as it was at `last_seq`, and as it is after all edits.

    An order is `stale` where the two differ.
    """
    moments = F.explode(F.create_map(F.lit(True), "last_seq", F.lit(False), F.lit(LAST - 1)))
    rows = billed.select("order_id", "subtotal", moments.alias("old", "at"))
    rows = _look_up(rows, orders, edited_orders, "order_id", "customer_id")
    rows = _look_up(rows, customers, edited_customers, "customer_id", "zip")
    rows = _look_up(rows, tax_rates, edited_rates, "zip", "rate").withColumn("tax", sales_tax("subtotal", "rate"))

    def at(old: bool, column: str) -> Column:
        return F.max(F.when(F.col("old") == old, F.col(column)))

    both = rows.groupBy("order_id").agg(
        at(False, "customer_id").alias("customer_id"), F.max("subtotal").alias("subtotal"), at(True, "tax").alias("billed_tax"), at(False, "tax").alias("due_tax")
    )
    total = (F.col("subtotal") + F.col("due_tax")).cast(AMOUNT_TYPE)
    return both.withColumn("order_total", total).withColumn("stale", ~F.col("billed_tax").eqNullSafe(F.col("due_tax")))


# --- the same result in DuckDB SQL (over the raw feeds; see cleanse.TYPED_TABLES_SQL) ------

CUSTOMER_VERSIONS_SQL = typed_sql("""
, t_states AS (
  SELECT customer_id, CAST(-1 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS ts,
         {'e': email, 'a': address1, 'b': address2, 'z': zip} AS contact FROM t_customer
  UNION
  SELECT customer_id, seq, ts,
         {'e': email, 'a': address1, 'b': CASE WHEN trim(address2) <> '' THEN address2 END,
          'z': CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,5}') THEN lpad(trim(zip), 5, '0') END}
  FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM t_customer)),
t_before AS (SELECT *, lag(contact) OVER (PARTITION BY customer_id ORDER BY seq) AS before FROM t_states)
SELECT customer_id, row_number() OVER w AS version, contact.e AS email, contact.a AS address1, contact.b AS address2,
       contact.z AS zip, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM t_before WHERE seq = -1 OR contact IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
""")
