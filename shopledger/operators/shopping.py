"""How customers shop: returning customers, products bought together, and how orders were fulfilled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.cleanse import typed_sql


def fulfilment_report(orders: DataFrame) -> DataFrame:
    """Orders shipped, cancelled and open per month placed, with the days that shipping took.

    Orders without a placing date share the month NULL. The median is exact; it keeps one count for
    each different number of days.
    """
    days = F.date_diff("date_shipped", "date_placed")
    shipped = F.col("date_shipped").isNotNull()
    return orders.groupBy(F.trunc("date_placed", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(shipped).alias("shipped"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(~shipped & ~F.col("cancelled")).alias("open_orders"),
        F.avg(days).alias("mean_days"),
        F.median(days).alias("median_days"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """For customers who first ordered in the same month, the share that ordered again in each later month.

    Orders shrink to one set of months per customer before the shuffle, so a customer with very many orders
    is no large group.
    """
    dated = orders.where("customer_id is not null and date_placed is not null")
    months = dated.groupBy("customer_id").agg(F.collect_set(F.trunc("date_placed", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counted = active.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retained")
    )


def pair_counts(order_lines: DataFrame) -> DataFrame:
    """Orders that hold both products `a` <= `b`; where they are equal, orders that hold the product.

    Every order is one row, and its pairs are counted before the shuffle.
    """
    baskets = order_lines.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    first = baskets.select("items", F.explode("items").alias("a"))
    pairs = first.select("a", F.explode(F.filter("items", lambda x: x >= F.col("a"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(pairs: DataFrame, order_lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The `top` companions of each product by orders that hold both, from `pair_counts` of the lines.

    `confidence` is the share of the product's orders that hold the companion, and `lift` compares it with the
    companion's share of all orders.
    """
    alone = pairs.where("a = b")
    both = pairs.where("a <> b")
    both = both.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together").union(both.select("b", "a", "together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    all_orders = order_lines.select(F.count_distinct("order_id")).scalar()
    confidence = F.col("together") / F.col("own_orders")
    return (
        best.join(alone.select(F.col("a").alias("product_id"), F.col("together").alias("own_orders")), "product_id")
        .join(alone.select(F.col("a").alias("companion_id"), F.col("together").alias("companion_orders")), "companion_id")
        .join(products.select(F.col("product_id").alias("companion_id"), F.col("name").alias("companion_name")), "companion_id")
        .select(
            "product_id", "rank", "companion_id", "companion_name", F.col("together").alias("orders_together"),
            confidence.alias("confidence"), (confidence / (F.col("companion_orders") / all_orders)).alias("lift"),
        )
    )


# --- the same results in DuckDB SQL (over the raw feeds; see cleanse.TYPED_TABLES_SQL) -----

FULFILMENT_REPORT_SQL = typed_sql("""
SELECT CAST(date_trunc('month', o.date_placed) AS DATE) AS month, count(*) AS orders, count(o.date_shipped) AS shipped,
       count(*) FILTER (lower(trim(r.date_shipped)) = 'cancelled') AS cancelled,
       count(*) FILTER (o.date_shipped IS NULL AND lower(trim(r.date_shipped)) IS DISTINCT FROM 'cancelled') AS open_orders,
       avg(o.date_shipped - o.date_placed) AS mean_days, median(o.date_shipped - o.date_placed) AS median_days
FROM t_orders o JOIN t_ord_one r USING (order_id) GROUP BY 1
""")

CUSTOMER_RETENTION_SQL = typed_sql("""
, t_active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', date_placed) AS DATE) AS month FROM t_orders
  WHERE customer_id IS NOT NULL AND date_placed IS NOT NULL),
t_first AS (SELECT customer_id, min(month) AS cohort FROM t_active GROUP BY customer_id),
t_size AS (SELECT cohort, count(*) AS cohort_size FROM t_first GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month) AS months_later, any_value(cohort_size) AS cohort_size,
       count(*) AS customers, count(*) / any_value(cohort_size) AS retained
FROM t_active JOIN t_first USING (customer_id) JOIN t_size USING (cohort) GROUP BY cohort, months_later
""")

BOUGHT_TOGETHER_SQL = typed_sql("""
, t_own AS (SELECT product_id, count(*) AS n FROM t_order_line GROUP BY product_id),
t_pair AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS n
  FROM t_order_line x JOIN t_order_line y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
t_rank AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, companion_id) AS rank FROM t_pair)
SELECT r.product_id, r.rank, r.companion_id, p.name AS companion_name, r.n AS orders_together, r.n / a.n AS confidence,
       r.n / a.n / (b.n / (SELECT count(DISTINCT order_id) FROM t_order_line)) AS lift
FROM t_rank r JOIN t_own a ON a.product_id = r.product_id JOIN t_own b ON b.product_id = r.companion_id
JOIN t_product p ON p.product_id = r.companion_id WHERE r.rank <= 10
""")
