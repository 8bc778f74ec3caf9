"""Mixes sources to target weights by pivotal dependent rounding.

Each source gets a share of all words by its weight, but at most `MOST` times its own words; what is
above is shared anew among the others. A source that gives `c` times its words would take `c` copies of each
document. The whole part of `c` is taken as it is. The rest is a copy probability, and pivotal rounding
turns the probabilities of a source into whole copies: two documents meet, words move at random from one to the
other until one of them holds no copy or a whole one, and the other goes on. The move keeps the source's
words, and its odds keep each document's expected copies. So a source misses its target by
less than one document.

Documents meet in groups of about `GROUP`. Each group leaves one document undecided, and these meet in the next
level of the tree, until a source has one left, which is rounded by its probability. Random numbers are
hashes of the documents, so reruns agree.

Defined results: a null text has no words. Null is a source of its own, last in order. Repeated rows are
rounded each by itself. A document without words takes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh, let, word_count
from shopledger.session import run_dir

WEIGHTS = (5, 2, 1)
MOST = 3
GROUP = 200


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """`sources` (source, source_size, n_docs; one row each) with target, in words.

    A source is capped if the level that the rest would reach lies above its own cap. Sorted by cap for
    each unit of weight, the capped ones come first, and the first other one tells the level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    rows = rows.withColumn("cap", F.col("source_size") * float(most)).withColumn("ratio", F.col("cap") / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    so_far = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(all_rows) - (F.sum("cap").over(so_far) - F.col("cap"))
    weight = F.sum("weight").over(all_rows) - (F.sum("weight").over(so_far) - F.col("weight"))
    rows = rows.withColumn("level", left / weight)
    level = F.min_by(F.when(F.col("level") <= F.col("ratio"), F.col("level")), F.when(F.col("level") <= F.col("ratio"), F.col("ratio"))).over(all_rows)
    return rows.withColumn("target", F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_size", "n_docs", "target")


def _chance(key: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 52)) / float(1 << 52)


def _meet(units: Column, level: int) -> Column:
    """Folds documents into one: `done` holds the decided ones, `rest` the last, undecided one."""

    def step(state: Column, y: Column) -> Column:
        def move(m: Column) -> Column:
            x = state["rest"]
            # Words go from y to x (up) or from x to y, until the smaller room is used up.
            up = m["up"]
            first = F.when(up, m["x_room"] <= m["y_has"]).otherwise(m["x_has"] <= m["y_room"])  # x is decided
            moved = F.when(up, F.least(m["x_room"], m["y_has"])).otherwise(-F.least(m["x_has"], m["y_room"]))
            whole = F.when(first, up.cast("int")).otherwise((~up).cast("int"))
            decided = F.when(first, x).otherwise(y).withField("copies", F.when(first, x["copies"]).otherwise(y["copies"]) + whole)
            rest = F.when(first, y.withField("part", y["part"] - moved / y["size"])).otherwise(x.withField("part", x["part"] + moved / x["size"]))
            return F.struct(rest.alias("rest"), F.concat(state["done"], F.array(decided)).alias("done"))

        def odds(m: Column) -> Column:
            rise, fall = F.least(m["x_room"], m["y_has"]), F.least(m["x_has"], m["y_room"])
            return let(m.withField("up", (_chance(y["key"], level) * (rise + fall) < fall) | (rise + fall == 0)), move)

        x = state["rest"]
        amounts = F.struct(
            (x["size"] * (1 - x["part"])).alias("x_room"),
            (x["size"] * x["part"]).alias("x_has"),
            (y["size"] * (1 - y["part"])).alias("y_room"),
            (y["size"] * y["part"]).alias("y_has"),
        )
        return let(amounts, odds)

    start = F.struct(units[0].alias("rest"), F.filter(units, lambda _: F.lit(False)).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, step)


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """One row for each row of `docs`: id, key, source, size, source_size, target and copies."""
    spark, root = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    sizes = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes.write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), weights, most).write.parquet(f"{root}/targets")
    aims = spark.read.parquet(f"{root}/targets").withColumnRenamed("source", "s")
    rows = sizes.join(aims, sizes.source.eqNullSafe(aims.s), "left").drop("s")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(times + 1e-12).cast("int")).withColumn("part", F.greatest(times - F.col("copies"), F.lit(0.0)))
    split = (F.col("part") > 1e-9) & (F.col("size") > 0)
    out = ["id", "key", "source", "size", "source_size", "target", "copies"]
    done = [rows.where(~split).withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0)).select(out)]
    open_rows = rows.where(split).withColumn("groups", F.ceil(F.col("n_docs") / GROUP))
    most_groups, level = aims.agg(F.max("n_docs")).first()[0] or 0, 0
    while most_groups:
        most_groups = -(-most_groups // GROUP)
        unit = F.struct("key", "id", "size", "part", "copies", "source_size", "target")
        met = (
            open_rows.groupBy("source", "groups", F.pmod(F.xxhash64("key", F.lit(-1 - level)), "groups").alias("group"))
            .agg(F.sort_array(F.collect_list(unit)).alias("units"))
            .select("source", "groups", _meet(F.col("units"), level).alias("m"))
        )
        met.write.parquet(f"{root}/{level}")
        met = spark.read.parquet(f"{root}/{level}")
        done.append(met.select("source", F.explode("m.done").alias("u")).select("source", "u.*").select(out))
        open_rows = met.select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), "m.rest.*")
        level += 1
        if most_groups == 1:
            break
    if level:
        last = F.col("copies") + (_chance(F.col("key"), level) < F.col("part")).cast("int")
        done.append(open_rows.withColumn("copies", last).select(out))
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """`docs` with every row as often as the mix takes it."""
    key, number, times = fresh(docs, "mix_key"), fresh(docs, "mix_number"), fresh(docs, "mix_copies")
    # Equal rows have copies of their own. These are listed by key, so that the texts are shuffled by the key alone and
    # numbered where they arrive.
    taken = copies(docs, doc_id, text, source, weights, most).groupBy(F.xxhash64("key", "source").alias(key)).agg(F.collect_list("copies").alias(times))
    rows = docs.withColumn(key, F.xxhash64(F.xxhash64(doc_id, text), source)).join(taken.where(F.exists(times, lambda n: n > 0)), key)
    numbered = rows.withColumn(number, F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0))))
    taken_times = numbered.withColumn(times, F.get(times, F.col(number) - 1)).where(F.col(times) > 0)
    return taken_times.withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)
