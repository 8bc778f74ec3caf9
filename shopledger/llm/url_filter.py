"""URL filter: fixed rules first, then naive Bayes over the words of host and path.

Host names run words together ("freebets"). They are split by the most probable sequence of words (Viterbi),
with the word counts of all page texts as unigram model. A multinomial naive Bayes model then scores the
words of host and path. It learns from all pages: those whose host holds one of `BLOCK_WORDS`
stand for unwanted ones, all others for wanted ones. So it also learns the words that keep company with the listed ones.

Defined results: a URL that is null or has no `://` has an empty host and path; it is allowed
unless a rule says otherwise. Repeated rows count as often as they occur. A name without any known word stays
whole. Digits are no words, so a host like 192.0.2.1 has none, and its URLs are judged by their paths; without words
there either, a URL has no score and is allowed.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh
from shopledger.session import run_dir

# Topics that a training corpus leaves out, as words of host names.
BLOCK_WORDS = ("adult", "bets", "betting", "casino", "escort", "gambling", "hentai", "jackpot", "nude", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
LONGEST_WORD = 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is `host` or a parent domain of it, and whose path starts `path`; else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up `name`. An unknown word costs ten times more for each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            n = counts.get(word)
            cost = math.log(total / n) if n else math.log(total) + len(word) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segmented(names: DataFrame, texts: DataFrame) -> DataFrame:
    """`names` (name, all different) with words: how each splits, by the words of `texts` (text, may hold HTML).

    Only words that stand somewhere in a name meet it, so neither side has to fit into one task.
    """
    root = run_dir(names.sparkSession, "words")
    plain = F.lower(F.regexp_replace("text", r"<[^>]*+>", " "))
    words = texts.select(F.explode(F.split(plain, r"[^a-z]++")).alias("word")).where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words.write.parquet(root)
    words = names.sparkSession.read.parquet(root)
    total = words.agg(F.sum("n")).first()[0] or 1
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(starts, lambda s: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - s + 1)), lambda n: F.substr("name", s, n))))
    met = names.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def run(name: pa.Array, known: pa.Array) -> pa.Array:
        rows = [best_split(x.as_py(), {w["word"]: w["n"] for w in k.as_py()}, total) if k.is_valid else [x.as_py()] for x, k in zip(name, known)]
        return pa.array(rows, pa.list_(pa.string()))

    return names.join(met, "name", "left").select("name", F.arrow_udf(run, "array<string>")("name", "known").alias("words"))


def _names(text: Column) -> Column:
    return F.filter(F.split(text, r"[^a-z]++"), lambda x: x != "")


def judge(pages: DataFrame, url: str = "url", html: str = "html", rules: dict[str, str] = RULES, block_words: tuple[str, ...] = BLOCK_WORDS, out: str = "filter") -> DataFrame:
    """`pages` with a struct column `out`: host, path, rule, score (log odds of unwanted) and verdict."""
    spark, root = pages.sparkSession, run_dir(pages.sparkSession, "url-filter")
    host, path = split_url(F.col(url))
    tail = F.array_join(_names(F.lower(path)), " ")
    # URLs with the same words are scored once, however many pages they have.
    pages.select(host.alias("host"), tail.alias("tail")).groupBy("host", "tail").agg(F.count(F.lit(1)).alias("pages")).write.parquet(f"{root}/urls")
    urls = spark.read.parquet(f"{root}/urls")
    hosts = urls.select("host").distinct().select("host", F.posexplode(_names(F.col("host"))).alias("at", "name"))
    split = segmented(hosts.select("name").distinct(), pages.select(F.col(html).alias("text")))
    words = hosts.join(split, "name").groupBy("host").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda x: x["words"])).alias("words"))
    # Hosts without letters a-z have no words of their own; pages without a URL say nothing about URLs.
    urls = urls.where("host <> '' or tail <> ''").join(words, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, block_words))).cast("int")
    both = F.concat("words", F.filter(F.split("tail", " "), lambda x: x != ""))
    urls.select("host", "tail", "pages", unwanted.alias("unwanted"), both.alias("words")).write.parquet(f"{root}/words")
    urls = spark.read.parquet(f"{root}/words")
    tokens = urls.select("host", "tail", "pages", "unwanted", F.explode("words").alias("word"))
    bad, good = F.sum(F.col("pages") * F.col("unwanted")), F.sum(F.col("pages") * (1 - F.col("unwanted")))
    tokens.groupBy("word").agg(bad.alias("bad"), good.alias("good")).write.parquet(f"{root}/model")
    model = spark.read.parquet(f"{root}/model")
    sizes = model.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    prior = urls.agg(bad, good).first()
    n_bad, n_good, n_words = (x or 0 for x in sizes)
    odds = F.log((F.col("bad") + 1) / float(n_bad + n_words + 1)) - F.log((F.col("good") + 1) / float(n_good + n_words + 1))
    start = math.log(((prior[0] or 0) + 1) / ((prior[1] or 0) + 1))
    scores = tokens.join(model.select("word", odds.alias("odds")), "word").groupBy("host", "tail").agg((F.sum("odds") + start).alias("score"))
    h, t, s = fresh(pages, "url_host"), fresh(pages, "url_tail"), fresh(pages, "url_score")
    scores = scores.select(F.col("host").alias(h), F.col("tail").alias(t), F.col("score").alias(s))
    rows = pages.withColumn(h, host).withColumn(t, tail).join(scores, [h, t], "left")
    rule = matching_rule(host, path, rules)
    fixed = F.coalesce(*[F.when(rule == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(fixed, F.when(F.col(s) > 0, "block").otherwise("allow"))
    return rows.withColumn(out, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), F.col(s).alias("score"), verdict.alias("verdict"))).drop(h, t, s)
