"""Personal data: fixed patterns, and identifiers found by bootstrapping from their contexts.

Emails, IP addresses, payment cards and phone numbers have fixed patterns and checks. Other identifiers
have no common form, but the words in front of them give them away. The seeds are the matches of the fixed
patterns, and keys that are certain by form: long hexadecimal numbers and UUIDs. A key alone may be harmless, such as a
checksum, so it is only found behind a confident word. The word in front of a seed is a lexical pattern, and every token with digits behind that word is
an instance. Patterns and instances form a graph that is scored in rounds: a pattern's
confidence is the share of all its uses in the corpus that known instances follow, and the
instances of confident patterns become known. Thus "passport" in front of many seeds finds other passport
numbers, while "the", which mostly stands in front of words, finds nothing.

Everything here is a DataFrame expression. Positions count code points, ends are exclusive.

Defined results: a null or empty text has no spans. Repeated rows have equal spans. A pattern is a
run of letters in lower case; an identifier without a word in front of it belongs to no pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh, let
from shopledger.session import run_dir

# Possessive forms and \G (the end of the last match) keep the search linear in long runs of characters;
# the matches are those of the plain patterns.
_NAME, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_HEX = "[0-9A-Fa-f]"
# Identifiers that are certain by form: 32 to 128 hexadecimal digits, or a UUID.
KEY = rf"(?:(?=[A-Fa-f]*+[0-9]){_HEX}{{32,128}}+|{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}})"
# A key, or a token of 6 to 40 letters, digits and hyphens with a digit near its start.
TOKEN = rf"(?<![0-9A-Za-z-])(?:{KEY}|(?=[A-Za-z-]{{0,8}}[0-9])[0-9A-Za-z][0-9A-Za-z-]{{4,38}}[0-9A-Za-z])(?![0-9A-Za-z-])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPAN = "array<struct<kind:string,start:int,end:int,value:string,word:string>>"


def running(values: Column, combine: Callable[[Column, Column], Column], kind: str = "int") -> Column:
    """For each place of an array, `combine` of all values up to it. Works in stretches, so that
    long arrays are not copied once for each element."""

    def fold(xs: Column) -> Column:
        def grow(done: Column, x: Column) -> Column:
            return F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(combine(F.element_at(done, -1), x))))

        return F.aggregate(xs, F.array().cast(f"array<{kind}>"), grow)

    stretch = 128
    none = F.array().cast(f"array<{kind}>")

    def stretches(xs: Column) -> Column:
        count = F.ceil(F.size(xs) / stretch).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: fold(F.slice(xs, k * stretch + 1, stretch)))

    def join(parts: Column) -> Column:
        ends = fold(F.transform(parts, lambda p: F.element_at(p, -1)))
        return let(ends, lambda e: F.flatten(F.transform(parts, lambda p, k: F.when(k == 0, p).otherwise(F.transform(p, lambda x: combine(F.get(e, k - 1), x))))))

    return let(values, lambda xs: F.when(F.size(xs) > 0, let(stretches(xs), join)).otherwise(none))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of all matches, leftmost and not overlapping, each with the word in front of it."""

    def spans(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: F.length(s["f"]) + F.length(s["g"])), lambda a, b: a + b)
        return F.zip_with(steps, ends, span)

    def span(s: Column, end: Column) -> Column:
        word = F.regexp_extract(F.lower(F.right(s["g"], F.lit(48))), r"(\p{L}+)\P{L}*$", 1)
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(s["f"])).alias("start"), end.alias("end"), s["f"].alias("value"), word.alias("word"))

    def steps(found: Column) -> Column:
        # The text in front of each match; what follows the last one is left out.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.when(F.size(found) > 0, let(F.zip_with(found, gaps, lambda f, g: F.struct(f.alias("f"), g.alias("g"))), spans)).otherwise(F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), steps)


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
    "card": lambda v: luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _VALID[kind](s["value"]))


def spans_of(text: Column) -> list[Column]:
    """Columns `base` (spans of the fixed patterns, by kind and start) and `tokens` (other tokens with digits)."""
    # A cheap test for the characters that every match needs spares most texts the searches.
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9]{2}|[0-9][ -][0-9]"), "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    base = [F.when(needs[k], _valid(_matches(text, p, k), k)).otherwise(none) for k, p in PATTERNS.items()]
    tokens = F.when(text.rlike("[0-9]"), F.filter(_matches(text, TOKEN, "identifier"), lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 4))
    return [F.concat(*base).alias("base"), F.coalesce(tokens, none).alias("tokens")]


def confident_words(spans: DataFrame, texts: DataFrame, support: int = 3, confidence: float = 0.5) -> DataFrame:
    """Words whose followers are mostly identifiers: one column, word.

    A word needs `support` different known instances, and known instances must follow `confidence` of all
    its uses in `texts` (one column, text). Rounds go on until one adds no word.
    """
    spark, root = spans.sparkSession, run_dir(spans.sparkSession, "contexts")
    seeds = spans.select(F.explode("base").alias("s")).select("s.word", "s.value", F.lit(True).alias("seed"))
    others = spans.select(F.explode("tokens").alias("s")).select("s.word", "s.value", F.col("s.value").rlike(f"^{KEY}$").alias("seed"))
    edges = seeds.union(others).where("word <> ''").groupBy("word", "value").agg(F.sum(F.when(F.col("seed"), 1).otherwise(0)).alias("seeds"), F.count(F.lit(1)).alias("uses"))
    edges.write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges")
    # Only words with enough instances can ever be confident. All words are counted before these are picked: a join in
    # front of the counts would shuffle every single use of a word.
    able = edges.groupBy("word").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= support).select("word")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    words.write.parquet(f"{root}/words")
    spark.read.parquet(f"{root}/words").join(able, "word", "left_semi").write.parquet(f"{root}/totals")
    totals = spark.read.parquet(f"{root}/totals")
    edges = edges.join(totals, "word")
    seeded = edges.where("seeds > 0").select("value")
    known, found, k = seeded.distinct(), 0, 0
    while True:
        score = edges.join(known, "value").groupBy("word").agg(F.count(F.lit(1)).alias("values"), F.sum("uses").alias("hits"), F.first("total").alias("total"))
        score.where((F.col("values") >= support) & (F.col("hits") >= confidence * F.col("total"))).select("word").write.parquet(f"{root}/words-{k}")
        good = spark.read.parquet(f"{root}/words-{k}")
        # Known values only grow, so confident words stay confident, and their number tells whether there are new ones.
        if (count := good.count()) == found:
            return good
        known = seeded.union(edges.join(good, "word", "left_semi").select("value")).distinct()
        found, k = count, k + 1


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: id, digest (of the text), base and extra (arrays of spans).

    `extra` holds the tokens behind confident words that overlap no span of the fixed patterns.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "spans")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows.select("id", F.xxhash64("text").alias("digest"), *spans_of(F.coalesce("text", F.lit("")))).write.parquet(path)
    spans = spark.read.parquet(path)
    words = confident_words(spans, rows.select("text"))
    extra = (
        spans.where(F.size("tokens") > 0)
        .select("id", "digest", "base", F.explode("tokens").alias("s"))
        .withColumn("word", F.col("s.word"))
        .join(words, "word", "left_semi")
        .where(~F.exists("base", lambda b: (b["start"] < F.col("s.end")) & (F.col("s.start") < b["end"])))
        .groupBy(F.col("id").alias("i"), F.col("digest").alias("d"))
        .agg(F.array_sort(F.collect_set("s")).alias("extra"))
    )
    joined = spans.join(extra, spans.id.eqNullSafe(extra.i) & (spans.digest == extra.d), "left")
    return joined.select("id", "digest", "base", F.coalesce("extra", F.array().cast(SPAN)).alias("extra"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; spans that overlap are joined."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cover(places: Column) -> Column:
        return let(running(F.transform(places, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), lambda reach: replace(places, reach))

    def replace(places: Column, reach: Column) -> Column:
        def piece(s: Column, k: Column) -> Column:
            before = F.when(k == 0, 0).otherwise(F.get(reach, k - 1))
            return F.when(s["start"] >= before, F.concat(F.substr(text, before + 1, s["start"] - before), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        return F.concat(F.array_join(F.transform(places, piece), ""), F.substr(text, F.element_at(reach, -1) + 1))

    return F.when(F.size(spans) > 0, let(places, cover)).otherwise(text)


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with all personal data in `text` masked; other columns stay as they are."""
    found = find(docs, doc_id, text).where((F.size("base") > 0) | (F.size("extra") > 0)).dropDuplicates(["id", "digest"])
    i, d, s = fresh(docs, "span_id"), fresh(docs, "span_digest"), fresh(docs, "spans")
    found = found.select(F.col("id").alias(i), F.col("digest").alias(d), F.concat("base", "extra").alias(s))
    keyed = docs.withColumn(f"{d}_", F.xxhash64(text)).alias("docs")
    joined = keyed.join(found, F.col(f"docs.{doc_id}").eqNullSafe(F.col(i)) & (F.col(f"{d}_") == F.col(d)), "left")
    clean = F.when(F.col(s).isNotNull(), masked(F.col(f"docs.{text}"), F.col(s))).otherwise(F.col(f"docs.{text}"))
    return joined.withColumn(text, clean).select(*docs.columns)
