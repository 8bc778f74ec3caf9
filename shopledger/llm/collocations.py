"""Phrase collocations: word pairs and triples that stand together more often than their parts would.

Phrases are counted in tries over word ids. A trie starts as one hash container; a container that grows too
large bursts into one for each first word. When a task's tries hold too much, whole subtrees leave them as
sorted runs, the largest first. Spark deals the runs by phrase and merges them, so no frequent word gathers in one task.

Phrases are counted by length. A phrase can only be frequent if both phrases that are one word shorter are, so
these are remembered in a bitmap of fixed size, and what it rules out is never counted. The bitmap may let rare phrases
pass, which are counted and then dropped; it never loses a frequent one.

A phrase never crosses a line break or one of `.,;:!?`. Words are what lies between blanks and tabs, in lower case as far as
A-Z goes. Everything is counted by language.

Defined results: a null or empty text has no words; a null language is `und`. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm import bitmap
from shopledger.session import run_dir

LONGEST = 3
ID_BITS = 21  # three word ids fit 63 bits
BURST = 1 << 14
ENTRIES = 1 << 20
_BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds it
_TABLE = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.random.default_rng(12).integers(1, 2**63, LONGEST, dtype=np.uint64) | np.uint64(1)


def tokens(text: bytes) -> list[bytes]:
    """Words of a text, with `_BREAK` between pieces."""
    return text.translate(_TABLE).replace(_BREAK, b" \xff ").split()


class Trie:
    """Counts of phrases, each packed into one number, by their first words."""

    def __init__(self, shift: int):
        self.shift = shift  # bits behind the word that this level branches by
        self.counts: dict[int, int] = {}
        self.children: dict[int, Trie] | None = None

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> int:
        """Adds ascending phrases; returns how many are new."""
        if self.children is not None:
            words = phrases >> self.shift
            cuts = [0, *(np.flatnonzero(np.diff(words)) + 1).tolist(), len(words)]
            return sum(self._child(int(words[i])).add(phrases[i:j], counts[i:j]) for i, j in zip(cuts, cuts[1:]))
        known, before = self.counts, len(self.counts)
        for phrase, n in zip(phrases.tolist(), counts.tolist()):
            known[phrase] = known.get(phrase, 0) + n
        new = len(known) - before
        if len(known) > BURST and self.shift:
            self.children, self.counts = {}, {}
            self.add(*_sorted(known))
        return new

    def _child(self, word: int) -> Trie:
        return self.children.get(word) or self.children.setdefault(word, Trie(max(self.shift - ID_BITS, 0)))

    def size(self) -> int:
        return len(self.counts) if self.children is None else sum(c.size() for c in self.children.values())

    def take(self, entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Removes subtrees, the largest first, until `entries` or more phrases are gone; returns them as one sorted run."""
        taken = Trie(self.shift)
        if self.children is None:
            taken.counts, self.counts = self.counts, {}
            return taken.run()
        taken.children = {}
        for size, word in sorted(((c.size(), w) for w, c in self.children.items()), reverse=True):
            if entries <= 0:
                break
            entries -= size
            taken.children[word] = self.children.pop(word)
        return taken.run()

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        if self.children is None:
            return _sorted(self.counts)
        runs = [(np.zeros(0, np.int64),) * 2, *(self.children[w].run() for w in sorted(self.children))]
        return np.concatenate([p for p, _ in runs]), np.concatenate([n for _, n in runs])


def _sorted(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.fromiter(counts.keys(), np.int64, len(counts))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(counts.values(), np.int64, len(counts))[order]


def _places(lang: np.ndarray | np.uint64, words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase in the bitmap, from the hashes of its language and words."""
    x = lang + sum(w * m for w, m in zip(words, _MIX))
    return ((x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bitmap.BITS)


class Vocabulary(dict):
    """Numbers words in the order in which they turn up, and keeps their hashes."""

    def __init__(self):
        self.hashes: list[int] = []
        self[_BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


class Counter:
    """Counts the phrases of `length` words that one task reads, within bounded memory."""

    def __init__(self, length: int, frequent: np.ndarray | None):
        self.length, self.frequent = length, frequent
        self.restart()

    def restart(self) -> None:
        self.vocabulary, self.tries, self.entries = Vocabulary(), {}, 0

    def add(self, lang: str, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Counts phrases in a list of words and breaks; yields the runs for which there is no more room."""
        k = self.length
        for start in range(0, len(words), ENTRIES):
            part = words[start : start + ENTRIES + k - 1]
            ids = np.fromiter(map(self.vocabulary.__getitem__, part), np.int64, len(part))
            n = len(ids) - k + 1
            if n > 0:
                phrases = self._phrases(lang, [ids[i : i + n] for i in range(k)])
                trie = self.tries.setdefault(lang, Trie((k - 1) * ID_BITS))
                self.entries += trie.add(*np.unique(phrases, return_counts=True))
            if len(self.vocabulary) > ENTRIES:
                yield from self.finish()
            elif self.entries > ENTRIES:
                for name, trie in self.tries.items():
                    run = trie.take(-(-trie.size() // 2))
                    self.entries -= len(run[0])
                    yield self._batch(name, *run)

    def _phrases(self, lang: str, words: list[np.ndarray]) -> np.ndarray:
        real = np.logical_and.reduce([w > 0 for w in words])
        words = [w[real] for w in words]
        if self.frequent is not None:
            hashes = np.array(self.vocabulary.hashes, dtype=np.uint64)
            known, name = [hashes[w] for w in words], np.uint64(xxhash.xxh3_64_intdigest(lang))
            possible = np.ones(len(words[0]), dtype=bool)
            for shorter in (known[:-1], known[1:]):
                possible &= bitmap.holds(self.frequent, _places(name, shorter))
            words = [w[possible] for w in words]
        return sum(w << (ID_BITS * i) for i, w in enumerate(reversed(words)))

    def finish(self) -> Iterator[pa.RecordBatch]:
        for name, trie in self.tries.items():
            yield self._batch(name, *trie.run())
        self.restart()

    def _batch(self, lang: str, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        names = pa.array(list(self.vocabulary), pa.binary())
        words = [names.take(pa.array(phrases >> (ID_BITS * i) & ((1 << ID_BITS) - 1))) for i in range(self.length - 1, -1, -1)]
        text = pc.binary_join_element_wise(*words, b" ") if self.length > 1 else words[0]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), text.cast(pa.string()), pa.array(counts)], ["lang", "phrase", "n"])


def _counts(texts: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """Count of each phrase (lang, phrase, n) of `length` words in `texts` (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, waiting = Counter(length, frequent), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = waiting.setdefault(lang, [])
                words += tokens(text.as_py())
                words.append(_BREAK)
                if len(words) > ENTRIES // 4:
                    yield from counter.add(lang, waiting.pop(lang))
        for lang, words in waiting.items():
            yield from counter.add(lang, words)
        yield from counter.finish()

    runs = texts.mapInArrow(run, "lang string, phrase string, n long")
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of `phrases` (lang, phrase)."""

    def run(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        hashed = lambda texts: np.array([xxhash.xxh3_64_intdigest(t) for t in texts], dtype=np.uint64)
        words = zip(*(p.split(" ") for p in phrases.to_pylist()))
        return pa.array(_places(hashed(langs.to_pylist()), [hashed(w) for w in words]).astype(np.int64))

    return bitmap.gather(phrases.select(F.arrow_udf(run, "long")("lang", "phrase").alias("place")), "place")


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, n) of up to `LONGEST` words that occur `least` times, and the words of each language (lang, n)."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    _counts(texts, 1, None).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    found = words.where(F.col("n") >= least)
    phrases = found
    for length in range(2, LONGEST + 1):
        _counts(texts, length, _bitmap(found)).where(F.col("n") >= least).write.parquet(f"{path}/{length}")
        found = spark.read.parquet(f"{path}/{length}")
        phrases = phrases.union(found)
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs `a` times is cut in two parts, which occur `l` and `r` times; the score is 1,000,000 a² / (l r),
    rounded down, at the cut where it is least. `n` is the number of words in the language. A phrase is left out if a longer
    one around it occurs at least `share` percent as often.
    """
    phrases, totals = frequent_phrases(docs, text, lang, least)
    longer = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # All runs of two words or more inside a longer phrase.
    inner = longer.where("size > 2").select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1), lambda i: part(i, F.col("k")))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
