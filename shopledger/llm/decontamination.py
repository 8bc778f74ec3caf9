"""Benchmark decontamination: finds and removes test items inside training documents.

Test items are normalised to words and put into one suffix automaton, which knows every run of words in any of them. The
words of a document are streamed through it: after each word, the automaton's state and the matched length tell
the longest run of item words that ends there. A document word is hit if it lies in a window: `WINDOW` consecutive
words of an item, or a whole item of fewer words.

Items are dealt into blocks of about `block_words` words, one automaton each, which Spark builds in parallel. Every
task holds one automaton at a time, so memory is bounded whatever the number of items; each block reads the documents once.

Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case as far as A-Z goes.

Defined results: a null text has no words, an item without words no windows. Hits of an item with a null id count, but
the id isn't listed; repeated ids are listed once. Repeated documents have equal results.
"""

from __future__ import annotations

import functools
import pickle
import re
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh
from shopledger.session import run_dir

WINDOW = 10
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK_WORDS = 100_000
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Adds a span that ends no earlier than those before, joined with those that it meets."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


class Automaton:
    """All runs of words in a set of items. State 0 is the empty run."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.shorter = array("q", [-1])  # the state of the longest ending that occurs in more places
        self.length = array("q", [0])
        self.whole: dict[int, set] = {}  # ids of the items that are shorter than a window, by the state of the whole item
        self.windows: dict[int, set] = {}  # ids of the items that hold a window, by the window's state

    def _state(self, length: int, following: dict[int, int], shorter: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.shorter[state]

    def _split(self, state: int, word: int) -> int:
        """The state of `state`'s longest run followed by `word`, cut off from longer runs where these share it."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.next[old]), self.shorter[old])
        self.shorter[old] = new
        self._redirect(state, word, old, new)
        return new

    def _grow(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def add(self, text: bytes) -> None:
        state = 0
        for word in words_of(text):
            state = self._grow(state, self.vocabulary.setdefault(word, len(self.vocabulary)))

    def name(self, item: str | None, text: bytes) -> None:
        """Notes an item's id at its windows; all items must have been added before."""
        words = [self.vocabulary[w] for w in words_of(text)]
        if not words:
            return
        state = 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            if i >= self.window - 1:
                # Words in front of the window are left out again.
                if self.length[self.shorter[state]] >= self.window:
                    state = self.shorter[state]
                self.windows.setdefault(state, set()).add(item)
        if len(words) < self.window:
            self.whole.setdefault(state, set()).add(item)

    def finish(self) -> Automaton:
        """Notes for each state the window and the whole short item that its runs end with; 0 for none."""
        self.at_window, self.at_whole = array("q", [0]) * len(self.next), array("q", [0]) * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.shorter[state]
            self.at_window[state] = self.at_window[above] if self.length[above] >= self.window else state * (self.length[state] >= self.window)
            self.at_whole[state] = state if state in self.whole else self.at_whole[above]
        return self

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs (start, end) of hit words, and the ids of the items with windows among them."""
        following, shorter, length = self.next, self.shorter, self.length
        at_window, at_whole, window = self.at_window, self.at_whole, self.window
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        for end, word in enumerate(map(self.vocabulary.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while (to := following[state].get(word)) is None and state:
                state = shorter[state]
                matched = length[state]
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched >= window:
                add_span(spans, end - matched, end)
                items |= self.windows[at_window[state]]
            if short := at_whole[state]:
                if short == state and matched < length[state]:
                    short = at_whole[shorter[state]]
                while short:
                    add_span(spans, end - length[short], end)
                    items |= self.whole[short]
                    short = at_whole[shorter[short]]
        return spans, items


@functools.lru_cache(maxsize=1)
def _opened(automaton: bytes) -> Automaton:
    return pickle.loads(automaton)


def _row(n_words: int, spans: list[tuple[int, int]], items: set) -> dict:
    places = [{"start": a, "end": b} for a, b in spans]
    return {"n_words": n_words, "n_hit": sum(b - a for a, b in spans), "items": sorted(i for i in items if i is not None), "spans": places}


def _searched(text: Column, automaton: bytes) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        tool, rows = _opened(automaton), []
        for x in texts.cast(pa.binary()):
            words = words_of(x.as_py())
            rows.append(_row(len(words), *tool.search(words)))
        return pa.array(rows, _FOUND)

    return F.arrow_udf(run, FOUND)(text)


def _joined(found: Column, others: Column) -> Column:
    """What several blocks found in one text."""

    def run(found: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for one, more in zip(found.to_pylist(), others.to_pylist()):
            parts, spans = [one, *(more or [])], []
            for start, end in sorted(((s["start"], s["end"]) for p in parts for s in p["spans"]), key=lambda s: (s[1], s[0])):
                add_span(spans, start, end)
            rows.append(_row(one["n_words"], spans, {i for p in parts for i in p["items"]}))
        return pa.array(rows, _FOUND)

    return F.arrow_udf(run, FOUND)(found, others)


def _automata(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> DataFrame:
    """Rows (block, automaton), written to the shared folder."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def build(key: tuple, table: pa.Table) -> pa.Table:
        texts = table["text"].cast(pa.binary()).to_pylist()
        tool = Automaton(window)
        for t in texts:
            tool.add(t)
        for i, t in zip(table["id"].to_pylist(), texts):
            tool.name(i, t)
        return pa.table({"block": [key[0].as_py()], "automaton": pa.array([pickle.dumps(tool.finish())], pa.binary())})

    path = run_dir(items.sparkSession, "automata")
    block = F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // (6 * block_words))).alias("block")  # about 6 bytes a word
    rows.groupBy(block).applyInArrow(build, "block long, automaton binary").write.parquet(path)
    return items.sparkSession.read.parquet(path)


def find(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", out: str = "found", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` with a column `out`: n_words, n_hit (hit words), items (ids with windows in the text) and spans.

    Spans are runs of hit words, counted from 0, ends exclusive.
    """
    automata = _automata(items, item_id, item_text, window, block_words)
    blocks = [r["block"] for r in automata.select("block").orderBy("block").collect()]
    # One automaton at a time passes through the driver; its size is bounded by `block_words`.
    load = lambda block: automata.where(F.col("block") == block).first()["automaton"]
    result = docs.withColumn(out, _searched(F.col(text), load(blocks[0]) if blocks else pickle.dumps(Automaton(window).finish())))
    if len(blocks) < 2:
        return result
    path = run_dir(docs.sparkSession, "hits")
    for block in blocks[1:]:
        hits = docs.select(F.md5(text).alias("node"), _searched(F.col(text), load(block)).alias("hits")).where("hits.n_hit > 0")
        hits.write.mode("append").parquet(path)
    node, more = fresh(result, "node"), fresh(result, "hits")
    hits = docs.sparkSession.read.parquet(path).groupBy(F.col("node").alias(node)).agg(F.collect_set("hits").alias(more))
    keyed = result.withColumn(node, F.md5(text)).join(hits, node, "left")
    return keyed.withColumn(out, _joined(F.col(out), F.col(more))).select(*result.columns)


def clean(docs: DataFrame, items: DataFrame, text: str = "text", longest: int = WINDOW - 1, coverage: float = 0.5, **names) -> DataFrame:
    """`docs` without test items: documents with more than `coverage` of their words hit are dropped, and runs of more
    than `longest` hit words are cut out of the others."""
    found = fresh(docs, "found")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts.to_pylist(), spans.to_pylist()):
            runs = [s for s in runs if s["end"] - s["start"] > longest]
            if runs:
                places, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
                for s in runs:
                    kept.append(text[at : places[s["start"]][0]])
                    at = places[s["end"] - 1][1]
                text = "".join([*kept, text[at:]])
            rows.append(text)
        return pa.array(rows, pa.string())

    rows = find(docs, items, text, out=found, **names).where(F.col(f"{found}.n_hit") <= coverage * F.col(f"{found}.n_words"))
    return rows.withColumn(text, F.arrow_udf(cut, "string")(text, f"{found}.spans")).select(*docs.columns)
