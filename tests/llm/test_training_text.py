"""Test items in documents, phrase counts and tokenizer alignment against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
import sentencepiece

from shopledger.llm import alignment, collocations, decontamination, queries

WORDS = [f"w{i}" for i in range(12)]


def made_up(n: int, rng: random.Random, words=WORDS) -> str:
    return " ".join(rng.choices(words, k=n))


def save(spark, folder, name: str, rows: list, ddl: str) -> None:
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


# --- test items ----------------------------------------------------------------------------------


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_leaks(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, ids = plain_words(text), set(), set()
    for item, item_text in items:
        w = plain_words(item_text)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(item)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


@pytest.fixture
def items_and_documents():
    rng = random.Random(3)
    items = [(i, made_up(rng.randint(8, 30), rng)) for i in range(25)]
    items += [(25, "w1 W2, w3"), (26, ""), (27, None), (28, "w2-w3"), (29, items[0][1]), (29, items[1][1]), (None, made_up(12, rng)), (31, "é" * 3)]
    texts = [None, "", " .-", "x w1 w2 w3 y", "ééé É", "w2"]
    for _ in range(60):
        a = rng.choice(items)[1] or ""
        texts.append(f"{made_up(rng.randint(0, 40), rng)} Zebra {a.upper()}\n{made_up(rng.randint(0, 9), rng)}")
    texts += texts[-2:] + [" ".join(texts[10:40]) * 20]
    return items, list(enumerate(texts))


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_leaks_equal_plain_search(spark, items_and_documents, block_words):
    items, docs = items_and_documents
    frames = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, node int"), spark.createDataFrame(items, "item_id int, text string")
    got = decontamination.find(*frames, block_words=block_words).collect()
    assert {r["doc_id"]: r["node"] for r in got} == {i: 5 for i, _ in docs}
    for r in got:
        found = r["found"]
        assert (found["n_words"], found["n_hit"], found["items"]) == plain_leaks(r["text"], items)


def test_leak_report_digests(spark, items_and_documents, tmp_path):
    items, docs = items_and_documents
    save(spark, tmp_path, "documents", docs, "doc_id long, text string")
    save(spark, tmp_path, "benchmark", items, "item_id int, text string")
    for r in queries.benchmark_leaks(spark, str(tmp_path)).collect():
        n_words, n_hit, ids = plain_leaks(dict(docs)[r["doc_id"]], items)
        assert tuple(r) == (r["doc_id"], n_words, n_hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), n_hit > 0)


def test_clean_cuts_items_and_drops_copies(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before it. {item.title()}! After it, and quite a few more words than the item has itself."), (2, item), (3, None), (4, "two three")]
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r[0]: r[1] for r in decontamination.clean(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert got == {1: "Before it. ! After it, and quite a few more words than the item has itself.", 3: None, 4: "two three"}
    empty = decontamination.clean(spark.createDataFrame(docs, "doc_id long, text string"), items.limit(0))
    assert empty.count() == 4


# --- phrases -------------------------------------------------------------------------------------


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(100 * n >= 50 * a for q, n in f.items() if len(q) == 3 and n >= least and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_tries_burst_and_spill_without_losing_counts(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 4)
    monkeypatch.setattr(collocations, "ENTRIES", 60)
    rng = random.Random(6)
    for length in (1, 2, 3):
        counter, plain, got = collocations.Counter(length, None), Counter(), Counter()
        runs = []
        for _ in range(40):
            words = [w.encode() for w in rng.choices(WORDS + [f"v{i}" for i in range(99)], k=rng.randint(0, 150))]
            plain.update(b" ".join(words[i : i + length]).decode() for i in range(len(words) - length + 1))
            runs += counter.add("en", words)
        assert len(runs) > 1
        for run in [*runs, *counter.finish()]:
            for r in run.to_pylist():
                got[r["phrase"]] += r["n"]
        assert got == plain


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(5)
    words = ["The", "of", "é", "x-y", "a b", "\x00", "中"] + WORDS
    rows = [(rng.choice(["en", None, "de"]), "".join(w + rng.choice([" "] * 8 + [", ", "\t", "\r\n", "!"]) for w in rng.choices(words, k=rng.randint(0, 80)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "to be or " * 12), ("en", "New York City. " * 2000)] + rows[:3]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, top=40).collect()))
    assert got == plain_collocations(rows, 10, 40)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 10**12
    phrases = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 3), ("en", "a b", big)], "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: (phrases, spark.createDataFrame([("en", 3 * big)], "lang string, n long")))
    row = collocations.collocations(None).first()
    assert row["score"] == 1_000_000 * big * big // ((big + 1) * (big + 3))


# --- tokenizers ----------------------------------------------------------------------------------


def plain_alignment(texts: dict, tokenizer_dir: str) -> dict:
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate_bytes()}
    rows, counts = {}, Counter()
    for i, text in texts.items():
        a = [(t, bytes(byte_of[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for t in second.encode(text) if text else []:
            piece = second.id_to_piece(t)
            b.append((t, bytes.fromhex(piece[3:5]) if second.is_byte(t) else piece.replace("▁", " ").encode()))
        whole = b" " + (text or "").encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        links = [(a[j][0], b[k][0]) for j, x in enumerate(ends[0]) for k, y in enumerate(ends[1]) if x == y]
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(t) for (t, _), e in zip(side, at) if low < e <= cut) for side, at in zip((a, b), ends)))
            low = cut
        counts.update(links)
        rows[i] = (len(a), len(b), groups, links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = {}
    for i, (n_a, n_b, groups, links) in rows.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out[i] = (i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
    return out


def enumerate_bytes():
    """The visible character that stands for each byte in the first tokenizer's entries."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return [(b, chr(b)) for b in plain] + [(b, chr(256 + i)) for i, b in enumerate(others)]


def test_alignment_equals_plain_version(spark, tokenizer_dir, tmp_path):
    rng = random.Random(7)
    texts = [None, "", " ", "a", "Hello  world", "<|endoftext|> <s> <unk> <0x41>", "▁x", "é中😀   x", "a\x00b\r\n\n\tc", "unbelievable " * 3, "0123456789" * 30]
    texts += ["".join(rng.choices("abcde fghi\nÉß中😀.,'s 12", k=rng.randint(1, 200))) for _ in range(60)]
    texts += texts[-3:] + [" ".join(texts[20:60]) * 3]
    save(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r) for r in queries.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert got == plain_alignment(dict(enumerate(texts)), tokenizer_dir)


def test_link_counts_do_not_depend_on_stretches(spark, tokenizer_dir, monkeypatch):
    texts = [None, "", "a b", "the end of the line " * 9, "the end", "", "line by line"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    files = [f"{tokenizer_dir}/{name}" for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    count = lambda: sorted(map(str, alignment.with_counts(alignment.align(docs, *files)).collect()))
    whole = count()
    monkeypatch.setattr(alignment, "LOOKUPS", 5)
    assert count() == whole


@pytest.mark.parametrize("kind", alignment.KINDS)
def test_links_of_each_kind(kind):
    rng = np.random.default_rng(1)
    for _ in range(30):
        n = int(rng.integers(1, 30))
        a, b = (np.array(sorted({*rng.integers(1, n + 1, n // 2).tolist(), n})) for _ in range(2))
        both = sorted({*a.tolist()} & {*b.tolist()})
        group = lambda end: next(i for i, c in enumerate(both) if c >= end)
        spans = [list(zip([0, *x], x)) for x in (a.tolist(), b.tolist())]
        test = {"end": lambda x, y: x[1] == y[1], "overlap": lambda x, y: max(x[0], y[0]) < min(x[1], y[1]), "group": lambda x, y: group(x[1]) == group(y[1])}[kind]
        expected = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if test(x, y)]
        assert list(zip(*(x.tolist() for x in alignment.linked(a, b, kind)))) == expected
