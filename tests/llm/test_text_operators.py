"""Quality, duplicates, privacy, mixing and tokens against plain versions, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopledger.llm import bpe_tree, divergence, mixing, order_minhash, private_data, suffix_dedup, wavelet
from shopledger.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def made_up(n: int, rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def frame(spark, rows, ddl="doc_id long, text string"):
    return spark.createDataFrame(rows, ddl)


# --- quality -------------------------------------------------------------------------------------


def plain_repeats(text: str) -> int:
    words = text.split()
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    return len({j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)})


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    fluent = [" ".join(rng.choices(divergence.COMMON_WORDS["en"].split() + WORDS[:20], k=300)) + "." for _ in range(12)]
    loop = "one two three four five six seven eight nine ten " * 6
    odd = ["", None, " \n\t ", "a\na\n\na\n b", loop, made_up(40, rng) + " " + loop, "#$% " * 300, "é中 x|y"]
    rows = [(i, t, "en", 7) for i, t in enumerate(fluent)] + [(100 + i, t, None, 7) for i, t in enumerate(odd)]
    docs = frame(spark, rows, "doc_id long, text string, lang string, quality int")
    got = {r["doc_id"]: r for r in divergence.judge(docs, divergence.references(docs), out="q").select("doc_id", "quality", "q.*").collect()}
    assert len(got) == len(rows)
    for i, t, _, _ in rows:
        t, r = t or "", got[i]
        assert r["quality"] == 7
        assert r["n_words"] == len(t.split())
        assert r["word_chars"] == sum(map(len, t.split()))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", t))
        lines = [x for x in t.split("\n") if x.strip()]
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == plain_repeats(t)
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    assert all(got[i]["kept"] for i in range(len(fluent)))
    assert not any(got[100 + i]["kept"] for i in range(7))


def test_short_texts_against_labels(spark, data_root):
    """Of labelled texts below 150 words, most bad ones go and nearly all good ones stay."""
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    judged = divergence.judge(docs, divergence.references(docs), out="q").join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    short = judged.where("q.n_words < 150 and not q.base_failed")
    share = {r["good"]: r["kept"] for r in short.groupBy("good").agg(F.avg(F.col("q.kept").cast("int")).alias("kept")).collect()}
    assert share[0] < 0.25 and share[1] > 0.97


def test_quality_of_an_empty_table(spark):
    docs = frame(spark, [], "doc_id long, text string, lang string")
    assert divergence.judge(docs, divergence.references(docs)).count() == 0


# --- tokens --------------------------------------------------------------------------------------

ODD_TEXTS = ["", "a" * 200, "  \n\n x \t  y " * 9, "don't we're it'll " * 9, "中文，没有空格。" * 20, "1234 56,,!!?? " * 9, "     b" * 9, "x\x1c \x1d  y" * 9, "!!'s'sd're" * 9]


@pytest.mark.parametrize("leaf", [3, 17, 400])
def test_tree_encoding_equals_whole_encoding(tokenizer_dir, leaf):
    tool = bpe_tree.Encoder(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), leaf)
    assert isinstance(tool.plain, tiktoken.Encoding)
    rng = random.Random(leaf)
    mixed = ["".join(rng.choices(["ab", " ", "  ", "\n", "7", "é", "'s", ".", "中"], k=150)) for _ in range(60)]
    for text in ODD_TEXTS + mixed:
        ids = tool.encode(text)
        assert ids == tool.plain.encode_ordinary(text)
        assert tool.decode(np.array(ids, dtype=np.int64)) == text.encode()


def test_token_columns_round_trip(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    docs = frame(spark, [*enumerate(ODD_TEXTS), (99, None)]).withColumn("ids", bpe_tree.encode(F.col("text"), path))
    for r in docs.select("text", bpe_tree.n_tokens(F.col("ids")).alias("n"), bpe_tree.decode(F.col("ids"), path).alias("back")).collect():
        assert bytes(r["back"]) == (r["text"] or "").encode()
        assert (r["n"] == 0) == (not r["text"])


def test_token_files(spark, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, None, " x", "x "]
    want = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    tokens, ends = wavelet.encode_all(pa.array(texts), ranks, 2)
    assert tokens.tolist() == sum(want, [])
    shard = wavelet.Shard(wavelet.build(tokens, np.arange(len(texts)), ends) + b"\n")
    assert [shard.token(i) for i in range(len(tokens))] == tokens.tolist() == shard.tokens().tolist()
    for t in {*tokens.tolist(), 50_000}:
        assert shard.places(t).tolist() == np.flatnonzero(tokens == t).tolist()
        assert shard.count(t, 5, 60) == int((tokens[5:60] == t).sum())
    docs = frame(spark, [(i if i != 4 else None, t) for i, t in enumerate(texts)]).repartition(3)
    wavelet.write(docs, str(tmp_path / "files"), ranks, 2, shard_bytes=500)
    got = sorted(wavelet.read(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    order = [i for i in range(len(texts)) if i != 4] + [4]
    assert [r["doc_id"] for r in got] == [i if i != 4 else None for i in order]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == [want[i] for i in order]
    assert [r["start"] for r in got] == np.cumsum([0] + [len(want[i]) for i in order[:-1]]).tolist()


# --- substring dedup -----------------------------------------------------------------------------


def plain_dedup(rows) -> dict:
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").split()
        gone = set()
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s : s + 20]), (i, s)) != (i, s):
                gone |= set(range(s, s + 20))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("limit", [1_000_000, 3])
def test_repeated_passages(spark, limit):
    rng = random.Random(3)
    passages = [made_up(n, rng) for n in (19, 20, 21, 60)]
    texts = [made_up(rng.randint(0, 40), rng) + " " + rng.choice(passages) + " " + made_up(rng.randint(0, 40), rng) for _ in range(60)]
    texts += ["same " * 45, passages[3] + " " + passages[3], texts[0], "", None, "short"]
    rows = list(enumerate(texts[::-1]))
    rows[7] = (None, rows[7][1])
    docs = frame(spark, rows).withColumn("runs", F.lit("kept as it is")).repartition(5)
    got = suffix_dedup.remove_repeats(docs, limit=limit)
    assert got.columns == ["doc_id", "text", "runs", "kept"]
    assert {r["doc_id"]: tuple(r["kept"]) for r in got.collect()} == plain_dedup(rows)


def test_repeated_rows_and_no_rows(spark):
    text = made_up(30, random.Random(4))
    got = suffix_dedup.remove_repeats(frame(spark, [(1, text), (1, text), (2, text)])).select("doc_id", "kept.n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (1, 0), (2, 30)]
    assert suffix_dedup.remove_repeats(frame(spark, [])).count() == 0


# --- near duplicates -----------------------------------------------------------------------------


def grams(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_large_groups_are_compared_in_full(spark, monkeypatch):
    """Pairs are found even if the texts of a group have met none of their partners in the turns."""
    none = frame(spark, [], "a binary, b binary")
    monkeypatch.setattr(order_minhash, "_stars", lambda *x: none)
    monkeypatch.setattr(order_minhash, "_neighbours", lambda *x: none)
    monkeypatch.setattr(order_minhash, "_near", lambda turn: 0)
    monkeypatch.setattr(order_minhash, "BLOCK", 5, raising=False)
    blocks = [" ".join(f"w{b}x{i}" for i in range(25)) for b in range(6)]
    texts = [" ".join(blocks[b] for b in chosen) for chosen in combinations(range(6), 3)]
    rows = [*enumerate(texts), *((100 + k, f"{texts[k]} end") for k in range(0, 20, 2))]
    got = {r["id"]: r["class_id"] for r in order_minhash.near_duplicates(frame(spark, rows)).collect()}
    assert got == {k: k % 100 for k, _ in rows}


def test_near_duplicate_classes(spark):
    rng = random.Random(5)
    rows = []
    for family in range(12):
        words = made_up(150, rng).split()
        for copy in range(5):
            edited = list(words)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = "edited"
            rows.append((len(rows), " ".join(edited)))
    rows += [(500, rows[0][1]), (501, ""), (502, None), (503, ""), (504, "two words"), (505, "two words"), (None, rows[9][1])]
    got = {r["id"]: r["class_id"] for r in order_minhash.near_duplicates(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for (a, x), (b, y) in combinations([r for r in rows if r[0] is not None and r[1]], 2):
        alike = len(grams(x) & grams(y)) / len(grams(x) | grams(y))
        if alike >= 0.8:
            assert got[a] == got[b]
        if alike < 0.3:
            assert got[a] != got[b]
    assert got[501] == 501 and got[503] == 503 and got[502] == 502 and got[505] == 504 and got[None] == got[9]
    kept = order_minhash.keep_one(frame(spark, rows).withColumn("node", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "node"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c in got.values()})
    assert order_minhash.near_duplicates(frame(spark, [])).count() == 0


def test_pairs_within_a_template_family(spark):
    """All texts share a template but are below the threshold to each other, except for the planted pairs."""
    rng = random.Random(15)
    template, rows = made_up(150, rng), []
    for pair in range(200):
        own = [f"own{pair}-{i}" for i in range(28)]
        for side in "xy":
            rows.append((len(rows), " ".join([template, *own[: 28 - pair % 15], *(f"{side}{pair}-{i}" for i in range(pair % 15))])))
    got = {r["id"]: r["class_id"] for r in order_minhash.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_compared_groups_stay_out_of_later_turns(spark, monkeypatch):
    """A turn gets no shingles of groups that were compared in full, nor those that only one text lists."""
    turns, neighbours = [], order_minhash._neighbours

    def noted(listed, *rest):
        turns.append(listed.groupBy("gram").count().agg(F.min("count"), F.max("count")).first())
        return neighbours(listed, *rest)

    monkeypatch.setattr(order_minhash, "_neighbours", noted)
    rng, rows = random.Random(17), []
    for size in (4, 30):
        template = made_up(150, rng)
        rows += [(len(rows) + i, " ".join([template, *(f"own{size}-{i}-{k}" for k in range(28))])) for i in range(size)]
    got = {r["id"]: r["class_id"] for r in order_minhash.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i for i in range(34)}
    assert [tuple(t) for t in turns] == [(4, 30), (30, 30)]


def test_longer_copies_in_a_very_large_family(spark):
    """Copies of one word more are found however many texts share the template."""
    template = made_up(75, random.Random(16))
    rows = []
    for pair in range(8000):
        text = " ".join([template, *(f"own{pair}-{i}" for i in range(9))])
        rows += [(2 * pair, text), (2 * pair + 1, f"{text} more{pair}")]
    got = {r["id"]: r["class_id"] for r in order_minhash.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(16000)}


def test_alignment_follows_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.similarity(a, a, 0.8) == 1.0
    assert order_minhash.similarity(a, np.delete(a, [3, 50]), 0.8) == pytest.approx(0.98)
    assert order_minhash.similarity(a, np.r_[a[50:], a[:50]], 0.8) < 0.8


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


# --- personal data -------------------------------------------------------------------------------

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d * (1 + i % 2) - 9 * (d * (1 + i % 2) > 9) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> str:
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if plain_valid(k, m[0]))


def test_personal_data(spark):
    # All identifiers, addresses and numbers here are made up for the test.
    rng = random.Random(6)
    texts = ["a@b.c%d@e.f x@@y.z a@b@c.d 1.2.3.4.5.6.7.8 999.1.1.1 01.2.3.4", "+1 (988) 555-2485 +12 3+1((((1 é中 4111111111111111. 4111-1111-1111-1111", "", None]
    texts += ["".join(rng.choices(["a", "1", "@", ".", "+", " ", "-", "44", "(", "é", "4111111111111111"], k=120)) for _ in range(60)]
    texts += [" ".join(f"u{i}@mail.com {i}.1.1.1" for i in range(300))]
    texts += [f"member u{i}@mail.com and the rest" for i in range(6)] + ["member X-77120-B and the Y-1234-Z"]
    docs = frame(spark, list(enumerate(texts))).withColumn("spans", F.lit(0))
    got = {r["id"]: r for r in private_data.find(docs).select("id", private_data.listed(F.col("base")).alias("base"), private_data.listed(F.col("extra")).alias("extra")).collect()}
    assert {i: got[i]["base"] for i in got} == {i: plain_spans(t or "") for i, t in enumerate(texts)}
    assert got[len(texts) - 1]["extra"] == "identifier:7:16"
    clean = private_data.redact(docs)
    assert clean.columns == docs.columns
    clean = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean[3] is None and clean[2] == ""
    assert clean[len(texts) - 1] == "member [IDENTIFIER] and the Y-1234-Z"
    assert clean[len(texts) - 2] == "member [EMAIL] and the rest"
    assert private_data.find(frame(spark, [])).count() == 0


# --- mixing --------------------------------------------------------------------------------------


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total, capped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(sizes.values()), set()
    while True:
        left, rest = total - sum(3 * sizes[s] for s in capped), sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / rest for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_source_mix(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng.randint(0, 60), rng), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(1000, "tiny source", "A"), (1001, None, "b"), (1000, "tiny source", "A")]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    got = mixing.copies(docs).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for source, target in plain_targets(sizes).items():
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target) and own[0]["source_size"] == sizes[source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 60
    assert all(0 <= r["copies"] <= 3 for r in got)
    again = mixing.copies(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.copies(frame(spark, [], "doc_id long, text string, source string")).count() == 0


def test_keys_behind_a_word(spark):
    # All keys here are made up for the test.
    rng = random.Random(17)
    keys = ["".join(rng.choices("0123456789abcdef", k=n)) for n in (32, 40, 40, 64)] + ["0b5e1c1e-7d52-4b0e-9a51-3f1c2d4e5f60", "abcdefabcdef" + "0" * 28]
    texts = [f'set token = "{key}" here' for key in keys] + [f"the {keys[0]} of the day and the rest", "the end of the line", "token X-77120-B"]
    got = {r["id"]: r["spans"] for r in private_data.find(frame(spark, list(enumerate(texts)))).select("id", private_data.listed(F.col("extra")).alias("spans")).collect()}
    assert got == {**{i: f"identifier:13:{13 + len(key)}" for i, key in enumerate(keys)}, 6: "", 7: "", 8: "identifier:6:15"}


def test_long_chains_of_contexts(spark):
    # All identifiers here are made up for the test. Each word shares half of its identifiers with the word before it.
    groups = [[f"{k}{i}" * 16 for i in range(3)] if k == 0 else [f"Q{k}{i}-7712" for i in range(3)] for k in range(8)]
    texts = [f"{word} {value}" for k, word in enumerate(["one", "two", "three", "four", "five", "six", "seven"]) for value in groups[k] + groups[k + 1]]
    got = private_data.find(frame(spark, list(enumerate(texts)))).select(F.size("extra").alias("n")).collect()
    assert [r["n"] for r in got] == [1] * len(texts)
