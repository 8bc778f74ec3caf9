"""Quality rules: how far a document's characters and common words stray from its language.

Two histograms are taken of each document: characters by class, and the common words of a
language. Each is compared with the reference of the document's language by the
Jensen-Shannon distance (0: the same shares, 1: nothing shared). The references are the mean
histograms of all documents of that language that are long enough, so they follow the corpus; the lists of common words are fixed.

Base rules reject texts of fewer than 20 words and texts of which over 30% of the words lie in
eight-word passages that recur in the same text. A histogram of a short text strays further by chance,
so the allowed distances grow smoothly as texts get shorter.

Defined results: a null or empty text has no words and fails the base rules. A document whose
language is null or has no reference is compared with every reference, and the smallest distance
counts. With no reference at all (an empty table, or only short texts) distances are null and
reject nothing. Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

# Frequent function words of each language; the histogram counts them in lower case and capitalised.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son aux ou cette",
}
LANGUAGES = sorted(COMMON_WORDS)

# Character classes by the byte that starts a character; continuation bytes belong to no class.
CLASSES = ["lower", "upper", "digit", "space", "sentence mark", "bracket or quote", "symbol", "beyond ASCII"]
_CLASS_OF = np.full(256, 6, dtype=np.intp)
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:!?", b"()[]{}'\"-/")):
    _CLASS_OF[list(_chars)] = _k
_CLASS_OF[0xC0:] = 7
_STARTS = np.r_[0:0x80, 0xC0:0x100]

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(ids: np.ndarray, window: int) -> int:
    """How many positions lie in a window of `window` (a power of two) ids that occurs twice or more."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    rank, width = ids, 1
    while width < window:  # equal ranks: equal windows of twice the width
        _, rank = np.unique(rank[:-width] * (len(ids) + 1) + rank[width:], return_inverse=True)
        width *= 2
    again = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def _bins() -> dict[bytes, list[tuple[int, int]]]:
    """Each common word as it may stand in a text, with the languages and bins that count it."""
    bins: dict[bytes, list[tuple[int, int]]] = {}
    for k, lang in enumerate(LANGUAGES):
        for i, word in enumerate(COMMON_WORDS[lang].split()):
            for form in {word.encode(), word.capitalize().encode()}:
                bins.setdefault(form, []).append((k, i))
    return bins


_BINS = _bins()
N_BINS = [len(COMMON_WORDS[lang].split()) + 1 for lang in LANGUAGES]  # the last bin: all other words


def _histograms(text: bytes, words: list[bytes]) -> dict:
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    common = [[0] * n for n in N_BINS]
    for word, n in Counter(filter(_BINS.__contains__, words)).items():
        for lang, i in _BINS[word]:
            common[lang][i] += n
    for x in common:
        x[-1] = len(words) - sum(x)
    return {
        "n_words": len(words),
        "word_chars": int(counts[_STARTS].sum() - counts[[9, 10, 11, 12, 13, 32]].sum()),
        "n_symbols": int(counts[list(b"#*$%&|<>")].sum()),
        "classes": np.bincount(_CLASS_OF[_STARTS], weights=counts[_STARTS], minlength=len(CLASSES)).astype(int).tolist(),
        "common": common,
    }


def _repeats(text: bytes, words: list[bytes]) -> dict:
    different = set(words)
    repeated = 0
    if len(different) < len(words):
        index = dict(zip(different, range(len(different))))
        repeated = repeated_words(np.array(list(map(index.__getitem__, words)), dtype=np.int64), WINDOW)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return {"n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated}


def measures(text: Column, repeats: bool = True) -> Column:
    """Counts and histograms of each whole text as a struct; without `repeats`, their two counts are null."""

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts.cast(pa.binary()):
            whole = x.as_py() or b""
            words = whole.split()
            rows.append(_histograms(whole, words) | (_repeats(whole, words) if repeats else {}))
        kind = pa.struct([(n, pa.int64()) for n in _COUNTS] + [("classes", pa.list_(pa.int64())), ("common", pa.list_(pa.list_(pa.int64())))])
        return pa.array(rows, type=kind)

    kind = ", ".join(f"{n} long" for n in _COUNTS) + ", classes array<long>, common array<array<long>>"
    # Declared so that a filter on the result isn't moved below it, which would measure twice.
    return F.arrow_udf(run, kind).asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / total)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares."""

    def part(a: Column, m: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def references(docs: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 100) -> DataFrame:
    """Mean shares of each language: one row for each key of COMMON_WORDS that has documents.

    Every document of at least `min_words` words counts alike, whatever its length.
    Columns: lang, classes, common (arrays of shares).
    """
    m = F.col("m")
    rows = docs.where(F.col(lang).isin(LANGUAGES)).select(F.col(lang).alias("lang"), measures(F.col(text), repeats=False).alias("m"))
    own = F.element_at(m.common, F.array_position(F.lit(LANGUAGES), F.col("lang")).cast("int"))
    rows = rows.where(m.n_words >= min_words).select("lang", _shares(m.classes).alias("c"), _shares(own).alias("w"))
    n_words = max(N_BINS)
    means = [F.avg(F.col("c")[i]).alias(f"c{i}") for i in range(len(CLASSES))] + [F.avg(F.get("w", F.lit(i))).alias(f"w{i}") for i in range(n_words)]
    return rows.groupBy("lang").agg(*means).select(
        "lang",
        F.array(*[f"c{i}" for i in range(len(CLASSES))]).alias("classes"),
        F.filter(F.array(*[f"w{i}" for i in range(n_words)]), lambda x: x.isNotNull()).alias("common"),
    )


def allowed(limit: float, n: Column, enough: int, spread: float) -> Column:
    """The largest distance that passes for `n` words or characters: `limit` from `enough` on, more below.

    The square of a distance that comes about by chance falls as 1/n, so that is how the square of the limit grows.
    """
    return F.sqrt(F.lit(limit**2) + spread * F.greatest(F.lit(0.0), 1 / F.greatest(n, F.lit(1)) - 1 / enough))


def judge(
    docs: DataFrame,
    refs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    out: str = "quality",
    class_limit: float = 0.25,
    word_limit: float = 0.28,
    enough_chars: int = 400,
    enough_words: int = 150,
    class_spread: float = 8.0,
    word_spread: float = 2.5,
) -> DataFrame:
    """`docs` with a struct column `out`: the counts, base_failed, both distances, and kept.

    The limits hold for texts of `enough_chars` and `enough_words`; the spreads say how fast they grow below (see `allowed`).
    `refs` comes from `references`. It has at most one row a language, so it is gathered into one
    small row and needs no join on the language.
    """
    m, r, d = fresh(docs, "measured"), fresh(docs, "refs"), fresh(docs, "distances")
    all_refs = refs.agg(F.collect_list(F.struct("lang", "classes", "common")).alias(r))
    scored = docs.withColumn(m, measures(F.col(text))).crossJoin(F.broadcast(all_refs))
    own = F.filter(F.col(r), lambda x: x["lang"] == F.col(lang))
    against = F.when(F.size(own) > 0, own).otherwise(F.col(r))
    classes, common = _shares(F.col(m).classes), F.col(m).common
    by_ref = F.when(
        F.col(m).n_words > 0,
        F.transform(
            against,
            lambda x: F.struct(
                distance(classes, x["classes"]).alias("classes"),
                distance(_shares(F.element_at(common, F.array_position(F.lit(LANGUAGES), x["lang"]).cast("int"))), x["common"]).alias("words"),
            ),
        ),
    )
    scored = scored.withColumn(d, by_ref)
    class_distance = F.array_min(F.transform(F.col(d), lambda x: x["classes"]))
    word_distance = F.array_min(F.transform(F.col(d), lambda x: x["words"]))
    far = (F.coalesce(class_distance, F.lit(0.0)) > allowed(class_limit, F.col(m).word_chars, enough_chars, class_spread)) | (
        F.coalesce(word_distance, F.lit(0.0)) > allowed(word_limit, F.col(m).n_words, enough_words, word_spread)
    )
    counts = [F.col(m)[n].alias(n) for n in _COUNTS]
    verdict = F.struct(*counts, base_failed(F.col(m)).alias("base_failed"), class_distance.alias("class_distance"), word_distance.alias("word_distance"), (~base_failed(F.col(m)) & ~far).alias("kept"))
    return scored.withColumn(out, verdict).drop(m, r, d)
