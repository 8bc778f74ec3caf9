"""Jobs over the text tables; each takes (spark, folder of input tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import alignment, bpe_tree, collocations, decontamination, divergence, mixing, order_minhash, private_data, suffix_dedup, url_filter, vector_tree, warc, wavelet
from shopledger.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether its histograms fit its language."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = divergence.judge(docs, divergence.references(docs))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{c}" for c in first], "quality.class_distance", "quality.word_distance")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, data_dir, "documents").select("doc_id", bpe_tree.encode(F.col("text"), ranks).alias("ids"))
    ids = F.col("ids")
    return docs.select(
        "doc_id",
        bpe_tree.n_tokens(ids).alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(bpe_tree.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.col("kept")
    return suffix_dedup.remove_repeats(docs).select("doc_id", kept.n_words.alias("n_words"), kept.n_removed.alias("n_removed"), F.sha2(kept.text, 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, named by the smallest id in it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return order_minhash.near_duplicates(docs).select(F.col("id").alias("doc_id"), "class_id")


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, private_data.PATTERNS),
        F.sha2(private_data.listed(F.col("base")), 256).alias("base_sha256"),
        private_data.listed(F.concat("base", "extra")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    taken = mixing.copies(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as searchable files, and lists what these hold."""
    path = run_dir(spark, "token-files")
    wavelet.write(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.tiktoken"), end_token=2)
    return wavelet.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and lists the records found in them."""
    path = run_dir(spark, "page-archive")
    warc.write(table(spark, data_dir, "pages"), path)
    return warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return vector_tree.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    judged = url_filter.judge(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", *[f"filter.{c}" for c in ("host", "path", "rule", "verdict", "score")])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in test items, and the items they come from."""
    found = decontamination.find(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_items = F.size("found.items").cast("long").alias("n_items")
    items = F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "found.n_words", "found.n_hit", n_items, items, (F.col("found.n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest word pairs and triples of every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document: common groups, and links of tokens that end together."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.with_counts(aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", digest, "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
