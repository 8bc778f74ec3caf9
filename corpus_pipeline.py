"""Turns raw documents into training tokens, in stages that each read what the one before wrote.

Unfit documents go, one of each group of near duplicates stays, personal data is masked, sources are mixed by
weight (a document stands as often as the mix takes it), and the texts become token ids. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import bpe_tree, divergence, mixing, order_minhash, private_data
from shopledger.session import run_dir


def fit_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and whose histograms fit their language."""
    judged = divergence.judge(docs, divergence.references(docs))
    return judged.where("quality.kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return order_minhash.keep_one(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", bpe_tree.encode(F.col("text"), ranks).alias("ids"))
    return coded.withColumn("n_tokens", bpe_tree.n_tokens(F.col("ids")))


STAGES = [
    ("quality rules", fit_documents),
    ("near duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("source mix", mixed_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared folder and read again."""
    root = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
