"""Prepares documents for language-model training: filter, deduplicate, mask, mix, encode.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one returns their token ids.  ``run`` stores every
stage's result as Parquet in the shared work folder, so that a lost executor
costs at most one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from panelrank.llm import bpe, mixing, near_duplicates, quality, secret_scan
from panelrank.llm.common import read
from panelrank.session import new_work_dir, work_root


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.trim_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    The ids are stored in between, so that a task needs one Python process at a time instead of two.
    """
    work_root(spark)
    vocabulary = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.encode_documents(docs, vocabulary).select("doc_id", "token_ids").checkpoint()
    return bpe.decode_documents(tokens, vocabulary)


STAGES = [
    ("quality", drop_rejected),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
