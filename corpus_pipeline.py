"""Turn a folder of crawled documents into packed training sequences.

Each stage takes what the one before it kept, written as Parquet: toxic
documents go, one document of each near-duplicate group stays, credentials
are masked, sources are mixed to their target shares, and the rest is
tokenised and packed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from paymart.llm.mixing import mixed
from paymart.llm.near_duplicates import without_near_duplicates
from paymart.llm.packing import packed_tokens
from paymart.llm.queries import held_out
from paymart.llm.secrets import without_secrets
from paymart.llm.toxicity import train, without_toxic
from paymart.session import ensure_checkpoint_dir
from paymart.sources.warehouse import warehouse_for


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return without_toxic(docs, train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts that an earlier run over this folder has scanned are not scanned again."""
    return without_secrets(docs, store=warehouse_for(spark, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their token ids.  The environment variable TOKENIZER_DIR names the tokenizer's folder."""
    return packed_tokens(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result goes to the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
