"""The jobs of this subpackage over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.licenses import scan_licenses
from paymart.llm.mixing import mix_sources
from paymart.llm.near_duplicates import near_duplicates
from paymart.llm.nearest import nearest_neighbours
from paymart.llm.packing import pack, token_pieces
from paymart.llm.repeated_passages import without_repeats
from paymart.llm.secrets import BASE_RULES, count_kind, describe, findings
from paymart.llm.sharding import shard_by_bytes
from paymart.llm.token_counts import count_tokens
from paymart.llm.top_scores import top_inner_products
from paymart.llm.toxicity import LIMIT, score, train
from paymart.llm.whitening import whiten
from paymart.sources.warehouse import warehouse_for


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they stand.

    The folder's warehouse keeps a ledger, so later runs scan new texts only.
    """
    found = findings(_table(spark, data_dir, "documents").select("doc_id", "text"), warehouse_for(spark, data_dir))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rule"] < len(BASE_RULES))
    counts = [count_kind(spans, r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(spans).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out() -> Column:
    """Whether a document (doc_id) is kept from learning, to measure the model on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learnt from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs, _table(spark, data_dir, "labels").where(~held_out()))
    predicted = (F.col("score") >= LIMIT).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens.

    The environment variable TOKENIZER_DIR names the tokenizer's folder.
    """
    return pack(token_pieces(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    return top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    sharded = shard_by_bytes(_table(spark, data_dir, "documents"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    left = without_repeats(_table(spark, data_dir, "documents"), length=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that exceeds a sequence of 2048.

    The environment variable TOKENIZER_DIR names the tokenizer's folder.
    """
    counts = count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 32 axes of largest variance, uncorrelated and of variance one."""
    return whiten(_table(spark, data_dir, "embeddings"), components=32)
