"""From raw documents to token ids, in stages that each write their result.

Each stage is a function of a session, the documents left by the stage before
and the folder of the tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm import byte_bpe, decontamination, quality, queries, simhash
from fieldcheck.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = queries.toxicity_model(spark, sf_dir).add_score(docs, score="_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC_FROM).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_quality(docs.select(F.struct(*docs.columns).alias("_row"), F.col("text")))
    return judged.where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest ``doc_id``, or any if none has one."""
    path = scratch_path(spark, "keyed")
    # Ids may be missing or repeated, so rows get a number, which is stored to stay the same in both reads.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    # Structs compare field by field, so documents without an id come last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = simhash.near_duplicate_groups(keyed.select(key.alias("key"), "text"), id="key")
    first = groups.where("key.row = component_id.row").select(F.col("key.row").alias("_row"))
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that benchmark items share."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text"))
    found = decontamination.find_benchmark_passages(rows, queries.table(spark, sf_dir, "benchmark"), cleaned="text")
    clean = found.select("_row", "text", (F.size("spans") > 0).alias("cut"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("cut"), F.length("text")).otherwise(F.col("_row.n_chars"))}
    return clean.select(*(changed.get(c, F.col("_row")[c]).cast(t).alias(c) for c, t in docs.dtypes))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers, and the digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.add_round_trip(docs.select("doc_id", "text"), ranks)
    return coded.select("doc_id", byte_bpe.token_count(F.col("token_ids")).alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
