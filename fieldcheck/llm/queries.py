"""The text operators applied to whole tables with production settings.

Each function takes a session and the folder of the tables and returns one row
per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    lm_scoring,
    quality,
    quality_classifier,
    resampling,
    sharding,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from fieldcheck.session import scratch_path

TOXIC_FROM = 0.3
GOOD_FROM = 0.5
DRAWN_PERCENT = 25
DRAWN_MIN_WORDS = 20
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = [f"shard-{k:03d}" for k in range(64)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id: str, folds: int) -> Column:
    """A fixed fold of each id, by the CRC-32 of its text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents outside fold 2 of 4."""
    return toxicity.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), fold("doc_id", 4) != 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    scored = toxicity_model(spark, data_dir).add_score(table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block rule that applies to each page's URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_frame(spark, URL_RULES)).drop("url")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.add_round_trip(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        byte_bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return quality.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document among 64."""
    return sharding.place_on_shards(table(spark, data_dir, "documents").select("doc_id"), SHARDS, ["doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, learnt from those outside fold 2 of 7."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = lm_scoring.train(documents.where(F.coalesce(fold("doc_id", 7) != 2, F.lit(False))))
    scored = lm_scoring.score_texts(documents, model)
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives and read back."""
    path = scratch_path(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    records = warc.read_archives(spark, path)
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha1("payload"))
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document for the benchmark's kind of text, and its rank among those drawn."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "ngrams")
    found = resampling.add_ngrams(documents).drop("text")
    found.write.parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)
    model = resampling.fit(stored, table(spark, data_dir, "benchmark"), ngrams="ngrams")
    weighed = model.add_weight(stored, ngrams="ngrams").drop("ngrams")
    drawn = resampling.draw(weighed, DRAWN_PERCENT, DRAWN_MIN_WORDS)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and put together for fill-in-the-middle training, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labelled documents outside fold 1 of 3."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(documents, table(spark, data_dir, "labels"), fold("doc_id", 3) != 1)
    return model.add_score(documents).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
